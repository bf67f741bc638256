"""Agro-climate DataFrame transformations. Nothing in this package writes a table."""
