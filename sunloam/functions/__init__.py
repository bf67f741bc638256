"""Formulas from columns to a column. All of them run inside the JVM."""
