"""Input readers, schema validation and table storage."""
