"""Schema definitions, table I/O and storage."""
