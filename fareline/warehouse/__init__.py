"""Build, ingestion, retention and publishing jobs for the fare warehouse."""
