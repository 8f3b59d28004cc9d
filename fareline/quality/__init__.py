"""Data quality checks: constraint validation, and detection of bad stored data that passes validation."""
