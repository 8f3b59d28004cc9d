"""Transit fare and ridership analytics on Apache Spark."""
