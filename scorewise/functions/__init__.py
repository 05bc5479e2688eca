"""Row-local column expressions (built-in Spark functions only)."""
