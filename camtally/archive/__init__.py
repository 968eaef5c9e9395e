"""The date-partitioned Parquet event archive and its maintenance jobs."""
