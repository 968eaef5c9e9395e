"""Table readers and writers, and shared storage for intermediate results."""
