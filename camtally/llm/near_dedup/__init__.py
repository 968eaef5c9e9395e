"""Near-duplicate detection using Order MinHash and banded alignment."""
