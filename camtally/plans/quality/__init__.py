"""Data quality checks on the inputs: profiling, duplicates, raw messages and item names."""
