"""Top-N detected items per location, and related rankings derived from the same counts."""
