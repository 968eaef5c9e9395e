"""The location dimension table and detection lookups against it."""
