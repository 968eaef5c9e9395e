"""Object detector evaluation and model training based on human reviews."""
