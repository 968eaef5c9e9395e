"""Generic DataFrame operators, independent of the detection and location schemas."""
