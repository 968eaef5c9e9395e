"""Capacity planning: skew, retry windows, throughput, sketches and load forecasting."""
