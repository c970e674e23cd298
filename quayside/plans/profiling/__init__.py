"""Data profiling for the raw passenger columns."""
