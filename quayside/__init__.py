"""Profiling, feature engineering and binary classification for large labelled tables on Spark."""

__version__ = "0.1.0"
