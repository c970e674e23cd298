"""Classifier evaluation and error analysis."""
