"""Selecting, sorting and querying passenger data."""
