"""Feature engineering for the seven integer features."""
