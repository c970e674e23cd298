"""Classifier training, model explanation and passenger scoring."""
