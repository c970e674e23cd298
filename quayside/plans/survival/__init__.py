"""Survival rates by segment."""
