"""Readers and writers for CSV files, catalog tables and shared cluster storage."""
