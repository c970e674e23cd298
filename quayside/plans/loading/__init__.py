"""Passenger data ingestion: CSV uploads, headerless imports and upserts."""
