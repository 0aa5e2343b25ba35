"""Ingest orders from the marketplace's four source systems into a common schema."""
