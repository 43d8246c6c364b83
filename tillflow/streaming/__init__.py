"""Continuous ingestion of landing files."""
