"""Ingestion and profiling of the CSV exports from services and hospitals."""
