"""Readers and writers for Parquet, CSV and JSON files, stored tables and shared scratch space."""
