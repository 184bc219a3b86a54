"""Readers and writers for raw snapshot files, Parquet tables and shared scratch space."""
