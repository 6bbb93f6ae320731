"""Readers and writers for CSV, Parquet, the raw zone, the catalog and mergeable tables."""
