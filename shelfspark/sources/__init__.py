"""Readers and writers of the raw NDJSON zone, the curated Parquet zone, the catalog and exports."""
