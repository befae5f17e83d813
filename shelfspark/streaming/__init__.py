"""Structured Streaming jobs: incremental curation, running summaries and streamed extraction."""
