"""Structured Streaming jobs: exports and watch lines ingested as they land."""
