"""Structured Streaming versions of staging, trends, revision merging and CSV ingest."""
