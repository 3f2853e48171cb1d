"""Pipelines with storage, resumable ingest, the current table, and the named jobs."""
