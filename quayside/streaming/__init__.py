"""Structured Streaming versions of the ingest, dedup, run, alert and log jobs."""
