"""Streaming loads that ingest new files and checkpoint their progress between runs."""
