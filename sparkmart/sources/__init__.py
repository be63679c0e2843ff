"""Readers for source extracts, and readers and writers for data lake tables."""
