"""Data profiling and quality audits for validating source extracts before loading."""
