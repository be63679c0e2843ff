"""Spark jobs for a sales warehouse on a data lake: star schema loads, history, audits, reports."""

__version__ = "0.1.0"
