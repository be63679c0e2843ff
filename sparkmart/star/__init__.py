"""The star schema: dimension and fact table definitions and their storage in the data lake."""
