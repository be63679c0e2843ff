"""Sales reports over the raw extracts and the loaded star schema."""
