"""Parse raw landing zone text files of varying quality into typed rows."""
