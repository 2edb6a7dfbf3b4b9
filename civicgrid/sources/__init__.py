"""Reading the raw tables and writing typed outputs."""
