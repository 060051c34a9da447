"""I/O for input tables, source CSV files, result directories and scratch storage."""
