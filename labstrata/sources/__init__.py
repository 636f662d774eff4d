"""I/O for source files, zip archives, Parquet tables and scratch space."""
