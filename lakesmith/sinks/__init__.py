"""Table writes and table maintenance over plain Parquet folders."""
