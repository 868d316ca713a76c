"""Table sources: Parquet tables, streams over them, generated rows, IDX files."""
