"""Input readers (Parquet tables, CSV files, object stores) and report files."""
