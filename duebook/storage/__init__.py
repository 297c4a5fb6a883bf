"""Parquet storage that lets jobs rerun and resume without deleting or overwriting files."""
