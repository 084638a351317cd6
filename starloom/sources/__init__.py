"""Readers and writers for raw text files, CSV files, Parquet tables and temporary storage."""
