"""Readers and writers for Parquet tables, CSV directories, workbooks and incremental tables."""
