"""Readers and writers for workbooks, staged CSV files, Parquet tables and the published catalog."""
