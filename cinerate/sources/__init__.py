"""Readers and writers: parquet tables, uploaded text files and JSON reports."""
