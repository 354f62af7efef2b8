"""Readers and writers: Parquet tables, file scans, parameter tables and the submission CSV."""
