"""Readers and writers: Parquet tables, headed CSV folders, versioned table folders."""
