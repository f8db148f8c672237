"""Readers and writers: CSV, workbooks, stored Parquet tables, the catalog and SQL databases."""
