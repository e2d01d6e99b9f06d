"""Readers and writers: CSV, Parquet, the catalog table and relational databases."""
