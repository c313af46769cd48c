"""Readers and writers: Parquet source tables, CSV, JDBC and checked loads."""
