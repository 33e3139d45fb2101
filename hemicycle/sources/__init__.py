"""Readers for landed documents: Parquet landing tables and ZIP archives."""
