"""Readers and writers: input tables, CSV and Parquet files, catalog tables and fitted models."""
