"""Ingest operations plan workbooks and workshop directory CSV files, and chunk tables for retrieval."""
