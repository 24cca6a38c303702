"""Readers and writers: tables, workbooks, CSV files, paged documents and result sinks."""
