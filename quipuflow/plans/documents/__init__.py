"""Indexing, search and question answering over paginated reports, documents and vectors."""
