"""Structured Streaming versions of the batch jobs. Each produces the same final rows as its batch equivalent."""
