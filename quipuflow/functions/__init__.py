"""Column expressions: numbers, text, dates, display formats, vectors and distributions."""
