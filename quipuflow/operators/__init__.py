"""General-purpose, domain-independent DataFrame operators."""
