"""Text preprocessing for LLM training: filtering, deduplication, decontamination, formatting and tokenization.

Operators read only the columns they specify, so input tables may include additional columns with any names.
"""
