"""Operators that turn a raw corpus into training data for language models.

Nothing else in the library depends on this package. Documents are rows with ``doc_id`` and
``text``; other columns are ignored, or passed through unchanged by filter operators.
"""
