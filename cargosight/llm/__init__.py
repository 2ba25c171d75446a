"""Operators for preparing text corpora: duplicates, leaks, personal data, language, tokens."""
