"""Operators for preparing text corpora: search, deduplication, screening, tokenizing and scoring."""
