"""Operators for preparing language-model training data: filtering, scoring, deduplication, tokens, search."""
