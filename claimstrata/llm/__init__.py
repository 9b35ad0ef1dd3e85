"""Corpus preparation for language model training: filtering, deduplication, scoring, search and mixing.

Nothing else in the library depends on this package. Install its optional dependencies with `pip install .[llm]`.
"""
