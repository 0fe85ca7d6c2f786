"""Prepare text corpora for language-model training: cleaning, deduplication, scoring, tokenization and packing.

Each module provides one DataFrame operator or supporting helpers, and ``jobs`` applies the
operators to a directory of tables. The rest of the library does not depend on this package.
"""
