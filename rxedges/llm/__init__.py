"""Preparation of text corpora for language-model training.

Every module holds one operator over Spark DataFrames: language
identification, line and document deduplication, personal data, quality
scores, packing, tokenization, vector search and web archives. Nothing outside
this subpackage imports it.
"""
