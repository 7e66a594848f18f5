"""Preparing text corpora for language-model training: deduplication, decontamination,
extraction, quality scoring, tokenization, conversation building and exact search.

Operators take DataFrames and column names; ``queries`` applies each one to the
tables of a corpus folder.
"""
