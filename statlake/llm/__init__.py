"""Operators that prepare text corpora for training language models: deduplication, filtering, scoring, packing."""
