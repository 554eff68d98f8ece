"""Preparing text corpora for model training: deduplication, filtering, encoding and packing."""
