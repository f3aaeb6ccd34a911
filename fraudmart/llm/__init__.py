"""Corpus preparation for language-model training: deduplication, filtering, mixing, packing, search and archives."""
