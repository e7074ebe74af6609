"""Preparation of text corpora for language-model training: filters, near-duplicates, tokens, packing."""
