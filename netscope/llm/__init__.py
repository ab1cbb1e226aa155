"""Preparation of text corpora for language models: cleaning, mixing, tokens and search."""
