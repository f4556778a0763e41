"""Preparing a text corpus for training language models: search, filters, dedup, privacy, tokens."""
