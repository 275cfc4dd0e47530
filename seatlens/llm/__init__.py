"""Preparation of text corpora for language-model training: personal data,
quality, near duplicates, source mixing, tokens, web archives and url rules."""
