"""Preparation of text corpora for language-model training: deduplication, language
identification, scoring, filtering, source mixing and packing."""
