"""Preparing text corpora for language-model training: filters, duplicates, mixing and token files."""
