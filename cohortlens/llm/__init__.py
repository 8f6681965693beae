"""Preparing text corpora and vectors for language-model training."""
