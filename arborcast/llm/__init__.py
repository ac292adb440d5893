"""Preparing text corpora for language-model training: cleaning, near copies, mixing, sharding and output."""
