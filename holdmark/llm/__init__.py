"""Preparing text corpora for language-model training: de-duplication, filtering, tokenising, packing, sharding and scoring."""
