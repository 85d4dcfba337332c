"""Operators for preparing text corpora: tokens, shards, filters, duplicates and fingerprints."""
