"""Operators for preparing text corpora: filtering, deduplication, search, packing and scoring at cluster scale."""
