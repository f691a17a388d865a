"""Operators for preparing text corpora: sharding, cleaning, deduplication, mixing and packing."""
