"""Preparation of language-model training text: cleaning, filtering, deduplication, sharding and packing."""
