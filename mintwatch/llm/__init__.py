"""Preparation of training text: sharding, deduplication, filters, mixing,
vector search and token files."""
