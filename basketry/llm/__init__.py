"""Preparation of training text: deduplication, filtering, privacy, mixing and tokens."""
