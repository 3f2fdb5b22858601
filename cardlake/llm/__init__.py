"""Preparing text for training language models: filters, near-duplicates, mixing and packing."""
