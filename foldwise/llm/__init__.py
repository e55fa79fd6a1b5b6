"""Operators for preparing language-model training data: counting, cleaning, deduplicating, encoding, packing."""
