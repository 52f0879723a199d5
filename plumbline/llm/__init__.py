"""Preparing language-model training data: cleaning, de-duplicating, mixing and packing a corpus."""
