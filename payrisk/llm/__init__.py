"""Preparation of language-model training text: filtering, deduplication,
decontamination, scoring and packing of document tables."""
