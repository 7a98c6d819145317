"""Preparation of language-model training text: filtering, deduplication,
decontamination, mixing, scoring, formatting and vector search."""
