"""Operators that prepare text for language-model training: cleaning, filtering,
deduplication, decontamination and tokenisation of a ``documents`` table."""
