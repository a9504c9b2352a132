"""Operators that prepare text, dialogue and embedding tables for language-model training."""
