"""Operators on text and vectors for language-model training data."""
