"""Operators that prepare text, vectors and conversations as language-model training data."""
