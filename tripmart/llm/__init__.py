"""Operators for building language-model training data from the document and page tables."""
