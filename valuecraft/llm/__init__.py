"""Operators that prepare text, web pages and embeddings for language-model training.

Nothing else in the library imports this subpackage.
"""
