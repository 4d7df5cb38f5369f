"""Operators that prepare text corpora, vectors and web pages for model training."""
