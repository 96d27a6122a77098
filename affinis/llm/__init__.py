"""Operators that prepare text corpora for language-model training, and the queries that apply them."""
