"""Preparation of language-model training data: filtering, scoring, deduplication, mixing, sharding and packing of documents.

Nothing else in the library imports this package.
"""
