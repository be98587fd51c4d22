"""Operators that prepare a web corpus for training language models.

They cover URL and quality filtering, document and passage deduplication, secret redaction,
tokenization, packing and sharding. Nothing else in the library depends on this package.
"""
