"""Text preparation for language model training: filtering, deduplication, mixing, formatting and sharding.

Nothing else in the library imports this package. See its README for the operators and their shared conventions.
"""
