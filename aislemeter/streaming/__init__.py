"""Structured Streaming jobs.

Loads can arrive days late and must not be dropped, so watermarks aren't used to discard late data. Unbounded state is
kept in stored tables rather than in the state store, and each batch rewrites only the partitions it affects.
"""
