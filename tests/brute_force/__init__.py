"""Slow, pure-Python reference implementations of queries SQL can't express. They share no logic with the library."""

from tests.brute_force import listings, products, snapshots

_IMPLEMENTATIONS = vars(listings) | vars(products) | vars(snapshots)


def has_brute_force(name: str) -> bool:
    return name in _IMPLEMENTATIONS
