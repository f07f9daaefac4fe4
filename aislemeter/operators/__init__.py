"""General-purpose DataFrame operators that tolerate heavily skewed keys."""
