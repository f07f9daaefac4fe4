"""Built-in queries, grouped by domain. Each takes `(spark, data_dir)`, reads the input tables and returns a DataFrame.

Queries that write data use scratch storage; to keep their output, call the underlying job with your own output folder.
Queries expressible in plain SQL have a DuckDB equivalent in an adjacent `<name>.sql`, and the tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from aislemeter.plans import (
    catalog,
    crawls,
    learned,
    logs,
    matching,
    nutrition,
    prices,
    snapshots,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    modules = (
        crawls,
        snapshots,
        catalog,
        prices,
        logs,
        nutrition,
        matching,
        streams,
        learned,
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def day_range_queries() -> (
    dict[str, Callable[[SparkSession, prices.PriceData], DataFrame]]
):
    """Return the built-in queries that can also read a date range from the stored observations."""
    return {
        name: query
        for name, query in all_queries().items()
        if prices.PriceData in query.__annotations__.values()
    }
