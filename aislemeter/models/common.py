"""Shared feature engineering and reporting helpers for the models."""

import json
import logging
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, lit, regexp_extract_all, right

from aislemeter.functions.text import fold_case_and_accents
from aislemeter.sources import files

log = logging.getLogger(__name__)

_EXAMPLES_PER_TASK = 50_000


def is_held_out() -> Column:
    """Return whether a product is in the holdout set used for evaluation (about 20% of products)."""
    return right("product_id", lit(1)).isin("0", "5")


def tokenise_name(name: Column) -> Column:
    """Split a name or name key into distinct case- and accent-folded words, dropping numbers."""
    return array_distinct(
        regexp_extract_all(fold_case_and_accents(name), lit("[a-z]+"), 0)
    )


def partition_for_training(examples: DataFrame) -> DataFrame:
    """Repartition `examples` into as few partitions as needed, since every optimiser iteration runs a task for each.

    Partitions are sorted for reproducibility, as floating-point summation order affects the fitted model's last digits.
    """
    num_partitions = max(1, math.ceil(examples.count() / _EXAMPLES_PER_TASK))
    return examples.repartition(num_partitions).sortWithinPartitions(*examples.columns)


def report(
    model_path: str, df: DataFrame, **metrics: Column
) -> dict[str, float | None]:
    """Compute `metrics` over `df`, log them and save them as JSON next to `model_path`."""
    values = (
        df.agg(*[metric.alias(name) for name, metric in metrics.items()])
        .first()
        .asDict()
    )
    files.write_note(df.sparkSession, f"{model_path}_report.json", json.dumps(values))
    log.info("Held-out results of %s: %s", model_path, values)
    return values
