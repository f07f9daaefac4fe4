"""Assign ids to runs of consecutive rows with equal values (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, struct


def assign_run_ids(
    df: DataFrame, window: WindowSpec, tracked_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based run id that increments whenever any of `tracked_cols` changes over `window`. Nulls compare equal."""
    values = struct(*tracked_cols)
    flagged_df = df.withColumn(
        output_col, (~values.eqNullSafe(lag(values).over(window))).cast("int")
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged_df.withColumn(
        output_col, F.sum(output_col).over(running_window).cast("int")
    )
