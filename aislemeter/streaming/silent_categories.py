"""Alerts for categories that stop receiving loads, using keyed streaming state with event-time timeouts.

Each category's state holds its intervals of regular load activity, so its size is bounded by time span rather than row
count. The watermark is the latest load time across all shops. Once it passes a category's deadline, Spark calls the
state function for that category even though it has no new rows. Batches don't read any stored table.
"""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, expr, lit, timestamp_millis
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from aislemeter.operators.frames import first_per_key, union_by_name
from aislemeter.sources.store import StoredTable
from aislemeter.sources.tables import ShopRows
from aislemeter.streaming.job import StreamJob

# A daily load can be up to 12 hours late before an alert is raised.
SILENCE_TIMEOUT = timedelta(hours=36)

_CATEGORY_KEY = ("source", "category")
_LOADS_SCHEMA = "source string, category string, millis bigint"
_STATE_SCHEMA = "spells array<array<bigint>>, is_overdue boolean"
_EVENTS_SCHEMA = "source string, category string, silent_since bigint, resumed_at bigint, event string"

# Sorted [first load, last load] pairs in epoch milliseconds, one per interval of activity.
ActivityIntervals = list[list[int]]


def _deduplicate_loads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch by category and load time.

    All rows of a load share a timestamp, so even the largest category shuffles only a few rows.
    """
    for batch in batches:
        millis = batch["loaded_at"].cast(pa.int64()).to_numpy() // 1000
        loads = pa.table(
            {"source": batch["source"], "category": batch["category"], "millis": millis}
        )
        yield from loads.group_by(loads.column_names, use_threads=False).aggregate(
            []
        ).to_batches()


def _with_watermark_column(loads: DataFrame) -> DataFrame:
    """Add the watermark column `clock`, emitting each load twice.

    Spark drops rows behind the watermark, so one copy advances it and the other has a null `clock` and is never dropped.
    """
    event_time = explode(array(timestamp_millis("millis"), lit(None)))
    return loads.withColumn("clock", event_time).withWatermark("clock", "0 seconds")


def _merge_intervals(
    intervals: ActivityIntervals, loads: Iterable[int], patience: int
) -> ActivityIntervals:
    merged = []
    for start, end in sorted(
        [*intervals, *([load_time, load_time] for load_time in loads)]
    ):
        if merged and start - merged[-1][1] <= patience:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_silences(
    intervals: ActivityIntervals, is_overdue: bool
) -> dict[int, int | None]:
    """Map the last load time before each silence to the first load time after it, or to None if it is ongoing."""
    resume_times = [start for start, _ in intervals[1:]] + [None] * is_overdue
    return {end: resumed_at for (_, end), resumed_at in zip(intervals, resume_times)}


def _update_category_state(
    patience: int, key: tuple, loads: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a category's state with its new loads (none on a timeout) and emit an event for each changed alert."""
    intervals, is_overdue = state.get if state.exists else ([], False)
    old_silences = _find_silences(intervals, is_overdue)
    for batch in loads:
        intervals = _merge_intervals(
            intervals, batch["millis"].unique().tolist(), patience
        )
    deadline = intervals[-1][1] + patience
    is_overdue = deadline < state.getCurrentWatermarkMs()
    state.update((intervals, is_overdue))
    if not is_overdue:
        state.setTimeoutTimestamp(max(deadline, 1))

    new_silences = _find_silences(intervals, is_overdue)
    events = [
        (*key, silent_since, None, "withdrawn")
        for silent_since in old_silences.keys() - new_silences.keys()
    ]
    for silent_since, resumed_at in new_silences.items() - old_silences.items():
        events.append(
            (
                *key,
                silent_since,
                resumed_at,
                "ended" if silent_since in old_silences else "raised",
            )
        )
    if events:
        yield pd.DataFrame(
            events,
            columns=[*_CATEGORY_KEY, "silent_since", "resumed_at", "event"],
            dtype=object,
        )


def _millis_to_timestamp(millis_col: str) -> Column:
    return expr(f"TIMESTAMP_NTZ '1970-01-01' + INTERVAL '0.001' SECOND * {millis_col}")


def get_silence_events_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the table of per-batch alert events ('raised', 'ended' or 'withdrawn') for notifying operators."""
    return StoredTable(spark, f"{output}/silence_events", ["batch_id"])


def silent_categories(
    shop_rows: ShopRows, output: str, patience: timedelta = SILENCE_TIMEOUT
) -> StreamJob:
    """Maintain an alert for each period longer than `patience` in which a category received no loads.

    A category's alerts are keyed by `silent_since`, the last load before the gap, and the next load sets `resumed_at`.
    Late rows are never dropped: a load inside a gap withdraws its alert or ends it earlier, and raises a new one if the
    remaining gap is still too long. The result is therefore independent of arrival order, duplicates and restarts.

    Timestamps are truncated to milliseconds, and rows with a null `loaded_at` are ignored. A category is monitored from
    its first load onward. The stored state depends on `patience`, so changing it requires a new `output`.
    """
    rows = union_by_name(
        df.select(*_CATEGORY_KEY, "loaded_at") for df in shop_rows.values()
    ).dropna(subset=["loaded_at"])
    by_category = _with_watermark_column(
        rows.mapInArrow(_deduplicate_loads, _LOADS_SCHEMA)
    ).groupBy(*_CATEGORY_KEY)
    update_state = partial(
        _update_category_state, patience // timedelta(milliseconds=1)
    )
    changes = by_category.applyInPandasWithState(
        update_state,
        _EVENTS_SCHEMA,
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.EventTimeTimeout,
    )
    events_table = get_silence_events_table(rows.sparkSession, output)

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        timestamp_cols = {
            name: _millis_to_timestamp(name) for name in ("silent_since", "resumed_at")
        }
        events_table.replace(
            batch.withColumns(
                {**timestamp_cols, "batch_id": lit(batch_id).cast("bigint")}
            )
        )

    def read_result() -> DataFrame:
        latest_events = first_per_key(
            events_table.read(), [*_CATEGORY_KEY, "silent_since"], desc("batch_id")
        )
        return latest_events.where(col("event") != "withdrawn").drop(
            "event", "batch_id"
        )

    return StreamJob(changes, output, add_batch, read_result)
