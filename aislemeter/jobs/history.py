"""Product price history as a type 2 slowly changing dimension (SCD2), with support for late-arriving data."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_max,
    array_min,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    inline,
    lag,
    lead,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from aislemeter.analytics.observations import (
    deduplicate_daily_observations,
    get_tiebreak_columns,
    dedup_order,
    product_timeline_window,
)
from aislemeter.functions.dates import week_start
from aislemeter.functions.numbers import to_cents
from aislemeter.jobs.stores import COMPACTION_INTERVAL
from aislemeter.operators.frames import first_per_key, union_by_name
from aislemeter.operators.stretches import assign_run_ids
from aislemeter.session import run_concurrently
from aislemeter.shops import PRODUCT_KEY, PRODUCT_DAY_KEY
from aislemeter.sources import files
from aislemeter.sources.scratch import materialize
from aislemeter.sources.store import StoredTable

# Sentinel end_week for open-ended versions.
OPEN_END_DATE = date.max

_VERSION_KEY = (*PRODUCT_KEY, "valid_from", "end_week")
_COMPACTED_REVISION = 0
_PRODUCTS_PER_BATCH = 1024


@dataclass(frozen=True)
class Revision:
    """The change set for a batch of deduplicated daily observations (`winners`): `new` versions replace `old` ones.

    It covers the versions of the batch's `products` that are open or end on or after `since`, the product's first date
    in the batch. Earlier dates are unaffected, and `earliest` is the minimum `since` across products. `last_load` is
    the high-water mark of `_load_epoch_seconds` over the deduplicated observations of this and all previous batches.
    """

    winners: DataFrame
    products: DataFrame
    earliest: Column
    old: DataFrame
    new: DataFrame
    last_load: float

    def touched(self, df: DataFrame) -> DataFrame:
        """Return the rows of `df` for this revision's products with a price_date on or after the product's `since`."""
        return df.join(self.products, list(PRODUCT_KEY)).filter(
            col("price_date") >= col("since")
        )


def explode_versions_to_days(versions: DataFrame) -> DataFrame:
    """Explode a revision's old or new `versions` to daily rows from `since` on, with previous_date and previous_cents."""
    window = product_timeline_window("valid_from")
    date_index = col("place")
    across_versions = {
        "previous_date": array_max("dates"),
        "previous_cents": col("cents"),
    }
    within_version = {
        "previous_date": get("dates", date_index - 1),
        "previous_cents": col("cents"),
    }
    return (
        versions.withColumns(
            {name: lag(value).over(window) for name, value in across_versions.items()}
        )
        .select("*", posexplode("dates").alias("place", "price_date"))
        .filter(col("price_date") >= col("since"))
        .withColumns(
            {
                name: when(date_index > 0, value).otherwise(col(name))
                for name, value in within_version.items()
            }
        )
    )


def _get_active_versions(versions: DataFrame) -> DataFrame:
    """Return the stored versions that have not been superseded or deleted by a later revision."""
    return first_per_key(versions, _VERSION_KEY, desc("revision"), "is_gone").filter(
        ~col("is_gone")
    )


def _to_version_segments(runs: DataFrame) -> DataFrame:
    """Convert each run of `dates` to a segment with a placeholder version_no of 1, corrected when segments are merged."""
    return runs.withColumns(
        {
            "cents": to_cents(col("price")),
            "since": col("price_date"),
            "version_no": lit(1),
        }
    )


def _load_epoch_seconds(loaded_at: Column) -> Column:
    """Convert `loaded_at` to epoch seconds, which Python can compare without a time zone.

    Null maps to -inf because any load time takes precedence over it.
    """
    elapsed = loaded_at - lit("1970-01-01").cast("timestamp_ntz")
    return coalesce(elapsed.cast("decimal(20, 6)").cast("double"), lit(-math.inf))


def _batch_bounds() -> list[Column]:
    """Return aggregates for the earliest date and the min and max `_load_epoch_seconds` of a batch grouped by product."""
    load_times = col("winners.loaded_at")
    return [
        F.min(array_min("revised")).cast("string").alias("first_day"),
        coalesce(
            F.min(_load_epoch_seconds(sort_array(load_times)[0])), lit(math.inf)
        ).alias("first_load"),
        _load_epoch_seconds(F.max(array_max(load_times))).alias("last_load"),
    ]


class PriceHistory:
    """SCD2 history with one version per period in which a product's cents and `tracked` columns are unchanged.

    `daily_winners` stores the candidate observations for each day, so that corrections can be deduplicated against
    them. It is partitioned by week and sorted by product, so a product's id and attributes are stored about once per
    week. `price_history` stores the versions with their observed `dates`, partitioned by the week in which they ended.

    Batch writes are append-only. Each batch appends its deduplicated observations, its products' new versions and a
    tombstone for each replaced version under a new revision number. A revision becomes visible only once its commit
    marker is written, so a batch is atomic even if the job is interrupted. The marker stores the load time high-water
    mark. Every `compact_every` revisions, compaction removes superseded and uncommitted rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        tracked: Sequence[str] = ("product_name",),
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self.days = StoredTable(spark, f"{output}/daily_winners", ["week"])
        self.versions = StoredTable(spark, f"{output}/price_history", ["end_week"])
        self._spark, self._notes = spark, f"{self.versions.path}/_revisions"
        self._steady = ["cents", *tracked]
        self._details = get_tiebreak_columns(tracked)
        self._observed = ["price_date", *self._details, "price", "loaded_at"]
        self._compact_every = compact_every

    def add(self, observations: DataFrame) -> None:
        """Merge a batch of valid observations. This is idempotent."""
        self.commit(self.revise(observations, read_once=True))

    def revise(self, observations: DataFrame, read_once: bool = False) -> Revision:
        """Compute the change set for a batch of valid observations without committing it.

        The latest load takes precedence for each day, so a batch loaded after all stored observations skips reading
        them. The new versions are materialized to scratch space unless `read_once` is set, e.g. when only `commit`
        will read them.
        """

        def build_versions(segments: DataFrame) -> DataFrame:
            versions = self._joined(self._settled(segments))
            return versions if read_once else materialize(versions, "new-versions")

        price_date = col("price_date")
        since = col("since")
        bounds = Observation()
        # Observe directly at the write. Further downstream, Spark would prune the observation for an empty batch.
        batch = materialize(
            self._by_product(observations).observe(bounds, *_batch_bounds()),
            "winners",
            _PRODUCTS_PER_BATCH,
        )
        deduplicated = batch.select(*PRODUCT_KEY, inline("winners")).withColumn(
            "week", week_start(price_date)
        )
        products = batch.select(
            *PRODUCT_KEY, "revised", array_min("revised").alias("since")
        )
        earliest_date = lit(bounds.get["first_day"]).cast("date")
        stored_watermark = self._last_load()
        watermark = max(stored_watermark, bounds.get["last_load"])
        if not self.versions.exists():
            new_versions = build_versions(
                _to_version_segments(self._runs(batch, lit(None).cast("date")))
            )
            return Revision(
                deduplicated,
                products,
                earliest_date,
                new_versions.limit(0),
                new_versions,
                watermark,
            )

        products = materialize(products, "products")
        candidates = self._counting(self.versions, deduplicated).filter(
            col("end_week") >= week_start(earliest_date)
        )
        old_versions = _get_active_versions(
            candidates.join(products, list(PRODUCT_KEY))
        ).filter(coalesce("valid_to", since) >= since)
        old_versions = materialize(old_versions, "old-versions")
        last_stored_dates = old_versions.groupBy(*PRODUCT_KEY).agg(
            F.max(array_max("dates")).alias("last_stored")
        )
        runs = self._runs(
            batch.join(last_stored_dates, list(PRODUCT_KEY), "left"), col("last_stored")
        )
        segments = [_to_version_segments(runs), self._unrevised(old_versions)]
        if bounds.get["first_load"] <= stored_watermark:
            segments.append(
                _to_version_segments(
                    self._rivals(deduplicated, products).withColumn(
                        "dates", array(price_date)
                    )
                )
            )
        return Revision(
            deduplicated,
            products,
            earliest_date,
            old_versions,
            build_versions(union_by_name(segments)),
            watermark,
        )

    def commit(self, revision: Revision) -> None:
        """Commit the revision just returned by `revise`. Update any tables derived from the history first."""
        revision_no = max(self._noted("begun"), default=0) + 1
        files.write_note(self._spark, f"{self._notes}/begun/{revision_no}")
        tombstones = revision.old.select(*_VERSION_KEY, lit(True).alias("is_gone"))
        versions = union_by_name(
            [revision.new.drop("since").withColumn("is_gone", lit(False)), tombstones]
        )
        run_concurrently(
            self._spark,
            lambda: self.days.append(
                revision.winners.withColumn("revision", lit(revision_no)),
                rebalance=False,
            ),
            lambda: self.versions.append(
                versions.withColumn("revision", lit(revision_no))
            ),
        )
        files.write_note(
            self._spark, f"{self._notes}/done/{revision_no}", str(revision.last_load)
        )
        if revision_no % self._compact_every == 0:
            self._compact(self.days, self._winners)
            self._compact(self.versions, _get_active_versions)

    def read(self) -> DataFrame:
        """Return all versions. `valid_to` is the start date of the next version, or null for the current version."""
        is_current = col("valid_to").isNull()
        days_seen = size("dates").cast("bigint")
        is_committed = self._counts()
        return _get_active_versions(self.versions.read().filter(is_committed)).select(
            *PRODUCT_KEY,
            "valid_from",
            "valid_to",
            is_current.alias("is_current"),
            "version_no",
            *self._steady,
            days_seen.alias("days_seen"),
        )

    def _winners(self, observations: DataFrame) -> DataFrame:
        """Deduplicate daily observations and add their week. Sorting by product improves file and shuffle compression."""
        deduplicated = deduplicate_daily_observations(
            observations, self._details
        ).repartition(*PRODUCT_KEY)
        ordered = deduplicated.sortWithinPartitions(
            "product_id", "source", "price_date"
        )
        return ordered.withColumn("week", week_start(col("price_date")))

    def _by_product(self, observations: DataFrame) -> DataFrame:
        """Collect each product's deduplicated observations (`winners`) and their dates (`revised`) into sorted arrays.

        The arrays are bounded in size because they hold at most one element per day.
        """
        deduplicated = deduplicate_daily_observations(
            observations, self._details
        ).repartition(*PRODUCT_KEY)
        collected = sort_array(collect_list(struct(*self._observed))).alias("winners")
        return (
            deduplicated.groupBy("product_id", "source")
            .agg(collected)
            .withColumn("revised", col("winners.price_date"))
        )

    def _runs(self, batch: DataFrame, last_stored_date: Column) -> DataFrame:
        """Split the output of `_by_product` into runs of unchanged values, each with its first observation and `dates`.

        Each day up to `last_stored_date` gets its own run, because a stored observation may supersede it or fall
        between it and the next.
        """
        observations = col("winners")
        start_indices = col("starts")
        day_count = size("revised")

        def is_run_start(index: Column) -> Column:
            previous = get(observations, index - 1)
            current = observations[index]
            changes = [
                ~previous[name].eqNullSafe(current[name])
                for name in ("price", *self._details)
            ]
            return reduce(
                or_, [index == 0, *changes, previous["price_date"] <= last_stored_date]
            )

        def build_run(start: Column, run_index: Column) -> Column:
            dates = F.slice(
                "revised",
                start + 1,
                coalesce(get(start_indices, run_index + 1), day_count) - start,
            )
            return struct(
                *[observations[start][name].alias(name) for name in self._observed],
                dates.alias("dates"),
            )

        with_starts = batch.withColumn(
            "starts", F.filter(sequence(lit(0), day_count - 1), is_run_start)
        )
        return with_starts.select(
            *PRODUCT_KEY, inline(transform(start_indices, build_run))
        )

    def _rivals(self, incoming: DataFrame, products: DataFrame) -> DataFrame:
        """Return stored observations for the same products and dates as `incoming`, reading only those week partitions."""
        price_date = col("price_date")
        days = [
            day for (day,) in products.select(explode("revised")).distinct().collect()
        ]
        weeks = sorted({day - timedelta(day.weekday()) for day in days})
        stored = self._counting(self.days, incoming).filter(
            col("week").isin(weeks) & price_date.isin(days)
        )
        return stored.join(products, list(PRODUCT_KEY)).filter(
            array_contains("revised", price_date)
        )[incoming.columns]

    def _noted(self, status: str) -> set[int]:
        return set(map(int, files.children(self._spark, f"{self._notes}/{status}")))

    def _last_load(self) -> float:
        """Return the load time high-water mark of the latest committed revision.

        If its marker has no value, return infinity, since any stored observation could be newer than the batch.
        """
        committed = self._noted("done")
        if not committed:
            return -math.inf
        return float(
            files.read_marker_file(self._spark, f"{self._notes}/done/{max(committed)}")
            or math.inf
        )

    def _counts(self) -> Column:
        """Return a predicate for rows from committed revisions. Uncommitted revision numbers are never reused."""
        committed = self._noted("done")
        revision = col("revision")
        return (
            revision <= max(committed, default=_COMPACTED_REVISION)
        ) & ~revision.isin(sorted(self._noted("begun") - committed))

    def _counting(self, table: StoredTable, template: DataFrame) -> DataFrame:
        return table.current(
            template.withColumn("revision", lit(_COMPACTED_REVISION))
        ).filter(self._counts())

    def _compact(
        self, table: StoredTable, deduplicate: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the partitions that have been appended to since they were last compacted."""
        is_committed = self._counts()
        is_appended = col("revision") > _COMPACTED_REVISION
        table.compact(
            lambda df: deduplicate(df.filter(is_committed)).withColumn(
                "revision", lit(_COMPACTED_REVISION)
            ),
            is_appended,
        )

    def _unrevised(self, old_versions: DataFrame) -> DataFrame:
        """Split each old version's unrevised dates into one segment for those before `since` and one per later date."""
        since = col("since")
        earlier = F.filter("dates", lambda day: day < since)
        later = transform(
            array_except("dates", concat(earlier, "revised")), lambda day: array(day)
        )
        segments = old_versions.withColumn(
            "dates", explode(array_prepend(later, earlier))
        ).filter(size("dates") > 0)
        version_no = when(col("dates")[0] < since, col("version_no")).otherwise(1)
        return segments.select(
            *PRODUCT_KEY, *self._steady, since, version_no.alias("version_no"), "dates"
        )

    def _settled(self, segments: DataFrame) -> DataFrame:
        """Deduplicate `segments` by product and start date (`valid_from`). Shares its shuffle and sort with `_joined`."""
        valid_from = col("valid_from")
        dedup_window = product_timeline_window().orderBy(
            valid_from, *dedup_order(self._details)
        )
        with_start = segments.withColumn("valid_from", col("dates")[0])
        return with_start.withColumn(
            "wins", ~valid_from.eqNullSafe(lag(valid_from).over(dedup_window))
        ).filter("wins")

    def _joined(self, segments: DataFrame) -> DataFrame:
        """Merge each product's adjacent `segments` with equal values into versions, numbered from the first version_no."""
        window = product_timeline_window("valid_from")
        merged = (
            assign_run_ids(segments, window, self._steady, "stretch")
            .groupBy(*PRODUCT_KEY, "stretch", *self._steady)
            .agg(
                F.min("valid_from").alias("valid_from"),
                F.max("version_no").alias("version_no"),
                F.min("since").alias("since"),
                sort_array(flatten(collect_list("dates"))).alias("dates"),
            )
        )
        versions = merged.withColumns(
            {
                "valid_to": lead("valid_from").over(window),
                "version_no": F.max("version_no").over(window) + col("stretch") - 1,
                "since": F.min("since").over(window),
            }
        )
        end_week = coalesce(week_start(col("valid_to")), lit(OPEN_END_DATE))
        return versions.withColumn("end_week", end_week).drop("stretch")
