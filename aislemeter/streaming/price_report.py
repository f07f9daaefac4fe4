"""Daily report of price rises, falls and new products, updated incrementally from a stream of loaded rows.

The report is stored as additive sums. Each batch retracts the old contributions of its products' revised days and adds
the new ones. A late row therefore corrects its product's next observed day, however much later that is, without
reprocessing other products.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    greatest,
    lit,
    log,
    try_divide,
    when,
)

from aislemeter.analytics.observations import get_valid_observations
from aislemeter.functions.dates import week_start
from aislemeter.jobs.history import PriceHistory, explode_versions_to_days
from aislemeter.shops import CATEGORY_DAY_KEY, PRODUCT_DAY_KEY
from aislemeter.sources.scratch import materialize
from aislemeter.sources.store import StoredTable
from aislemeter.sources.tables import ShopRows
from aislemeter.streaming.job import StreamJob

_CHANGE_DIRECTIONS = ("rise", "fall")
_COUNT_COLUMNS = ("product_count", "new_count", "rise_count", "fall_count")
_SUM_COLUMNS = (*_COUNT_COLUMNS, "rise_logs", "fall_logs")
# Unlike doubles, decimals cancel exactly when a value is added and later subtracted.
_DECIMAL_TYPE = "decimal(38, 18)"


def _compute_signed_deltas(versions: DataFrame, sign: int) -> DataFrame:
    """Return each revised day's contribution to the sums, times `sign`. Log ratios are null without a price change."""
    cents = col("cents")
    previous_cents = col("previous_cents")
    change_conditions = {"rise": cents > previous_cents, "fall": cents < previous_cents}
    count_conditions = {
        "product": lit(True),
        "new": previous_cents.isNull(),
        **change_conditions,
    }
    log_ratio = sign * log(cents / previous_cents)
    return explode_versions_to_days(versions).select(
        *CATEGORY_DAY_KEY,
        *[
            when(condition, sign).otherwise(0).alias(f"{name}_count")
            for name, condition in count_conditions.items()
        ],
        *[
            when(condition, log_ratio).cast(_DECIMAL_TYPE).alias(f"{direction}_logs")
            for direction, condition in change_conditions.items()
        ],
    )


def _merge_sums(one: DataFrame, other: DataFrame) -> DataFrame:
    sum_exprs = [coalesce(F.sum(name), lit(0)).alias(name) for name in _SUM_COLUMNS]
    sums = one.unionByName(other).groupBy(*CATEGORY_DAY_KEY).agg(*sum_exprs)
    has_nonzero_sum = greatest(*[col(name) != 0 for name in _SUM_COLUMNS])
    return sums.filter(has_nonzero_sum).withColumn(
        "week", week_start(col("price_date"))
    )


def price_report(shop_rows: ShopRows, output: str) -> StreamJob:
    """Maintain each category's daily counts of products, new products, price rises and price falls.

    The report also gives the geometric mean price ratio of the rises and of the falls. After each batch it reflects all
    rows received so far, regardless of arrival order or duplicates.
    """
    stream = get_valid_observations(shop_rows).select(
        *PRODUCT_DAY_KEY, "category", "price", "loaded_at"
    )
    history = PriceHistory(stream.sparkSession, output, tracked=["category"])
    report = StoredTable(stream.sparkSession, f"{output}/price_report_sums", ["week"])

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        revision = history.revise(batch)
        corrections = materialize(
            _merge_sums(
                _compute_signed_deltas(revision.old, -1),
                _compute_signed_deltas(revision.new, 1),
            ),
            "corrections",
        )
        report.merge(corrections, _merge_sums, batch_id)
        history.commit(revision)

    def read_result() -> DataFrame:
        mean_log_ratios = {
            direction: try_divide(
                col(f"{direction}_logs").cast("double"), f"{direction}_count"
            )
            for direction in _CHANGE_DIRECTIONS
        }
        ratios = [
            exp(mean).alias(f"{direction}_ratio")
            for direction, mean in mean_log_ratios.items()
        ]
        return report.read().select(*CATEGORY_DAY_KEY, *_COUNT_COLUMNS, *ratios)

    return StreamJob(stream, output, add_batch, read_result)
