"""Forecast next week's prices for all active products, including recurring promotions.

Each product and day has three candidate forecasts: the last, regular and promotional price. The day's state encodes
how long the current promotion has run and how strongly a multi-week cycle predicts a new one. The model is a lookup
table of the lowest-error candidate per state, learned by backtesting on every past week with enough history.

Price histories are concatenated and processed in one pass, so the cost per product is linear in its number of prices.
"""

from collections.abc import Iterator
from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    exp,
    least,
    lit,
    log,
    min_by,
    sort_array,
    struct,
    when,
)

from aislemeter.models.common import report
from aislemeter.shops import PRODUCT_KEY, PRODUCT_DAY_KEY
from aislemeter.sources.scratch import materialize

HORIZON_DAYS = 7
CYCLE_DAYS = (14, 21, 28, 35, 42)

# A promotion is a drop in log price of at least this size that lasts fewer than this many days.
_MIN_PROMOTION_DISCOUNT = 0.07
_MAX_PROMOTION_DAYS = 15
# A last log price that differs from the previous one by more than this is treated as a scraping error.
_SPIKE_THRESHOLD = 1.2
_CANDIDATE_FORECASTS = ("last", "regular", "promoted")
_STATE_COLUMNS = ("promotion_day", "cycle", "repeats", "misses")
_DAYS_PER_BATCH = 200_000
# A day's on-sale flag can change for up to the maximum promotion length, and is compared with one a cycle earlier.
_LOOKBACK_DAYS = max(CYCLE_DAYS) + _MAX_PROMOTION_DAYS
# No computation spans a gap this long, so any further whole weeks can be dropped without affecting the results.
_LONG_GAP_DAYS = max(CYCLE_DAYS) + 2 * HORIZON_DAYS


def _forward_fill(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Forward-fill NaNs, restarting at each index in `starts`."""
    valid_indices = np.where(np.isnan(values), 0, np.arange(len(values)))
    valid_indices[starts] = starts
    return values[np.maximum.accumulate(valid_indices)]


def _sliding_window_slices(values: np.ndarray, window_size: int) -> list[np.ndarray]:
    """Return `window_size` slices, where slice i holds the i-th value of every sliding window."""
    return [
        values[..., start : values.shape[-1] - window_size + 1 + start]
        for start in range(window_size)
    ]


def _remove_spikes(prices: np.ndarray) -> np.ndarray:
    previous, current, following = _sliding_window_slices(
        np.pad(prices, 1, constant_values=np.nan), 3
    )
    median = np.clip(
        current, np.minimum(previous, following), np.maximum(previous, following)
    )
    return np.where(np.isnan(median), current, median)


def _promotion_discounts(prices: np.ndarray) -> np.ndarray:
    """Return each price's discount from its row's baseline (short dips filled in), or 0 outside promotions."""
    rolling_max = reduce(
        np.maximum, _sliding_window_slices(prices, _MAX_PROMOTION_DAYS)
    )
    padded = np.pad(
        rolling_max, ((0, 0), (_MAX_PROMOTION_DAYS - 1,) * 2), constant_values=np.nan
    )
    discounts = (
        reduce(np.fmin, _sliding_window_slices(padded, _MAX_PROMOTION_DAYS)) - prices
    )
    return np.where(discounts >= _MIN_PROMOTION_DISCOUNT, discounts, 0)


def _cycle_matches_and_misses(
    on_sale: np.ndarray, has_price: np.ndarray, lag: int
) -> np.ndarray:
    """Flag whether each day and the one `lag` days earlier were both on sale (match) or only one was (miss)."""
    valid = has_price[..., lag:] & has_price[..., :-lag]
    current = on_sale[..., lag:]
    lagged = on_sale[..., :-lag]
    return np.array([valid & current & lagged, valid & (current != lagged)])


def _compute_forecast_features(
    observed: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the state and candidate forecasts for the days after each segment of the `observed` log prices.

    A segment uses no data at or after its end index. Only its trailing days are recomputed: earlier results are
    final, so they are shared with all segments that end later.
    """
    lookback = ends[:, None] + np.arange(-_LOOKBACK_DAYS, 0)
    provisional = slice(-_MAX_PROMOTION_DAYS, None)
    last_final = ends - _MAX_PROMOTION_DAYS - 1
    has_price = ~np.isnan(observed)
    filled = _forward_fill(observed, starts)
    smoothed = _remove_spikes(filled)
    final_discounts = _promotion_discounts(smoothed[None])[0]

    prices = smoothed[lookback[:, 1 - 2 * _MAX_PROMOTION_DAYS :]]
    discounts = final_discounts[lookback]
    last = filled[ends - 1]
    prices[:, -1] = np.where(
        np.abs(last - prices[:, -2]) > _SPIKE_THRESHOLD, prices[:, -2], last
    )
    discounts[:, provisional] = _promotion_discounts(prices)[:, provisional]
    on_sale = discounts > 0
    earlier_discount = np.nan_to_num(
        _forward_fill(np.where(final_discounts > 0, final_discounts, np.nan), starts)[
            last_final, None
        ]
    )
    recent_discount = np.take_along_axis(
        discounts[:, ::-1], on_sale[:, ::-1].argmax(axis=1, keepdims=True), axis=1
    )
    regular = prices[:, -1:] + discounts[:, -1:]
    promoted = regular - np.where(
        recent_discount > 0, recent_discount, earlier_discount
    )

    cycle_features = np.zeros((3, len(ends), HORIZON_DAYS), np.int64)
    best_score = np.full((len(ends), HORIZON_DAYS), -np.inf)
    for cycle in CYCLE_DAYS:
        running_counts = _cycle_matches_and_misses(
            final_discounts > 0, has_price, cycle
        ).cumsum(axis=1)
        recent_counts = _cycle_matches_and_misses(on_sale, has_price[lookback], cycle)[
            ..., provisional
        ].sum(axis=2)
        repeats, misses = (
            running_counts[:, last_final - cycle]
            - running_counts[:, starts]
            + recent_counts
        )[..., None]
        is_better = on_sale[:, -cycle : HORIZON_DAYS - cycle] & (
            repeats - misses > best_score
        )
        best_score = np.where(is_better, repeats - misses, best_score)
        for feature, value in zip(
            cycle_features,
            (cycle, np.digitize(repeats, [1, 4]), np.digitize(misses, [3, 9])),
        ):
            np.copyto(feature, value, where=is_better)

    days_ahead = np.arange(1, HORIZON_DAYS + 1)
    days_on_sale = np.argmin(on_sale[:, ::-1], axis=1, keepdims=True)
    promotion_day = np.where(
        days_on_sale > 0, np.minimum(days_on_sale + days_ahead, _MAX_PROMOTION_DAYS), 0
    )
    state = zip(_STATE_COLUMNS, (promotion_day, *cycle_features))
    candidates = zip(_CANDIDATE_FORECASTS, (prices[:, -1:], regular, promoted))
    return {"days_ahead": days_ahead, **dict(state), **dict(candidates)}


def _compress_gaps(prices: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the ages of `prices` with long gaps shortened, and each product's resulting span in days."""
    ages = prices.flatten().field("age").to_numpy()
    counts = prices.value_lengths().to_numpy()
    offsets = np.cumsum(counts) - counts
    gaps = np.diff(ages, prepend=0)
    gaps[offsets] = ages[offsets]
    gaps = np.minimum(gaps, _LONG_GAP_DAYS + gaps % 7)
    ages = np.cumsum(gaps)
    ages -= np.repeat(ages[offsets] - gaps[offsets], counts)
    return ages, ages[offsets + counts - 1] + 1


def _build_forecast_batch(products: pa.RecordBatch, replay: bool) -> pa.RecordBatch:
    ages, spans = _compress_gaps(products["prices"])
    # Leading NaN padding separates the products and keeps every cycle's lookback in bounds.
    ends = np.cumsum(spans + _LOOKBACK_DAYS)
    observed = np.full(ends[-1] + HORIZON_DAYS, np.nan)
    positions = np.repeat(ends, pc.list_value_length(products["prices"])) - 1 - ages
    observed[positions] = np.log(products["prices"].flatten().field("cents"))

    counts = (
        ((spans - _MAX_PROMOTION_DAYS) // 7).clip(min=0)
        if replay
        else np.ones_like(spans)
    )
    product_idx = np.repeat(np.arange(len(products)), counts)
    segment_ends = ends[product_idx] - (
        7 * (np.cumsum(counts)[product_idx] - np.arange(len(product_idx)))
        if replay
        else 0
    )
    features = _compute_forecast_features(
        observed, (ends - spans - _LOOKBACK_DAYS)[product_idx], segment_ends
    )
    batch = products.drop_columns("prices").take(np.repeat(product_idx, HORIZON_DAYS))
    for name, value in (
        features | {"actual": observed[segment_ends[:, None] + np.arange(HORIZON_DAYS)]}
    ).items():
        flat = np.broadcast_to(value, (len(product_idx), HORIZON_DAYS)).ravel()
        batch = batch.append_column(name, pa.array(flat, from_pandas=True))
    return batch


def build_forecast_features(histories: DataFrame, replay: bool) -> DataFrame:
    """Return each product's state and candidate forecasts for the days after the cut-off.

    With `replay`, cover every past week with enough history for a promotion instead, with `actual` log prices if known.
    """
    columns = [f"{name} bigint" for name in ("days_ahead", *_STATE_COLUMNS)] + [
        f"`{name}` double" for name in _CANDIDATE_FORECASTS
    ]
    schema = ", ".join(
        [histories.drop("prices").schema.toDDL(), *columns, "actual double"]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk_ids = (
                np.cumsum(_compress_gaps(batch["prices"])[1] + _LOOKBACK_DAYS)
                // _DAYS_PER_BATCH
            )
            for _, start, count in zip(
                *np.unique(chunk_ids, return_index=True, return_counts=True)
            ):
                yield _build_forecast_batch(batch.slice(start, count), replay)

    return histories.mapInArrow(process_batches, schema)


def build_price_histories(daily_prices: DataFrame, cut_off: date | None) -> DataFrame:
    """Return each product's `prices` history, `last_cents` and `is_active` flag as of `cut_off`."""
    histories = (
        daily_prices.withColumn("cut_off", lit(cut_off).cast("date"))
        .withColumn("age", datediff("cut_off", "price_date"))
        .where(col("age") >= 0)
        .groupBy(*PRODUCT_KEY, "cut_off")
        .agg(
            min_by("cents", "age").alias("last_cents"),
            (F.min("age") < 7).alias("is_active"),
            sort_array(collect_list(struct("age", "cents"))).alias("prices"),
        )
    )
    return materialize(histories, "histories")


def _model_path(model_dir: str) -> str:
    return f"{model_dir}/forecast"


def train(histories: DataFrame, model_dir: str) -> None:
    """Select the best candidate forecast per state by backtesting before the cut-off, and save the model."""
    backtest = build_forecast_features(histories, replay=True).dropna(
        subset=["actual", "last"]
    )
    # Decimal sums are order-independent, so identical candidates tie exactly.
    errors = [
        F.sum(F.abs(col(name) - col("actual")).cast("decimal(18, 6)"))
        for name in _CANDIDATE_FORECASTS
    ]
    scores = [
        struct(error.alias("error"), lit(name).alias("guess"))
        for name, error in zip(_CANDIDATE_FORECASTS, errors)
    ]
    rules = backtest.groupBy(*_STATE_COLUMNS).agg(
        least(*scores)["guess"].alias("guess"), F.count("*").alias("examples")
    )
    rules.write.mode("overwrite").parquet(_model_path(model_dir))


def predict(histories: DataFrame, model_dir: str) -> DataFrame:
    """Return `predicted_cents` for each active product and day in the forecast horizon."""
    # Safe to broadcast: the state columns have low cardinality, so the model has at most about a thousand rows.
    rules = broadcast(histories.sparkSession.read.parquet(_model_path(model_dir)))
    features = build_forecast_features(histories.where("is_active"), replay=False).join(
        rules, list(_STATE_COLUMNS), "left"
    )
    log_price = coalesce(
        *[when(col("guess") == name, col(name)) for name in _CANDIDATE_FORECASTS],
        "last",
    )
    price_date = date_add("cut_off", col("days_ahead").cast("int")).alias("price_date")
    return features.select(
        *PRODUCT_KEY, price_date, "last_cents", exp(log_price).alias("predicted_cents")
    )


def evaluate(
    predictions: DataFrame, daily_prices: DataFrame, model_dir: str
) -> dict[str, float | None]:
    """Report the mean absolute log error against `daily_prices` for the model and a last-price baseline."""
    return report(
        _model_path(model_dir),
        predictions.join(daily_prices, list(PRODUCT_DAY_KEY)),
        days=F.count("*"),
        error=avg(F.abs(log(col("predicted_cents") / col("cents")))),
        baseline_error=avg(F.abs(log(col("last_cents") / col("cents")))),
    )
