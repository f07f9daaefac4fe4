"""Mix sources to target weights with hash-based threshold sampling, using only DataFrame functions.

Each document gets a sampling hash of its id (the `draw` column). A source is repeated for as many full epochs as fit
its target, and the remainder is filled by the documents whose hash is below a threshold. To find the threshold, sizes
are summed by source and by the hash's leading bits. Only the bucket where the cumulative sum crosses the target is
refined by the next bits, until it holds a single hash. Documents are never sorted, and a skewed source takes no more
histogram rows than any other.

One pass handles multiple budgets, and their mixes are nested: each is a subset of every larger one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from aislemeter.llm.columns import pack_row, unpack_row, word_count
from aislemeter.operators.frames import union_by_name
from aislemeter.operators.running import running_sums, with_range_blocks
from aislemeter.operators.skew import salted_join
from aislemeter.sources.scratch import materialize

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10
_PLAN_COLUMNS = ["origin", "budget", "source_size", "target", "epochs"]


def _null_safe_source_key() -> Column:
    """Wrap `source` in a struct to make it a null-safe join key."""
    return struct("source").alias("origin")


def _sample_hash(seed: Column | int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 64 - _SAMPLE_HASH_BITS)


def assign_cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each distinct `source` a `weight` from `cycle` round-robin, in code point order with nulls last."""
    sort_cols = ["is_null", "source"]
    sources = with_range_blocks(
        documents.select(isnull("source").alias("is_null"), "source").distinct(),
        sort_cols,
    )
    ranked = running_sums(
        sources.withColumn("all", lit(0)),
        ["all"],
        sort_cols,
        col("block"),
        place=lit(1),
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("place") - 1) % len(cycle)).cast("int")
    ]
    return ranked.select("source", weight.alias("weight"))


def _size_per_unit_weight(
    sources: DataFrame, budget: float, max_epochs: float
) -> float:
    """Compute the size allocated per unit of weight after redistributing the excess from capped sources."""
    cap = col("source_size") * float(max_epochs)
    allocation = 0.0
    while True:
        is_capped = cap <= allocation * col("weight")
        remaining_budget = budget * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_allocation = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_allocation is None or next_allocation <= allocation:
            return allocation
        allocation = next_allocation


def _compute_source_targets(
    sources: DataFrame, budgets: Sequence[float], max_epochs: float
) -> DataFrame:
    """Compute the `target` for each source and budget, split into full `epochs` and a remainder (`rest`)."""
    allocations = [
        struct(
            lit(budget).alias("budget"),
            lit(_size_per_unit_weight(sources, budget, max_epochs)).alias("level"),
        )
        for budget in sorted(set(map(float, budgets)))
    ]
    size = col("source_size")
    target = col("target")
    return (
        sources.select("*", inline(array(*allocations)))
        .withColumn(
            "target", least(size * float(max_epochs), col("level") * col("weight"))
        )
        .withColumn("epochs", coalesce(floor(try_divide(target, size)), lit(0)))
        .select(*_PLAN_COLUMNS, (target - col("epochs") * size).alias("rest"))
    )


def _compute_sampling_thresholds(
    hashed_docs: DataFrame, targets: DataFrame
) -> DataFrame:
    """For each source and budget with a remainder, find the hash threshold whose sampled size is closest to it."""
    keys = ["origin", "budget"]
    size = col("size")
    remainder = col("rest")
    pending = targets.filter(remainder > 0).select(
        *keys, "rest", lit(0).cast("bigint").alias("prefix")
    )
    resolved = []
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        bucket = shiftright("draw", shift)
        histogram = hashed_docs.groupBy("origin", bucket.alias("bucket")).agg(
            F.sum(size).alias("size"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
        preceding_size = (
            F.sum(size).over(Window.partitionBy(*keys).orderBy("bucket")) - size
        )
        boundaries = materialize(
            histogram.withColumn("prefix", shiftright("bucket", _BUCKET_BITS))
            .join(pending, ["origin", "prefix"])
            .withColumn("rest", remainder - preceding_size)
            .filter((remainder >= 0) & (remainder < size)),
            "boundaries",
        )
        has_single_hash = col("lowest") == col("highest")
        threshold = col("lowest") + (2 * remainder >= size).cast("int")
        resolved.append(
            boundaries.filter(has_single_hash).select(
                *keys, threshold.alias("threshold")
            )
        )
        pending = boundaries.filter(~has_single_hash).select(
            *keys, "rest", col("bucket").alias("prefix")
        )
        if pending.count() == 0:
            break
        boundary_docs = hashed_docs.withColumn("prefix", bucket).join(
            pending, ["origin", "prefix"], "left_semi"
        )
        hashed_docs = materialize(boundary_docs, "boundary-draws")
    return union_by_name(resolved)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budgets: Sequence[float],
    max_epochs: float = 1.0,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Build a sampling plan for `documents` (doc_id, source), with one row per source and budget.

    A budget is a multiple of the total `size`, which defaults to the word count of `text`. It is allocated to sources
    in proportion to `weights` (source, weight). Each `target` is capped at `max_epochs` times its `source_size`; the
    excess is redistributed by weight, or left unused once all sources are capped. Each row also has the `epochs`,
    `threshold` and `seed` that `count_copies` needs. The plan is materialized.

    Null is treated as a regular source. Missing, null or negative sizes and weights count as 0, and multiple weights
    for a source are summed. The sampled size differs from its target by at most half the size of one doc_id.
    """
    size = greatest(word_count("text") if size is None else size, lit(0)).cast("bigint")
    hashed_docs = materialize(
        documents.select(
            _null_safe_source_key(),
            _sample_hash(seed).alias("draw"),
            size.alias("size"),
        ),
        "draws",
    )
    weight = F.sum(greatest(col("weight").cast("double"), lit(0.0)))
    sources = hashed_docs.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        weights.groupBy(_null_safe_source_key()).agg(weight.alias("weight")),
        "origin",
        "left",
    )
    targets = _compute_source_targets(
        materialize(sources.fillna({"weight": 0.0}), "sources"), budgets, max_epochs
    )
    plan = targets.join(
        _compute_sampling_thresholds(hashed_docs.filter(col("size") > 0), targets),
        ["origin", "budget"],
        "left",
    )
    # A remainder with no boundary bucket has been rounded up to the full source size.
    threshold = coalesce(
        "threshold", when(col("rest") > 0, 1 << _SAMPLE_HASH_BITS).otherwise(0)
    ).alias("threshold")
    return materialize(
        plan.select(
            "origin.source", *_PLAN_COLUMNS[1:], threshold, lit(seed).alias("seed")
        ),
        "mix-plan",
    )


def _with_copy_counts(
    documents: DataFrame, plan: DataFrame, budget: float
) -> DataFrame:
    packed = pack_row(documents, origin=_null_safe_source_key(), doc_id=col("doc_id"))
    budget_plan = plan.filter(col("budget") == budget).select(
        _null_safe_source_key(), "*"
    )
    joined = salted_join(packed, budget_plan, ["origin"], ["doc_id"], "left")
    copies = col("epochs") + (_sample_hash(col("seed")) < col("threshold")).cast("int")
    return joined.withColumn("copies", coalesce(copies, lit(0)).cast("int"))


def count_copies(documents: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Add each document's number of `copies` in the mix for `budget`, along with its `source_size` and `target`.

    Rows with the same source and doc_id (including null) get the same count. A source or budget missing from `plan`
    gets zero copies. Existing columns with these names are replaced.
    """
    return unpack_row(
        _with_copy_counts(documents, plan, budget),
        struct("source_size", "target", "copies"),
    )


def sample_mix(documents: DataFrame, plan: DataFrame, budget: float) -> DataFrame:
    """Return the mix: each row of `documents`, unchanged, repeated the number of times given by `count_copies`."""
    repeated = _with_copy_counts(documents, plan, budget).select(
        "row", explode(array_repeat(lit(0), "copies"))
    )
    return repeated.select("row.*")
