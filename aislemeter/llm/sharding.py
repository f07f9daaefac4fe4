"""Uniform shuffle into exactly sized shards, using a hypergeometric communication matrix (Gustedt, 2003).

The stored rows are split into equal-sized partitions, and each shard into chunks that fit in one task. The matrix
gives the number of rows each partition sends to each chunk, and is sampled from the distribution induced by a uniform
permutation. Each partition randomly assigns its rows to chunks according to its row of the matrix, the rows are
shuffled, and each chunk permutes the rows it receives.

The full matrix is never materialised. The partition range is bisected recursively, and each split divides the chunks'
capacity using a separately seeded sample. A task only replays the samples on the path to its own partition, so all
tasks and task retries agree without coordination.

With a very large number of chunks, a partition would send only a row or two to each. The shuffle then goes through
relay partitions, which limits each task's fan-out to about the square root of the chunk count.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count_distinct,
    floor,
    lit,
    row_number,
    struct,
    xxhash64,
)

from aislemeter.llm.columns import pack_row, unpack_row
from aislemeter.sources.scratch import materialize

STORED_BYTES_PER_TASK = 128 << 20
MAX_ROWS_PER_TASK = 1 << 21
MAX_FAN_OUT = 4_096


def sample_hypergeometric(
    rng: np.random.Generator, counts: np.ndarray, sample_size: int
) -> np.ndarray:
    """Sample `sample_size` items without replacement from categories of size `counts`, returning per-category counts.

    NumPy's sampler is limited to a billion items. This one takes a binomial sample, then adds or removes items with
    further binomial samples. Once the total is off by no more than the number of categories, it is cheaper to choose
    the remaining items directly. Every step treats all items alike, so every subset of that size is equally likely.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        if abs(shortfall) > len(counts):
            adjustment = rng.binomial(pool, abs(shortfall) / pool.sum())
        else:
            indices = np.sort(rng.choice(pool.sum(), abs(shortfall), replace=False))
            adjustment = np.bincount(
                np.cumsum(pool).searchsorted(indices, "right"), minlength=len(counts)
            )
        sampled += np.sign(shortfall) * adjustment
    return sampled


def compute_chunk_sizes(
    total_rows: int, num_shards: int, rows_per_task: int
) -> np.ndarray:
    """Return a matrix of chunk sizes with one row per shard. Any remainder goes to the first shards."""
    sizes = total_rows // num_shards + (np.arange(num_shards) < total_rows % num_shards)
    starts = np.arange(0, max(sizes[0], 1), rows_per_task)
    return (sizes[:, None] - starts).clip(0, rows_per_task)


def assign_rows_to_chunks(
    partition: int, sizes: np.ndarray, rows_per_task: int, seed: int
) -> np.ndarray:
    """Return the target chunk of each row in a partition, by expanding and permuting its communication matrix row."""
    counts = sizes.ravel()
    low = 0
    high = math.ceil(sizes.sum() / rows_per_task)
    while high - low > 1:
        middle = (low + high) // 2
        lower = sample_hypergeometric(
            np.random.default_rng([seed, low, high]),
            counts,
            (middle - low) * rows_per_task,
        )
        counts, low, high = (
            (lower, low, middle)
            if partition < middle
            else (counts - lower, middle, high)
        )
    return np.random.default_rng([seed, low, high]).permutation(
        np.repeat(np.arange(len(counts)), counts)
    )


def _with_file_positions(rows: DataFrame) -> tuple[DataFrame, pa.Table] | None:
    """Return the rows with their source `file` and `line`, and a table of each file's `rows` and `size` in path order.

    Returns None unless the input contains every row of its Parquet files exactly once. The collected table is smaller
    than the file listing that Spark already keeps in memory.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        indexed = pack_row(
            rows,
            path=metadata["file_path"],
            size=metadata["file_size"],
            line=metadata["row_index"],
        )
    except AnalysisException:
        return None
    indexed = indexed.withColumn("file", xxhash64("path"))
    count = F.count("*")
    is_complete = count.eqNullSafe(F.max("line") + 1) & (
        count == count_distinct("line")
    )
    files = (
        indexed.groupBy("path", "file", "size")
        .agg(count.alias("rows"), is_complete.alias("is_whole"))
        .toArrow()
    )
    return (
        (indexed, files.sort_by("path")) if all(files["is_whole"].to_pylist()) else None
    )


def _estimate_rows_per_task(files: pa.Table) -> int:
    total_rows, total_bytes = (
        sum(files[name].to_pylist()) for name in ("rows", "size")
    )
    return min(
        max(total_rows * STORED_BYTES_PER_TASK // max(total_bytes, 1), 1),
        MAX_ROWS_PER_TASK,
    )


def _shuffle_via_relays(
    assigned: DataFrame, num_chunks: int, rows_per_task: int
) -> DataFrame:
    """Repartition into one relay per (partition group, chunk group) pair, each holding about one chunk of rows."""
    group_size = math.isqrt(num_chunks - 1) + 1
    relay = floor(col("number") / (rows_per_task * group_size)) * group_size + floor(
        col("piece") / group_size
    )
    # Dropping a column between the two exchanges stops Catalyst from optimising the first one away.
    return (
        assigned.withColumn("relay", relay.cast("int"))
        .repartitionById(group_size**2, "relay")
        .drop("relay")
    )


def shuffle_into_shards(
    rows: DataFrame,
    num_shards: int,
    seed: int = 0,
    rows_per_task: int | None = None,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Assign each row a `shard` and a `slot` in it, both contiguous from 0. Shard sizes differ by at most one row.

    All permutations are equally likely, and the result is deterministic for the same files and `seed`. Rows are
    identified by file position rather than by value, so nulls, ties and duplicates each get their own slot. Any input
    other than a complete Parquet table is materialised first. With fewer rows than shards, the last shards are empty.
    Existing `shard` and `slot` columns are overwritten.

    Regardless of shard size, no task sorts more than `rows_per_task` rows, which defaults to the number stored in
    `STORED_BYTES_PER_TASK`. With more than `max_fan_out` chunks the shuffle runs in two stages, with the same result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    indexed, files = _with_file_positions(rows) or _with_file_positions(
        materialize(rows, "unsharded")
    )
    counts, rows_per_task = files[
        "rows"
    ].to_numpy(), rows_per_task or _estimate_rows_per_task(files)
    file_offsets = dict(
        zip(files["file"].to_pylist(), (np.cumsum(counts) - counts).tolist())
    )
    sizes = compute_chunk_sizes(int(counts.sum()), num_shards, rows_per_task)

    @arrow_udf("number bigint, piece int")
    def assign_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        get_chunks = lru_cache(maxsize=2)(
            lambda partition: assign_rows_to_chunks(
                partition, sizes, rows_per_task, seed
            )
        )
        for file_ids, row_indices in batches:
            encoded_files = file_ids.dictionary_encode()
            starts = np.array(
                [
                    file_offsets[file_id]
                    for file_id in encoded_files.dictionary.to_pylist()
                ]
            )
            row_numbers = (
                starts[encoded_files.indices.to_numpy()] + row_indices.to_numpy()
            )
            partitions, offsets = np.divmod(row_numbers, rows_per_task)
            chunks = np.empty(len(row_numbers), np.int32)
            for partition in np.unique(partitions).tolist():
                chunks[partitions == partition] = get_chunks(partition)[
                    offsets[partitions == partition]
                ]
            yield pa.StructArray.from_arrays([row_numbers, chunks], ["number", "piece"])

    chunk = col("piece")
    chunks_per_shard = sizes.shape[1]
    assigned = indexed.select(
        "row", assign_chunks("file", "line").alias("dealt")
    ).select("row", "dealt.*")
    if sizes.size > max_fan_out:
        assigned = _shuffle_via_relays(assigned, sizes.size, rows_per_task)
    assigned = assigned.repartitionById(sizes.size, chunk)
    position = (
        row_number().over(
            Window.partitionBy(chunk).orderBy(xxhash64(lit(seed), "number"), "number")
        )
        - 1
    )
    with_slots = assigned.withColumn(
        "slot", (chunk % chunks_per_shard).cast("bigint") * rows_per_task + position
    )
    return unpack_row(
        with_slots,
        struct(floor(chunk / chunks_per_shard).cast("int").alias("shard"), "slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the result of `shuffle_into_shards` to `<output_dir>/shard=<n>/`. File names sort in slot order.

    `output_dir` must not exist yet.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
