"""Tests for sharding: exact shard sizes, uniform shuffling and deterministic output."""

import math
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import array_repeat, col, explode

from aislemeter.llm import sharding
from aislemeter.llm.queries import shard_assignment
from aislemeter.llm.sharding import (
    assign_rows_to_chunks,
    sample_hypergeometric,
    compute_chunk_sizes,
    shuffle_into_shards,
    write_shards,
)
from aislemeter.session import setting
from tests.llm.support import (
    collect_checking_passthrough,
    make_documents_df,
    edge_case_documents,
    get_query_plan,
)
from tests.support import read_table_rows


def assert_exact_slots(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row["shard"], row["slot"]) for row in rows) == expected


@pytest.fixture(scope="module")
def numbers(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("numbers") / "table")
    spark.range(0, 2003, 1, 3).write.option("parquet.block.size", 1024).parquet(path)
    return spark.read.parquet(path)


def test_chunk_assignments_are_uniformly_distributed():
    sizes = compute_chunk_sizes(5, 2, 2)
    assignment_counts = Counter(
        tuple(
            np.concatenate(
                [
                    assign_rows_to_chunks(partition, sizes, 2, seed)
                    for partition in range(3)
                ]
            )
        )
        for seed in range(3000)
    )
    assert len(assignment_counts) == 30
    # 99.9th percentile of the chi-squared distribution with 29 degrees of freedom.
    assert sum((count - 100) ** 2 / 100 for count in assignment_counts.values()) < 58.3


def test_sampler_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    observed = Counter(
        sample_hypergeometric(rng, np.array([4, 8]), 7)[0] for _ in range(5000)
    )
    expected = {
        k: 5000 * math.comb(4, k) * math.comb(8, 7 - k) / math.comb(12, 7)
        for k in range(5)
    }
    # 99.9th percentile of the chi-squared distribution with 4 degrees of freedom.
    assert (
        sum((observed[k] - count) ** 2 / count for k, count in expected.items()) < 18.47
    )


def test_samples_from_trillion_rows_have_hypergeometric_stddev():
    rng = np.random.default_rng(0)
    counts = np.array([5, 0, 5]) * 10**11
    samples = np.array(
        [sample_hypergeometric(rng, counts, 5 * 10**11) for _ in range(2000)]
    )
    assert set(samples.sum(axis=1)) == {5 * 10**11}
    assert samples.std(axis=0) == pytest.approx([250_000, 0, 250_000], rel=0.05)


@pytest.mark.parametrize("shards", [1, 3, 50])
def test_assigns_unique_slots_to_edge_case_rows(spark, shards):
    rows = [*edge_case_documents(), *[(1, "cópia")] * 20]
    sharded_rows = collect_checking_passthrough(
        shuffle_into_shards(
            make_documents_df(spark, rows).selectExpr("*", "'x' AS slot"), shards, 0, 4
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in sharded_rows) == Counter(
        rows
    )
    assert_exact_slots(sharded_rows, shards)


def test_parquet_input_shuffles_once_and_order_is_independent_of_splits(
    spark, numbers, capsys
):
    def get_shuffled_ids(seed):
        return [
            row.id
            for row in shuffle_into_shards(numbers, 4, seed, 200)
            .orderBy("shard", "slot")
            .collect()
        ]

    assert (
        len(
            re.findall(
                "Exchange", get_query_plan(shuffle_into_shards(numbers, 4), capsys)
            )
        )
        == 1
    )
    baseline_ids = get_shuffled_ids(0)
    with setting(spark, "spark.sql.files.maxPartitionBytes", 2048):
        assert get_shuffled_ids(0) == baseline_ids != get_shuffled_ids(1)
    assert abs(np.corrcoef(baseline_ids, range(len(baseline_ids)))[0, 1]) < 0.1
    assert 0.45 < np.mean(np.diff(baseline_ids) > 0) < 0.55


@pytest.mark.parametrize("max_fan_out, exchanges", [(100, 1), (4, 2)])
def test_global_order_matches_reference_permutation(
    numbers, capsys, max_fan_out, exchanges
):
    def hash_row_id(row_id):
        seed = xxhash.xxh64_intdigest((5).to_bytes(4, "little"), 42)
        return int.from_bytes(
            xxhash.xxh64_digest(row_id.to_bytes(8, "little"), seed), signed=True
        )

    sizes = compute_chunk_sizes(2003, 3, 100)
    chunk_ids = np.concatenate(
        [assign_rows_to_chunks(partition, sizes, 100, 5) for partition in range(21)]
    )
    sharded_df = shuffle_into_shards(numbers, 3, 5, 100, max_fan_out)
    sorted_rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    assert [row.id for row in sorted_rows] == sorted(
        range(2003), key=lambda row_id: (chunk_ids[row_id], hash_row_id(row_id))
    )
    assert get_query_plan(sharded_df.select("*"), capsys).count("Exchange") == exchanges


def test_chunks_are_sized_by_input_file_bytes(numbers, monkeypatch):
    file_sizes = dict(
        numbers.select("_metadata.file_name", "_metadata.file_size").collect()
    )
    monkeypatch.setattr(
        sharding, "STORED_BYTES_PER_TASK", sum(file_sizes.values()) // 7
    )
    assert shuffle_into_shards(numbers, 2).rdd.getNumPartitions() == 8


def test_slots_are_exact_when_rows_are_dropped_or_duplicated_after_scan(numbers):
    exploded_df = numbers.withColumn(
        "copy", explode(array_repeat("id", (col("id") % 3).cast("int")))
    )
    assert_exact_slots(
        shuffle_into_shards(exploded_df, 7, rows_per_task=500).collect(), 7
    )


def test_written_shards_are_sorted_by_slot(numbers, tmp_path):
    write_shards(
        shuffle_into_shards(numbers, 2, rows_per_task=300), str(tmp_path / "shards")
    )
    paths = sorted(tmp_path.glob("shards/shard=0/part-*"))
    assert [
        slot for path in paths for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(1002))


def test_empty_input(spark):
    assert shuffle_into_shards(make_documents_df(spark, []), 3).collect() == []


def test_sample_data_has_expected_sizes_checksums_and_slots(spark, data_dirs):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(data_dirs["sf0.01"], "documents")
    }
    rows = shard_assignment(spark, data_dirs["sf0.01"]).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in texts.items()
    )
    assert_exact_slots(rows, 40)


def test_null_text_has_size_and_checksum_of_empty_text(spark, tmp_path):
    make_documents_df(spark, [(1, None)]).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert shard_assignment(spark, str(tmp_path)).collect() == [
        (1, 16, 0, "rows", 0, 0, None)
    ]
