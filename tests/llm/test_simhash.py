"""Tests for SimHash near-duplicate grouping, checked against an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from aislemeter.llm.queries import near_duplicates
from aislemeter.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_spanning_edges,
)
from tests.llm.support import (
    collect_checking_passthrough,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, read_table_rows


def simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 2, min(len(words), 1)))
    bit_strings = [
        f"{xxh64_intdigest(b' '.join(words[start : start + 3]), 42):064b}"
        for start in shingle_starts
    ]
    return int(
        "0"
        + "".join(
            "01"[2 * column.count("1") > len(bit_strings)]
            for column in zip(*bit_strings)
        ),
        2,
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def groups(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components |= dict.fromkeys(
                merged := components[left] | components[right], merged
            )
    return components


def group_by_hamming_distance(fingerprints, max_distance=3):
    return groups(
        fingerprints,
        [
            (a, b)
            for a, b in combinations(set(fingerprints), 2)
            if (a ^ b).bit_count() <= max_distance
        ],
    )


def expected_groups(rows):
    fingerprints = [simhash(text) for _, text in rows]
    components = group_by_hamming_distance(fingerprints)
    doc_ids_by_component = {}
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        doc_ids_by_component.setdefault(min(components[fingerprint]), set()).add(doc_id)
    for (doc_id, _), fingerprint in zip(rows, fingerprints):
        yield doc_id, fingerprint, min(
            doc_ids_by_component[min(components[fingerprint])] - {None}, default=None
        )


@pytest.fixture(scope="module")
def rows():
    base_text = random_text("base", 400)
    variants = [
        (doc_id, f"{base_text} {random_text(doc_id, doc_id % 7)}".upper())
        for doc_id in range(40)
    ]
    return [
        *edge_case_documents(),
        *variants,
        (50, "Um"),
        (51, "um\x0bDOIS"),
        (52, "um dois"),
        (53, "um\xa0dois"),
        (None, "um"),
    ]


def test_groups_match_reference_on_edge_case_rows(spark, rows):
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": to_signed_int64(fingerprint),
            "component_id": component,
        }
        for doc_id, fingerprint, component in expected_groups(rows)
    ]
    assert_same_rows(near_duplicate_groups(make_documents_df(spark, rows)), expected)


def test_deduplication_keeps_exactly_one_row_per_group(spark, rows):
    deduplicated = [
        tuple(row.values())
        for row in collect_checking_passthrough(
            drop_near_duplicates(make_documents_df(spark, rows))
        )
    ]
    assert set(deduplicated) <= set(rows)
    assert sorted(map(str, dict(deduplicated))) == sorted(
        {str(component) for *_, component in expected_groups(rows)}
    )
    assert len(deduplicated) == len(dict(deduplicated))


@pytest.mark.parametrize(
    "max_distance, tile_rows",
    [(0, 1024), (1, 1024), (3, 1024), (3, 20), (4, 60), (6, 200)],
)
def test_spanning_edges_preserve_components_across_bit_positions_and_skewed_buckets(
    spark, max_distance, tile_rows
):
    rng, fingerprints = random.Random(1), set()
    for byte_positions in [
        subset for count in range(1, 8) for subset in combinations(range(8), count)
    ]:
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(1 << 8 * position + rng.randrange(8) for position in byte_positions),
        }
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(0, 64, 3), rng.randint(2, 6)))
        for _ in range(500)
    }

    df = spark.createDataFrame(
        [(to_signed_int64(fingerprint),) for fingerprint in fingerprints],
        "fingerprint bigint",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in find_spanning_edges(df, max_distance, tile_rows).collect()
    ]
    assert groups(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, max_distance
    )


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_sample_data_matches_reference_groups(spark, data_dirs):
    documents = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_dirs["sf0.01"], "documents")
    ]
    expected = [
        (doc_id, f"{fingerprint:016x}", component)
        for doc_id, fingerprint, component in expected_groups(documents)
    ]
    assert sorted(near_duplicates(spark, data_dirs["sf0.01"]).collect()) == sorted(
        expected
    )
