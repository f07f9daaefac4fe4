"""Tests for source mixing, checked against a reference budget allocation and a full sort of each source."""

import random
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql.functions import col
from xxhash import xxh64_intdigest

from aislemeter.llm.mixing import (
    count_copies,
    assign_cyclic_weights,
    plan_mix,
    sample_mix,
)
from aislemeter.llm.queries import source_mix
from tests.brute_force.values import group_rows
from tests.llm.support import (
    collect_checking_passthrough,
    make_documents_df,
    edge_case_documents,
)
from tests.support import read_table_rows

SOURCE_COLUMN_DDL = ", source string"
WEIGHTS_SCHEMA = "source string, weight double"


def allocate_budget(sizes, weights, budget, max_epochs):
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget * sum(sizes.values()) - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source
                for source, target in targets.items()
                if target > max_epochs * sizes[source]
            ]
        ):
            return targets | capped
        capped |= {source: max_epochs * sizes[source] for source in over_cap}


def sampling_hash(doc_id):
    return xxh64_intdigest(doc_id.to_bytes(8, "little"), xxh64_intdigest(bytes(4), 42))


def test_thresholds_select_prefix_closest_to_target_and_nest_across_budgets(spark):
    rng = random.Random(1)
    budgets = [0.01, 0.6, 1.7, 9.0]
    weights = {"hot": 1.0, "small": 3.0, None: 1.0}
    rows = [
        (doc_id, rng.choices(list(weights), [30, 1, 5])[0], rng.randint(1, 99))
        for doc_id in range(8000)
    ]
    df = spark.createDataFrame(rows, "doc_id bigint, source string, tokens int")
    plan = plan_mix(
        df,
        spark.createDataFrame(list(weights.items()), WEIGHTS_SCHEMA),
        budgets,
        2.5,
        col("tokens"),
    )
    sizes = {
        source: sum(row[2] for row in source_rows)
        for (source,), source_rows in group_rows(rows, 1).items()
    }

    previous_copies = Counter()
    for budget in budgets:
        sorted_rows = sorted(
            count_copies(df, plan, budget).collect(),
            key=lambda row: sampling_hash(row.doc_id),
        )
        for source, target in allocate_budget(sizes, weights, budget, 2.5).items():
            source_rows = [row for row in sorted_rows if row.source == source]
            prefix_sums = [0, *accumulate(row.tokens for row in source_rows * 3)]
            num_sampled = sum(row.copies for row in source_rows)
            assert (source_rows[0].source_size, source_rows[0].target) == pytest.approx(
                (sizes[source], target)
            )
            assert abs(prefix_sums[num_sampled] - target) == pytest.approx(
                min(abs(total - target) for total in prefix_sums)
            )
            assert Counter(
                row.doc_id for row in (source_rows * 3)[:num_sampled]
            ) == Counter({row.doc_id: row.copies for row in source_rows})
        assert previous_copies <= (
            previous_copies := Counter({row.doc_id: row.copies for row in sorted_rows})
        )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [(*row, "all") for row in edge_case_documents()] + [
        (1, "a", "unlisted"),
        (2, "a", "negative"),
        (3, "", "blank"),
    ]
    weights = [
        ("all", 1.0),
        ("all", None),
        ("negative", -1.0),
        ("blank", 5.0),
        ("absent", 5.0),
    ]
    df = make_documents_df(spark, rows, SOURCE_COLUMN_DDL)
    plan = plan_mix(
        df, spark.createDataFrame(weights, WEIGHTS_SCHEMA), [5], max_epochs=2
    )
    assert Counter(
        tuple(row.values())
        for row in collect_checking_passthrough(sample_mix(df, plan, 5))
    ) == Counter(rows[:-3] * 2)
    assert len(
        collect_checking_passthrough(
            count_copies(df.selectExpr("*", "'x' AS copies"), plan, 5)
        )
    ) == len(rows)


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    df = make_documents_df(
        spark,
        [(0, "", source) for source in [None, "é", "b", "Z", "", "b"]],
        SOURCE_COLUMN_DDL,
    )
    assert dict(assign_cyclic_weights(df, [5, 2, 1]).collect()) == {
        "": 5,
        "Z": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_empty_input(spark):
    df = make_documents_df(spark, [], SOURCE_COLUMN_DDL)
    assert (
        sample_mix(df, plan_mix(df, assign_cyclic_weights(df, [1]), [1]), 1).collect()
        == []
    )


def test_sample_data_matches_reference_allocation(spark, data_dirs):
    mixed_by_id = {
        row.doc_id: row for row in source_mix(spark, data_dirs["sf0.01"]).collect()
    }
    documents = read_table_rows(data_dirs["sf0.01"], "documents")
    docs_by_source = {
        source: docs for (source,), docs in group_rows(documents, "source").items()
    }
    sizes = {
        source: sum(len(row["text"].encode().split()) for row in docs)
        for source, docs in docs_by_source.items()
    }
    for source, target in allocate_budget(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    ).items():
        source_rows = [mixed_by_id.pop(row["doc_id"]) for row in docs_by_source[source]]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
    assert not mixed_by_id
