"""Tests for the filter that lets unaffected rows skip the shuffle."""

import pytest

from aislemeter.llm.affected import split_affected


@pytest.mark.parametrize(
    "filter_bits, fewest_spared", [(1 << 20, 890), (256, 400), (64, 0)]
)
def test_split_preserves_rows_and_has_no_false_negatives(
    spark, filter_bits, fewest_spared
):
    splits = split_affected(
        spark.range(1000).toDF("key"), spark.range(100).toDF("key"), filter_bits
    )
    affected, unaffected = ([row.key for row in df.collect()] for df in splits)
    assert sorted(affected + unaffected) == list(range(1000))
    assert set(range(100)) <= set(affected) and len(unaffected) >= fewest_spared
