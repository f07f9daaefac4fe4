"""Tests for deduplicating repeated runs of lines, checked against a brute-force reference."""

import random
import re

import pytest

from aislemeter.llm.lines import drop_repeated_runs
from aislemeter.llm.queries import repeated_lines_removed
from tests.llm.support import (
    collect_checking_passthrough,
    make_documents_df,
    edge_case_documents,
    get_query_plan,
    run_reference_sql,
)
from tests.support import assert_same_rows


def expected_rows(rows, min_lines, min_bytes):
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed = (text or "").split("\n"), set()
        non_blank = [
            (line_number, line.encode().strip())
            for line_number, line in enumerate(lines)
            if line.encode().strip()
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, min(start + min_lines, len(non_blank)) + 1):
                line_numbers, run = zip(*non_blank[start:end])
                if run in seen and (
                    len(run) == min_lines or sum(map(len, run)) >= min_bytes
                ):
                    removed.update(line_numbers)
                seen.add(run)
        cleaned_text = text and "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        results[doc_id] = {
            "doc_id": doc_id,
            "text": cleaned_text,
            "removed_lines": sorted(removed),
        }
    return [results[doc_id] for doc_id, _ in rows]


@pytest.mark.parametrize("min_lines, min_bytes", [(1, 200), (3, 24), (5, 1000)])
def test_winnowing_finds_every_repeated_run(spark, min_lines, min_bytes):
    rng = random.Random(min_lines)
    lines = [
        "",
        " ",
        "a",
        " a\r",
        "A",
        "é" * 6,
        "c" * 12,
        "d" * 30,
        *map(str, range(9 - min_lines)),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in range(150)
    ]
    rows += [
        *edge_case_documents(),
        (200, "x\n" * 500),
        *[(doc_id, "um\ndois\ntrês\nfim\n!") for doc_id in range(300, 800)],
    ]
    cleaned_df = drop_repeated_runs(
        make_documents_df(spark, rows).selectExpr("*", "0 AS removed_lines"),
        min_lines,
        min_bytes,
    )
    assert_same_rows(
        collect_checking_passthrough(cleaned_df),
        expected_rows(rows, min_lines, min_bytes),
    )


def test_removes_repeated_half_of_long_document(spark):
    half = "\n".join(map(str, range(30_000)))
    assert (
        drop_repeated_runs(make_documents_df(spark, [(1, f"{half}\n{half}\nfim")]))
        .first()
        .text
        == f"{half}\nfim"
    )


def test_empty_input(spark):
    assert drop_repeated_runs(make_documents_df(spark, [])).collect() == []


def test_sample_data_matches_reference_sql_without_python_udfs(
    spark, data_dirs, capsys
):
    result_df = repeated_lines_removed(spark, data_dirs["sf0.01"])
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df, capsys))
    assert_same_rows(
        result_df, run_reference_sql("repeated_lines_removed", data_dirs["sf0.01"])
    )
