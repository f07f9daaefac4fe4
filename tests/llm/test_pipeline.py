"""Tests for the corpus pipeline, using clean documents with injected bad records."""

from collections import Counter

import pytest

import corpus_pipeline
from aislemeter.llm.tables import SCHEMAS, read_table
from aislemeter.sources.scratch import materialize
from aislemeter.sources.tables import table_path
from tests.llm.support import (
    collect_checking_passthrough,
    make_documents_df,
    random_text,
)

ALPHABETS = {"one": "abcde", "other": "vwxyz"}


def write_corpus(spark, data_dir, **tables):
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


def test_each_stage_removes_only_its_target_records(spark, tmp_path):
    question = random_text("question", 12, ALPHABETS["one"])
    clean_docs = {
        doc_id: (random_text(doc_id, 300, ALPHABETS[lang]), lang)
        for doc_id, lang in enumerate([*ALPHABETS] * 30)
    }
    bad_docs_by_stage = [
        {
            100: (None, "one"),
            101: ("12 34", "one"),
            102: (random_text(0, 300, "абвгд"), None),
        },
        {
            200: clean_docs[0],
            201: (clean_docs[1][0].upper().replace(" ", "\n"), "other"),
        },
        {300: (f"{random_text(300, 200, ALPHABETS['one'])} {question}", "one")},
    ]
    all_docs = clean_docs | {
        doc_id: doc
        for bad_docs in bad_docs_by_stage
        for doc_id, doc in bad_docs.items()
    }
    rows = [
        (doc_id, *doc, [None, "a", "b"][doc_id % 3], None)
        for doc_id, doc in all_docs.items()
    ]
    data_dir = write_corpus(spark, tmp_path, documents=rows, benchmark=[(1, question)])

    docs_df, counts = read_table(spark, data_dir, "documents"), [
        Counter(list(all_docs))
    ]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == read_table(spark, data_dir, "documents").dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir), name)
        assert {row[:5] for row in docs_df.collect()} <= set(rows)
        counts.append(Counter(row.doc_id for row in docs_df.collect()))

    assert [set(before - after) for before, after in zip(counts, counts[1:4])] == list(
        map(set, bad_docs_by_stage)
    )
    assert (
        max(counts[4].values()) == 2
        and abs(counts[4].total() - 1.5 * len(clean_docs)) <= 1
    )
    assert counts[5] == counts[4]
    assert {row["count"] for row in docs_df.groupBy("shard").count().collect()} == {
        2,
        3,
    }


def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path):
    duplicate_row = (5, random_text(5, 300, ALPHABETS["one"]), "one", "a", None)
    rows = [
        (1, None, None, None, None),
        (2, "", "one", "a", 0),
        duplicate_row,
        duplicate_row,
    ]
    rows.append((None, random_text(3, 300, ALPHABETS["one"]), None, None, None))
    rows.append((4, random_text(4, 200_000, ALPHABETS["one"]), "one", "b", None))
    docs_df = materialize(
        make_documents_df(spark, rows, ", lang string, source string, n_chars bigint"),
        "odd",
    )
    data_dir = write_corpus(spark, tmp_path, benchmark=[(None, None), (1, "")])
    counts_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        result = [
            tuple(row.values())[:5]
            for row in collect_checking_passthrough(stage(spark, docs_df, data_dir))
        ]
        assert set(result) <= set(rows)
        counts_by_stage[name] = Counter(row[0] for row in result)

    assert counts_by_stage["language_id"] == {None: 1, 4: 1, 5: 2}
    assert counts_by_stage["near_dedup"] == {1: 1, None: 1, 4: 1, 5: 1}
    assert (
        counts_by_stage["decontamination"]
        == counts_by_stage["sharding"]
        == Counter(row[0] for row in rows)
    )
    assert (
        counts_by_stage["source_mixing"][None],
        counts_by_stage["source_mixing"][5],
    ) == (2, 4)


def test_corpus_without_language_labels_raises_instead_of_dropping_all_rows(
    spark, tmp_path
):
    with pytest.raises(ValueError, match="No language"):
        corpus_pipeline.run(
            spark,
            write_corpus(
                spark, tmp_path, documents=[(1, "texto", None, "a", 5)], benchmark=[]
            ),
        )


def test_empty_corpus_returns_no_rows_and_preserves_session_config(spark, tmp_path):
    session = spark.newSession()
    data_dir = write_corpus(session, tmp_path, documents=[], benchmark=[])
    original_conf = session.conf.getAll
    assert corpus_pipeline.run(session, data_dir).collect() == []
    assert session.conf.getAll == original_conf
