"""Tests for language identification: held-out accuracy, full-text scoring and undetermined languages."""

import statistics
import tracemalloc
from zlib import crc32

import numpy as np
import pytest

from aislemeter.llm.batches import splitmix64
from aislemeter.llm.language import (
    sum_trigram_vectors,
    identify_language,
    filter_by_language,
    fit_prototypes,
)
from aislemeter.llm.queries import document_languages
from tests.llm.support import (
    collect_checking_passthrough,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import read_table_rows

ALPHABETS = {"greek": "αβγδε", "latin": "abcde", "han": "日本語文字"}
LANG_COLUMN_DDL = ", lang string"


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (0, random_text(seed, 300, letters), lang)
        for lang, letters in ALPHABETS.items()
        for seed in range(5)
    ]
    return make_documents_df(
        spark,
        [*rows, (1, None, "greek"), (2, "zzz", None), (3, "123", "digits")],
        LANG_COLUMN_DDL,
    )


@pytest.fixture(scope="module")
def prototypes(labelled):
    return fit_prototypes(labelled)


def test_identifies_held_out_documents(spark, data_dirs):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(data_dirs["sf0.01"], "documents")
    }
    rows = document_languages(spark, data_dirs["sf0.01"]).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        0 <= row.score <= 1 and row.held_out == (crc32(b"%d" % row.doc_id) % 5 == 0)
        for row in rows
    )
    assert (
        statistics.fmean(
            row.lang_pred == labels[row.doc_id] for row in rows if row.held_out
        )
        >= 0.98
    )


def reference_profile(text):
    """Sum the text's trigram vectors, each the product of its letter vectors rotated by position."""
    code_points = [0, *[ord(char.lower()) if char.isalpha() else 0 for char in text], 0]
    lanes = splitmix64(np.arange(16, dtype=np.uint64) + 2**32)
    vectors = {
        code: 1 - 2 * np.unpackbits(splitmix64(lanes + code).view(np.uint8)).astype(int)
        for code in set(code_points)
    }
    trigrams = [
        trigram
        for trigram in zip(code_points, code_points[1:], code_points[2:])
        if trigram[1]
    ]
    return sum(
        np.roll(vectors[first], 128) * np.roll(vectors[second], 64) * vectors[third]
        for first, second, third in trigrams
    )


def test_prototypes_and_scores_match_reference(spark, labelled, prototypes):
    rows = labelled.filter("text IS NOT NULL").collect()
    expected = np.array(
        [
            sum(reference_profile(row.text) for row in rows if row.lang == lang)
            for lang in sorted(ALPHABETS)
        ]
    )
    assert np.array_equal(prototypes.vectors, expected)

    texts = ["Abba, cede! 12 αβ", "日本語 e", random_text(7, 900, "abγδε")]
    for text, row in zip(
        texts,
        identify_language(
            make_documents_df(spark, enumerate(texts)), prototypes
        ).collect(),
    ):
        cosines = (
            expected
            @ reference_profile(text)
            / np.linalg.norm(expected, axis=1)
            / np.linalg.norm(reference_profile(text))
        )
        assert (row.lang_pred, row.score) == (
            sorted(ALPHABETS)[cosines.argmax()],
            pytest.approx(cosines.max()),
        )


def test_long_text_profile_equals_sum_of_word_profiles():
    words = random_text("bundle", 3000).encode().split()
    text_profile, word_profile_sum = sum_trigram_vectors(
        [b", ".join(words).upper(), *words], [0] + [1] * len(words), 256, 0
    )
    assert np.array_equal(text_profile, word_profile_sum)


def test_large_alphabet_uses_bounded_memory():
    letters = "".join(map(chr, range(0x4E00, 0x5E00)))
    texts = [random_text(seed, 600, letters).encode() for seed in range(128)]
    tracemalloc.start()
    try:
        profiles = sum_trigram_vectors(texts, range(len(texts)), 256, 0)
        assert tracemalloc.get_traced_memory()[1] < 64 << 20
    finally:
        tracemalloc.stop()
    assert np.array_equal(profiles[-1:], sum_trigram_vectors(texts[-1:], [0], 256, 0))


def test_profile_depends_on_letter_order():
    forward_profile, reversed_profile = sum_trigram_vectors(
        [b"abc", b"cba"], [0, 1], 4096, 0
    )
    assert abs(np.corrcoef(forward_profile, reversed_profile)[0, 1]) < 0.1


def test_prototypes_ignore_nulls_and_are_independent_of_partitioning(
    labelled, prototypes
):
    assert prototypes.languages == ("greek", "han", "latin")
    assert np.array_equal(
        fit_prototypes(labelled.repartition(5)).vectors, prototypes.vectors
    )


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, prototypes):
    mixed_text = random_text(1, 20_000, ALPHABETS["latin"]) + random_text(
        2, 60_000, ALPHABETS["han"]
    )
    rows = [*edge_case_documents(), (1, "12 ?! 😀"), (2, "ΑΒΓΔ ΔΕΑ"), (3, mixed_text)]
    identified = collect_checking_passthrough(
        identify_language(
            make_documents_df(spark, rows).selectExpr("*", "7 AS score"), prototypes
        )
    )
    predictions = {
        row["doc_id"]: (row["lang_pred"], row["score"]) for row in identified
    }
    assert len(identified) == len(rows)
    assert {
        doc_id for doc_id, result in predictions.items() if result == ("und", 0.0)
    } == {-1, -2, -3, 1}
    assert (predictions[2][0], predictions[3][0]) == ("greek", "han")


def test_filter_drops_unknown_and_excluded_languages(spark, prototypes):
    df = make_documents_df(
        spark,
        enumerate(
            [
                *(
                    random_text(9, 200, letters)
                    for letters in [*ALPHABETS.values(), "абвгд"]
                ),
                None,
            ]
        ),
    )
    assert [
        row["doc_id"]
        for row in collect_checking_passthrough(filter_by_language(df, prototypes))
    ] == [0, 1, 2]
    assert [
        row.doc_id for row in filter_by_language(df, prototypes, ["latin"]).collect()
    ] == [1]


def test_ties_are_broken_alphabetically(spark):
    tied_df = make_documents_df(
        spark, [(1, "igual", "b"), (2, "igual", "a")], LANG_COLUMN_DDL
    )
    assert {
        row.lang_pred
        for row in identify_language(tied_df, fit_prototypes(tied_df)).collect()
    } == {"a"}


def test_empty_inputs(spark, labelled, prototypes):
    assert identify_language(make_documents_df(spark, []), prototypes).collect() == []
    empty_prototypes = fit_prototypes(labelled.limit(0))
    assert {
        row.lang_pred for row in identify_language(labelled, empty_prototypes).collect()
    } == {"und"}
    assert (
        filter_by_language(
            make_documents_df(spark, [(1, None), (2, "123")]), empty_prototypes
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="No language"):
        filter_by_language(labelled, empty_prototypes)
