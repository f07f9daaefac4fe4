"""Compare cached token counts with counts from the underlying tokenizers."""

import json
import os
from dataclasses import replace
from functools import cache, partial
from pathlib import Path

import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from aislemeter.llm import token_counts
from aislemeter.llm.affected import split_affected
from aislemeter.llm.encoders import (
    load_encoder,
    make_token_counter,
    make_cached_word_counter,
)
from aislemeter.llm.queries import document_token_counts
from aislemeter.llm.token_counts import count_tokens, lookup_cache_entries, read_cache
from tests.llm.support import (
    CLASHING_COLUMNS,
    collect_checking_passthrough,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import read_table_rows

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
# Normalisation edge cases: special tokens, whitespace variants and combining marks.
EDGE_CASE_FRAGMENTS = [
    *[
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|",
        "it",
        "'s",
        "'",
        "12",
        "!?",
        "ΟΔΟΣ",
        "İ",
        "e",
        "😀",
        "語",
    ],
    *[
        " ",
        "  ",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2003",
        "\0",
        "\u0301",
        "\u0338",
    ],
]


@cache
def plain_counter(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
    else:
        encode = partial(
            tokenizers.Tokenizer.from_file(path).encode, add_special_tokens=False
        )
    return lambda text: len(encode(text or ""))


def expected_counts(rows, name):
    counts = [
        (doc_id, len((text or "").encode()), plain_counter(name)(text))
        for doc_id, text in rows
    ]
    return sorted(counts, key=repr)


def collect_counts(result):
    return sorted(
        map(tuple, result.select("doc_id", "n_bytes", "n_tokens").collect()), key=repr
    )


@pytest.fixture(scope="module")
def count_words():
    encoder = load_encoder(WORDS)
    return make_cached_word_counter(make_token_counter(encoder.library, encoder.model))


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
        max_size=4,
    )
)
def test_cached_word_counter_matches_tokenizer(count_words, texts):
    assert count_words(texts) == list(map(plain_counter(WORDS), texts))


@pytest.mark.parametrize("name", [WORDS, BYTES, PIECES])
def test_edge_case_counts_match_tokenizer(spark, tmp_path, name):
    rows = [
        *edge_case_documents(),
        *enumerate(
            outer + inner + outer
            for outer in EDGE_CASE_FRAGMENTS
            for inner in EDGE_CASE_FRAGMENTS
        ),
    ]
    assert load_encoder(name).is_wordwise == (name == WORDS)
    input_df = make_documents_df(spark, rows).selectExpr("*", "'x' AS n_tokens")
    result = count_tokens(
        input_df,
        load_encoder(name),
        str(tmp_path),
        ["doc_id", "n_tokens", *CLASHING_COLUMNS],
    )
    assert collect_counts(result) == expected_counts(rows, name)
    assert not any(row["was_cached"] for row in collect_checking_passthrough(result))


@pytest.mark.parametrize("filter_bits", [1 << 20, 256, 2])
def test_only_distinct_cache_misses_are_encoded_and_appended(
    spark, tmp_path, monkeypatch, filter_bits
):
    monkeypatch.setattr(
        token_counts, "split_affected", partial(split_affected, filter_bits=filter_bits)
    )
    initial_rows = [
        (doc_id, random_text(doc_id if doc_id % 3 else 0, 20)) for doc_id in range(90)
    ]
    whitespace_variants = [
        (doc_id + 100, "\n" + text.replace(" ", " \t")) for doc_id, text in initial_rows
    ]
    new_rows = [
        (doc_id, random_text(min(doc_id, 220), 20)) for doc_id in range(200, 240)
    ]
    for rows, cache_hits, cache_size in [
        (initial_rows, 0, 61),
        (whitespace_variants + new_rows, 90, 82),
        (new_rows, 40, 82),
    ]:
        result = count_tokens(
            make_documents_df(spark, rows), load_encoder(WORDS), str(tmp_path)
        )
        assert collect_counts(result) == expected_counts(rows, WORDS)
        assert (
            result.filter("was_cached").count(),
            read_cache(spark, str(tmp_path)).count(),
        ) == (cache_hits, cache_size)


def test_cache_is_scoped_by_tokenizer_version_and_ignores_duplicate_entries(
    spark, tmp_path
):
    rows = [(1, "Olá,  mundo"), (2, "Olá, mundo")]
    count_tokens(make_documents_df(spark, rows), load_encoder(WORDS), str(tmp_path))
    for path in list(tmp_path.rglob("part-*.parquet")):
        path.with_name(f"copy-{path.name}").write_bytes(path.read_bytes())
    broken_encoder = replace(load_encoder(WORDS), model=b"")
    assert collect_counts(
        count_tokens(make_documents_df(spark, rows), broken_encoder, str(tmp_path))
    ) == expected_counts(rows, WORDS)
    assert collect_counts(
        count_tokens(make_documents_df(spark, rows), load_encoder(BYTES), str(tmp_path))
    ) == expected_counts(rows, BYTES)


def test_cache_lookup_prefilters_large_cache_by_batch_keys(spark, tmp_path):
    encoder = load_encoder(WORDS)
    # Synthetic counts: the text "7" is cached with a count of 7 tokens.
    entries_df = spark.range(200_000).selectExpr(
        "unhex(sha2(string(id), 256)) AS key", "id AS n_tokens"
    )
    entries_df.write.parquet(f"{tmp_path}/token_counts/tokenizer={encoder.version}")
    assert (
        50
        <= lookup_cache_entries(
            entries_df.filter("n_tokens < 50"), encoder, str(tmp_path)
        ).count()
        < 55
    )
    result = count_tokens(
        make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(50)]),
        encoder,
        str(tmp_path),
    )
    assert sorted(result.select("doc_id", "n_tokens").collect()) == [
        (doc_id, doc_id) for doc_id in range(50)
    ]


def test_edited_tokenizer_gets_new_version_and_ignores_truncation_and_padding(tmp_path):
    tokenizer = tokenizers.Tokenizer.from_buffer(load_encoder(WORDS).model)
    tokenizer.enable_truncation(3)
    tokenizer.enable_padding(length=50)
    tokenizer.add_tokens(["two words"])
    tokenizer.save(str(tmp_path / WORDS))
    edited_encoder = load_encoder(WORDS, str(tmp_path))
    assert (
        json.loads(edited_encoder.model)["truncation"]
        and edited_encoder.version != load_encoder(WORDS).version
    )
    assert not edited_encoder.is_wordwise
    assert make_token_counter(edited_encoder.library, edited_encoder.model)(
        ["a b c d two words"]
    ) == [5]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(
            make_documents_df(spark, []), load_encoder(WORDS), str(tmp_path)
        ).collect()
        == []
    )


def test_sample_data_counts_match_tokenizer(spark, data_dirs):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(data_dirs["sf0.01"], "documents")
    ]
    result = document_token_counts(spark, data_dirs["sf0.01"])
    assert collect_counts(result) == expected_counts(rows, WORDS)
    assert set(result.selectExpr("n_tokens > 2048", "over_limit").collect()) == {
        (True, True),
        (False, False),
    }
