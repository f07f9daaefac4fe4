"""Tests for the quality classifier: gradients, full-text coverage and held-out accuracy."""

import statistics

import numpy as np
import pytest

from aislemeter.llm import quality
from aislemeter.llm.quality import (
    ConvNet,
    compute_gradient,
    init_network,
    probabilities,
    score_quality,
    train_quality_model,
)
from aislemeter.llm.queries import quality_scores
from tests.llm.support import (
    collect_checking_passthrough,
    make_documents_df,
    edge_case_documents,
    random_text,
)
from tests.support import read_table_rows

LABELS_SCHEMA = "doc_id bigint, label int"
CHUNK_BYTES = quality.CHUNK_BYTES


def test_classifies_held_out_documents(spark, data_dirs):
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(data_dirs["sf0.1"], "labels")
    }
    rows = quality_scores(spark, data_dirs["sf0.1"]).collect()
    assert len(rows) == len(read_table_rows(data_dirs["sf0.1"], "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert len(held_out_rows) >= 100
        assert statistics.fmean(row.predicted == label for row in held_out_rows) >= 0.95


def reference_probability(network, text):
    """Compute the predicted probability with a naive forward pass, one position at a time."""
    width = network.filters.shape[1]
    num_positions = len(text) + 1
    embedded = network.embeddings[[256, *text, *[256] * (CHUNK_BYTES + width)]]
    chunk_features, chunk_sizes = [], []
    for start in range(0, num_positions, CHUNK_BYTES):
        windows = [
            embedded[position : position + width]
            for position in range(start, start + CHUNK_BYTES)
        ]
        responses = [
            (network.filters * window).sum(axis=(1, 2)) + network.filter_biases
            for window in windows
        ]
        chunk_features.append(np.max(responses, axis=0, initial=0))
        chunk_sizes.append(min(CHUNK_BYTES, num_positions - start))
    features = np.concatenate(
        [
            np.max(chunk_features, axis=0),
            np.average(chunk_features, axis=0, weights=chunk_sizes),
        ]
    )
    return 1 / (1 + np.exp(-features @ network.weights - network.bias[0]))


def test_scores_match_reference_convolution(spark):
    rng = np.random.default_rng(1)
    network = ConvNet(
        *(rng.normal(0, 0.3, param.shape) for param in init_network(rng, filters=4))
    )
    texts = [
        "",
        "ação 😀",
        *[random_text(length, 400)[:length] for length in (254, 255, 256, 257, 1500)],
    ]
    scores = [
        row.score
        for row in score_quality(
            make_documents_df(spark, enumerate(texts)), network
        ).collect()
    ]
    assert scores == pytest.approx(
        [reference_probability(network, text.encode()) for text in texts]
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    labels = np.array([1.0, 0.0, 1.0])
    network = ConvNet(
        *(rng.normal(0, 0.4, param.shape) for param in init_network(rng, filters=3))
    )
    texts = [random_text(1, 150).encode(), b"", "ação!".encode()]

    def compute_loss(direction, step):
        predicted = probabilities(
            ConvNet(
                *(param + step * delta for param, delta in zip(network, direction))
            ),
            texts,
        )
        return -np.log(np.where(labels == 1, predicted, 1 - predicted)).mean()

    for param_index, gradient in enumerate(compute_gradient(network, texts, labels)):
        direction = [
            rng.normal(0, 1, param.shape) * (i == param_index)
            for i, param in enumerate(network)
        ]
        finite_difference = (
            compute_loss(direction, 1e-6) - compute_loss(direction, -1e-6)
        ) / 2e-6
        assert (gradient * direction[param_index]).sum() == pytest.approx(
            finite_difference, rel=1e-4
        )


def test_detects_pattern_at_any_offset_including_chunk_boundaries():
    embeddings = (np.arange(257) == ord("#"))[:, None].astype(float)
    detector = ConvNet(
        embeddings,
        np.ones((1, 5, 1)),
        np.array([-4.0]),
        np.array([-20.0, 0.0]),
        np.array([10.0]),
    )
    texts_with_pattern = [
        b"a" * offset + b"#####" + b"a" * (600 - offset) for offset in range(601)
    ]
    assert probabilities(detector, texts_with_pattern).max() < 0.01
    assert probabilities(detector, [b"a" * 2_000_000 + b"#####"])[0] < 0.01
    assert (
        probabilities(
            detector, [b"####" + b"a" * length + b"####" for length in range(240, 260)]
        ).min()
        > 0.99
    )


def test_training_is_order_independent_and_scoring_handles_edge_cases(spark):
    rows = [
        *edge_case_documents(),
        *[
            (doc_id, random_text(doc_id, 40).replace(" ", " " if doc_id % 2 else "$$ "))
            for doc_id in range(20)
        ],
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(16)] * 2 + [
        (-1, 0),
        (-5, 0),
        (-5, 1),
        (-2, None),
        (None, 1),
        (99, 1),
    ]
    forward_model, reversed_model = (
        train_quality_model(
            make_documents_df(spark, rows[::stride]),
            spark.createDataFrame(labels[::stride], LABELS_SCHEMA),
            steps=40,
        )
        for stride in (1, -1)
    )
    assert all(map(np.array_equal, forward_model, reversed_model))
    scored_rows = collect_checking_passthrough(
        score_quality(
            make_documents_df(spark, rows).selectExpr("*", "'x' AS score"),
            forward_model,
        )
    )
    scores = {row["doc_id"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(rows) and scores[-1] == pytest.approx(scores[-2])
    assert [round(scores[doc_id]) for doc_id in range(16, 20)] == [0, 1, 0, 1]


@pytest.mark.parametrize(
    "max_examples, max_bytes, expected", [(7, 1000, 7), (50, 45, 4)]
)
def test_training_sample_respects_example_and_byte_limits(
    spark, monkeypatch, max_examples, max_bytes, expected
):
    monkeypatch.setattr(quality, "_fit", lambda texts, *_: texts)
    df = make_documents_df(spark, [(doc_id, f"{doc_id:010}") for doc_id in range(30)])
    assert (
        len(
            train_quality_model(
                df, df.selectExpr("doc_id", "1 AS label"), max_examples, max_bytes
            )
        )
        == expected
    )


def test_empty_inputs(spark):
    untrained_model = train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABELS_SCHEMA)
    )
    assert score_quality(make_documents_df(spark, []), untrained_model).collect() == []
    assert (
        score_quality(make_documents_df(spark, [(1, "texto")]), untrained_model)
        .first()
        .score
        == 0.5
    )
