"""Document quality classifier based on a small byte-level convolutional network.

Each document is split into chunks that overlap by the filter width, so no byte window is lost at a boundary. The bytes
are embedded, convolved with learned filters and max-pooled per chunk. The max and mean of the chunk activations feed a
single logistic unit, which captures both whether a pattern occurs and how widespread it is.

The network is trained on a bounded sample of labelled documents. Scoring does not require a shuffle.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, coalesce, col, length, lit, xxhash64

from aislemeter.llm.batches import map_texts

MAX_EXAMPLES = 8_000
MAX_EXAMPLE_BYTES = 64 << 20
CHUNK_BYTES = 256

_PADDING_ID = 256
_CHUNKS_PER_BATCH = 32
_BATCH_DOCUMENTS = 32
_LEARNING_RATE = 0.02
_WEIGHT_DECAY = 0.001


class ConvNet(NamedTuple):
    """Network parameters or their gradients. `filters` has shape (filters, width, embedding_dim)."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class ChunkBatch(NamedTuple):
    """A batch of chunked documents.

    For each chunk, `codes` holds its byte ids, `owners` its document index and `shares` its fraction of the document's
    length. `firsts` holds the index of each document's first chunk.
    """

    codes: np.ndarray
    owners: np.ndarray
    shares: np.ndarray
    firsts: np.ndarray


def init_network(
    rng: np.random.Generator, filters: int = 32, width: int = 5, embedding_dim: int = 8
) -> ConvNet:
    """Initialise an untrained network that predicts 0.5 for every document."""
    params = (
        rng.normal(0, 1, (_PADDING_ID + 1, embedding_dim)),
        rng.normal(
            0, 0.3 / np.sqrt(width * embedding_dim), (filters, width, embedding_dim)
        ),
        np.zeros(filters),
        np.zeros(2 * filters),
        np.zeros(1),
    )
    return ConvNet(*(param.astype(np.float32) for param in params))


def chunk_texts(texts: Sequence[bytes], width: int) -> ChunkBatch:
    """Pad each text at both ends and split it into overlapping chunks. An empty text produces one chunk."""
    lengths = np.array([len(text) + 1 for text in texts])
    chunk_counts = -(-lengths // CHUNK_BYTES)
    first_chunks = np.cumsum(chunk_counts) - chunk_counts
    doc_idx = np.repeat(np.arange(len(texts)), chunk_counts)
    starts = np.arange(len(doc_idx)) * CHUNK_BYTES + doc_idx * width
    buffer = np.full(starts[-1] + CHUNK_BYTES + width, _PADDING_ID, np.uint16)
    for text, start in zip(texts, starts[first_chunks] + 1):
        buffer[start : start + len(text)] = np.frombuffer(text, np.uint8)
    remaining = (
        lengths[doc_idx]
        - (np.arange(len(doc_idx)) - first_chunks[doc_idx]) * CHUNK_BYTES
    )
    fractions = (remaining.clip(max=CHUNK_BYTES) / lengths[doc_idx])[:, None]
    return ChunkBatch(
        sliding_window_view(buffer, CHUNK_BYTES + width - 1)[starts],
        doc_idx,
        fractions,
        first_chunks,
    )


def _convolve_chunks(network: ConvNet, byte_ids: np.ndarray) -> Iterator[np.ndarray]:
    """Convolve the chunks in batches, yielding feature maps of shape (filters, chunks, positions)."""
    filters, width, embedding_dim = network.filters.shape
    for start in range(0, len(byte_ids), _CHUNKS_PER_BATCH):
        embedded = network.embeddings.take(
            byte_ids[start : start + _CHUNKS_PER_BATCH], axis=0
        )
        windows = sliding_window_view(
            embedded.reshape(len(embedded), -1), width * embedding_dim, axis=1
        )[:, ::embedding_dim]
        feature_maps = (
            network.filters.reshape(filters, -1)
            @ windows.reshape(-1, width * embedding_dim).T
        )
        yield feature_maps.reshape(filters, len(embedded), CHUNK_BYTES)


def _forward_from_maxima(
    network: ConvNet, chunks: ChunkBatch, maxima: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute chunk activations, document features and document probabilities from the per-chunk `maxima`."""
    activations = (maxima + network.filter_biases).clip(min=0)
    max_pooled = np.maximum.reduceat(activations, chunks.firsts)
    mean_pooled = np.add.reduceat(activations * chunks.shares, chunks.firsts)
    features = np.hstack([max_pooled, mean_pooled])
    return (
        activations,
        features,
        (1 + np.tanh((features @ network.weights + network.bias) / 2)) / 2,
    )


def probabilities(network: ConvNet, texts: Sequence[bytes]) -> np.ndarray:
    """Return the predicted probability of label 1 for each text."""
    chunks = chunk_texts(texts, network.filters.shape[1])
    maxima = np.vstack(
        [batch.max(axis=2).T for batch in _convolve_chunks(network, chunks.codes)]
    )
    return _forward_from_maxima(network, chunks, maxima)[2]


def compute_gradient(
    network: ConvNet, texts: Sequence[bytes], labels: np.ndarray
) -> ConvNet:
    """Compute the gradient of the mean cross-entropy loss. Max pooling backpropagates only to the argmax windows."""
    filters, width, _ = network.filters.shape
    chunks = chunk_texts(texts, width)
    pooled = [
        (batch.max(axis=2).T, batch.argmax(axis=2).T)
        for batch in _convolve_chunks(network, chunks.codes)
    ]
    maxima, argmax = map(np.vstack, zip(*pooled))
    activations, features, predictions = _forward_from_maxima(network, chunks, maxima)

    grad_logits = (predictions - labels) / len(labels)
    is_max = activations == features[chunks.owners, :filters]
    tie_counts = np.add.reduceat(is_max, chunks.firsts, dtype=int)[chunks.owners]
    activation_weights = (
        network.weights[:filters] * is_max / tie_counts
        + network.weights[filters:] * chunks.shares
    )
    grad_maxima = (
        grad_logits[chunks.owners, None] * activation_weights * (activations > 0)
    )

    argmax_windows = chunks.codes[
        np.arange(len(argmax))[:, None, None], argmax[:, :, None] + np.arange(width)
    ]
    flat_idx = (
        np.arange(filters * width).reshape(filters, width) * (_PADDING_ID + 1)
        + argmax_windows
    )
    grad_by_byte = np.bincount(
        flat_idx.ravel(),
        np.repeat(grad_maxima.ravel(), width),
        filters * width * (_PADDING_ID + 1),
    )
    grad_by_byte = grad_by_byte.reshape(filters * width, _PADDING_ID + 1)
    return ConvNet(
        grad_by_byte.T @ network.filters.reshape(filters * width, -1),
        (grad_by_byte @ network.embeddings).reshape(network.filters.shape),
        grad_maxima.sum(axis=0),
        grad_logits @ features,
        grad_logits.sum(keepdims=True),
    )


def _fit(texts: Sequence[bytes], labels: np.ndarray, steps: int, seed: int) -> ConvNet:
    """Train with Adam (Kingma and Ba, 2015), using class-balanced sampling and linear learning rate decay."""
    rng = np.random.default_rng(seed)
    network = init_network(rng)
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    classes = labels.round().astype(int)
    sample_weights = 1 / np.bincount(classes)[classes]
    for step in range(1, steps + 1 if texts else 0):
        batch_idx = rng.choice(
            len(texts), _BATCH_DOCUMENTS, p=sample_weights / sample_weights.sum()
        )
        grads = compute_gradient(
            network, [texts[i] for i in batch_idx], labels[batch_idx]
        )
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / steps)
        for param, grad, m, v in zip(network, grads, first_moments, second_moments):
            grad += _WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return network


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int
) -> pa.Table:
    """Collect untruncated texts and their labels in hash order, up to `max_rows` rows and `max_bytes` total bytes."""
    valid_labels = labels.select("doc_id", col("label").cast("double")).filter(
        col("label").between(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(avg("label").alias("label"))
    sort_keys = [xxhash64(lit(seed), "doc_id"), col("doc_id")]
    sampled_labels = (
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(max_rows)
    )

    texts = documents.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    examples = texts.join(broadcast(sampled_labels), "doc_id").withColumn(
        "digest", xxhash64("text")
    )
    sizes = examples.select("doc_id", "digest", length("text").alias("size")).filter(
        col("size") <= max_bytes
    )
    sizes = sizes.distinct().orderBy(*sort_keys, "digest").limit(max_rows)
    cumulative_bytes = F.sum("size").over(
        Window.partitionBy(col("size").isNull()).orderBy(*sort_keys, "digest")
    )
    within_budget = sizes.withColumn("filled", cumulative_bytes).filter(
        col("filled") <= max_bytes
    )
    sample = examples.join(
        broadcast(within_budget), ["doc_id", "digest"], "left_semi"
    ).distinct()
    return sample.toArrow().sort_by([("doc_id", "ascending"), ("digest", "ascending")])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_example_bytes: int = MAX_EXAMPLE_BYTES,
    steps: int = 300,
    seed: int = 0,
) -> ConvNet:
    """Train a network on the `documents` (doc_id, text) that have a `label` of 0 or 1 in `labels` (doc_id, label).

    Training uses at most `max_examples` untruncated documents totalling at most `max_example_bytes`. They are sampled
    by a hash of their id, so the result is independent of row order. Null ids and labels are ignored, rows are
    deduplicated, and conflicting labels for a document are averaged. Both classes are weighted equally regardless of
    class imbalance. If there are no examples, an untrained network is returned.
    """
    sample = _sample_training_examples(
        documents, labels, max_examples, max_example_bytes, seed
    )
    return _fit(sample["text"].to_pylist(), sample["label"].to_numpy(), steps, seed)


def score_quality(documents: DataFrame, network: ConvNet) -> DataFrame:
    """Add or replace a `score` column with the probability of label 1, computed over the full `text`.

    Null text is scored as an empty string. Duplicate rows are preserved.
    """
    score = map_texts(
        lambda texts: pa.array(probabilities(network, texts)), "double", "text"
    )
    return documents.withColumn("score", score)
