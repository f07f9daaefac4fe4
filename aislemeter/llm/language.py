"""Language identification using hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector is the elementwise product of its letter vectors,
each rotated by its position (binding). A text profile is the sum of its trigram vectors (bundling), and a language
prototype is the sum of its text profiles. Each text is assigned the language whose prototype has the highest cosine
similarity to its profile.

Letters from any script are included and lowercased. All other characters are treated as whitespace, and a trigram
counts only if its middle character is a letter.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exists,
    posexplode,
    sort_array,
    struct,
)

from aislemeter.llm.batches import map_texts, splitmix64
from aislemeter.llm.columns import pack_row, with_fields

UNDETERMINED = "und"
DIMENSIONS = 1024
MAX_LANGUAGES = 2000
# Over three times the standard deviation of the cosine similarity of unrelated profiles, 1 / sqrt(DIMENSIONS).
MIN_SCORE = 0.1

_CODE_POINT_BITS = 21
_CHUNK_CHARS = 4096
_CHUNKS_PER_BATCH = 128
_TRIGRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class LanguagePrototypes:
    """One row of `vectors` per entry in `languages`. Prototypes with the same seed can be summed to train on more text."""

    languages: tuple[str, ...]
    vectors: np.ndarray
    seed: int


def _trigram_bits(trigrams: np.ndarray, dimensions: int, seed: int) -> np.ndarray:
    """Return trigram vectors as bits (1 for -1, 0 for +1), so binding is an XOR over 64 dimensions at a time."""
    lanes = splitmix64(
        np.arange(dimensions // 64, dtype=np.uint64) + ((seed + 1) << 32)
    )
    packed_bits = np.zeros((len(trigrams), len(lanes)), np.uint64)
    for position in range(3):
        letters = (trigrams >> (position * _CODE_POINT_BITS)) & (
            (1 << _CODE_POINT_BITS) - 1
        )
        packed_bits ^= np.roll(splitmix64(letters[:, None] + lanes), position, axis=1)
    return np.unpackbits(packed_bits.view(np.uint8), axis=1)


def _trigram_counts(
    chunks: Sequence[str], group_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of the distinct trigrams in `chunks`, with their counts per group.

    In scripts with thousands of letters most trigrams are distinct, so the full count matrix is never held in memory.
    """
    code_points = pa.array(
        np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
    ).dictionary_encode()
    alphabet = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, code_points.dictionary.to_pylist())
    ]
    letters = np.array(alphabet, np.uint64)[code_points.indices.to_numpy()]
    lengths = np.array([len(chunk) for chunk in chunks])
    is_middle = letters != 0
    is_middle[np.cumsum(lengths) - 1] = is_middle[np.cumsum(lengths) - lengths] = False

    trigrams = (
        letters[:-2] << (2 * _CODE_POINT_BITS)
        | letters[1:-1] << _CODE_POINT_BITS
        | letters[2:]
    )
    encoded = pa.array(trigrams[is_middle[1:-1]]).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    n_groups = int(group_ids.max()) + 1
    flat_indices = np.sort(
        encoded.indices.to_numpy() * n_groups
        + np.repeat(group_ids.astype(np.int32), lengths)[is_middle]
    )
    for start in range(0, len(distinct), _TRIGRAMS_PER_BATCH):
        batch = distinct[start : start + _TRIGRAMS_PER_BATCH]
        low, high = flat_indices.searchsorted(
            np.array([start, start + len(batch)], flat_indices.dtype) * n_groups
        )
        yield batch, np.bincount(
            flat_indices[low:high] - start * n_groups, minlength=len(batch) * n_groups
        ).reshape(-1, n_groups).T


def _split_into_chunks(
    texts: Sequence[bytes], group_ids: Sequence[int]
) -> Iterator[tuple[str, int]]:
    """Yield (chunk, group id) pairs. Chunks overlap by two characters, so each trigram falls in exactly one."""
    for text, group_id in zip(texts, group_ids):
        padded = f" {text.decode(errors='replace')} "
        for start in range(0, len(padded) - 2, _CHUNK_CHARS):
            yield padded[start : start + _CHUNK_CHARS + 2], group_id


def sum_trigram_vectors(
    texts: Sequence[bytes], group_ids: Sequence[int], dimensions: int, seed: int
) -> np.ndarray:
    """Sum the trigram vectors of `texts` by group, returning one integer row per zero-based group id."""
    profiles = np.zeros((max(group_ids, default=-1) + 1, dimensions), np.int64)
    chunks = _split_into_chunks(texts, group_ids)
    while batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
        chunk_texts, chunk_groups = zip(*batch)
        groups, local_ids = np.unique(chunk_groups, return_inverse=True)
        totals = np.zeros((len(groups), 1), np.int64)
        negatives = np.zeros((len(groups), dimensions), np.float32)
        for trigrams, counts in _trigram_counts(chunk_texts, local_ids):
            nonzero_rows = np.flatnonzero(counts.any(axis=1))
            bits = _trigram_bits(trigrams, dimensions, seed)
            totals += counts.sum(axis=1, keepdims=True)
            negatives[nonzero_rows] += counts[nonzero_rows].astype(
                np.float32
            ) @ bits.astype(np.float32)
        profiles[groups] += totals - 2 * negatives.astype(np.int64)
    return profiles


def fit_prototypes(
    labelled: DataFrame,
    dimensions: int = DIMENSIONS,
    seed: int = 0,
    max_languages: int = MAX_LANGUAGES,
) -> LanguagePrototypes:
    """Fit one prototype per `lang` from each full `text` in `labelled`. Rows with a null in either are ignored.

    Each task pre-aggregates its input and only partial sums are shuffled, so skew across languages is not a problem.
    The sums are integers and so don't depend on row order. Raises ValueError for more than `max_languages` languages.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("The dimensions must be a multiple of 64, and at least 256.")

    def sum_by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            sums = sum_trigram_vectors(
                batch["text"].to_pylist(),
                languages.indices.to_pylist(),
                dimensions,
                seed,
            )
            yield pa.record_batch(
                {
                    "lang": languages.dictionary,
                    "sums": pa.array(list(sums), pa.list_(pa.int64())),
                }
            )

    examples = labelled.select("lang", col("text").cast("binary")).dropna()
    prototype_rows = (
        examples.mapInArrow(sum_by_language, "lang string, sums array<bigint>")
        .select("lang", posexplode("sums").alias("dimension", "total"))
        .groupBy("lang", "dimension")
        .agg(F.sum("total").alias("total"))
        .groupBy("lang")
        .agg(
            sort_array(collect_list(struct("dimension", "total")))["total"].alias(
                "vector"
            )
        )
        .filter(exists("vector", lambda total: total != 0))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(prototype_rows) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages.")
    vectors = np.array([row.vector for row in prototype_rows], np.int64).reshape(
        -1, dimensions
    )
    return LanguagePrototypes(tuple(row.lang for row in prototype_rows), vectors, seed)


def identify_language(
    documents: DataFrame, prototypes: LanguagePrototypes
) -> DataFrame:
    """Add `lang_pred`, the nearest language to each full `text`, and `score`, the cosine similarity clipped at 0.

    Null texts and texts without letters get `und` with score 0, as do all texts if there are no prototypes. Ties go
    to the language that sorts first. Duplicate rows are preserved; existing columns with these names are replaced.
    """
    labels = np.array([UNDETERMINED, *prototypes.languages], object)
    unit_vectors = prototypes.vectors / np.linalg.norm(
        prototypes.vectors, axis=1, keepdims=True
    )
    seed = prototypes.seed

    def predict_batch(texts: list[bytes]) -> pa.Array:
        profiles = sum_trigram_vectors(
            texts, range(len(texts)), unit_vectors.shape[1], seed
        ).astype(float)
        norms = np.linalg.norm(profiles, axis=1, keepdims=True)
        cosines = np.full((len(texts), len(labels)), -np.inf)
        np.divide(profiles @ unit_vectors.T, norms, out=cosines[:, 1:], where=norms > 0)
        cosines = cosines.round(9)
        results = [
            pa.array(labels[cosines.argmax(axis=1)], pa.string()),
            pa.array(cosines.max(axis=1).clip(0, 1)),
        ]
        return pa.StructArray.from_arrays(results, ["lang_pred", "score"])

    return with_fields(
        documents, map_texts(predict_batch, "lang_pred string, score double", "text")
    )


def filter_by_language(
    documents: DataFrame,
    prototypes: LanguagePrototypes,
    allowed_languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents in `allowed_languages` (default: all fitted languages), preserving the input schema.

    Documents that are `und` or score below `min_score` are dropped. With no prototypes every document would be dropped
    unclassified, so this raises ValueError unless no document contains a letter.
    """
    if (
        not prototypes.languages
        and not documents.filter(col("text").rlike(r"\p{L}")).isEmpty()
    ):
        raise ValueError(
            "No language was learned, so every document would be dropped. Give some of them a lang."
        )
    predictions = identify_language(pack_row(documents, text=col("text")), prototypes)
    languages = prototypes.languages if allowed_languages is None else allowed_languages
    return predictions.filter(
        col("lang_pred").isin(*languages) & (col("score") >= min_score)
    ).select("row.*")
