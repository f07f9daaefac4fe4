"""Near-duplicate detection using SimHash (Charikar, 2002) and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index has one posting list per
(position, byte value). Pairs that co-occur in at least 8 - d lists become candidates, and are then verified by their
exact Hamming distance.

A corpus-wide posting list would hold 1/256 of all fingerprints, so the index is split into buckets. At least half of
the 8 - d matching bytes fall in the same half of the fingerprint. Each such byte subset defines a mask, and a bucket
holds the fingerprints that are equal under one mask. Each fingerprint goes into one bucket per mask: 8 of 134 million
buckets for d = 3. Every near-duplicate pair therefore shares a bucket, where the masked bytes count as known matches.
Skewed buckets are split into tiles for separate tasks, and tasks emit only a spanning forest instead of all pairs.
"""

import math
import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from xxhash import xxh64_intdigest

from aislemeter.llm.affected import split_affected
from aislemeter.llm.batches import map_texts
from aislemeter.llm.columns import document_key, pack_row
from aislemeter.operators.components import connected_components, merge_labels
from aislemeter.operators.frames import first_per_key
from aislemeter.operators.skew import balanced_rows_per_task, find_hot_keys, salted_join
from aislemeter.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
TILE_ROWS = 1024

# Matches up to 256 kB of text, extended to the end of the current word.
_CHUNK_PATTERN = re.compile(rb".{1,262144}\S*", re.DOTALL)
_PROBES_PER_BATCH = 128


def _shingle_hashes(text: bytes, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all shingles in `text`, one chunk at a time."""
    words, is_short = [], True
    for chunk in _CHUNK_PATTERN.finditer(text):
        words += chunk[0].lower().split()
        if (count := len(words) - shingle_words + 1) > 0:
            shingles = map(
                b" ".join, zip(*[words[offset:] for offset in range(shingle_words)])
            )
            yield np.fromiter(
                map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count
            )
            words, is_short = words[count:], False
    if is_short and words:
        yield np.array([xxh64_intdigest(b" ".join(words), HASH_SEED)], np.uint64)


def compute_simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the signed 64-bit SimHash of the full text: the bits set in over half of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer than `shingle_words` words is a
    single shingle. Null texts and texts without words have fingerprint 0.
    """

    def simhash_batch(texts: list[bytes]) -> pa.Array:
        bit_scores = np.zeros((len(texts), 64), np.int64)
        for scores, text in zip(bit_scores, texts):
            for hashes in _shingle_hashes(text, shingle_words):
                bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
                scores += 2 * bits.sum(axis=0, dtype=np.int32) - len(hashes)
        return pa.array(np.packbits(bit_scores > 0).view(np.int64))

    return map_texts(simhash_batch, "bigint", text)


def _bucket_masks(max_distance: int) -> list[int]:
    """Return byte masks such that any two fingerprints within `max_distance` are equal under at least one mask."""
    width = math.ceil((8 - max_distance) / 2)
    subsets = [
        subset
        for half in (range(4), range(4, 8))
        for subset in combinations(half, width)
    ]
    return [
        int.from_bytes(
            [255 * (position in subset) for position in range(8)], signed=True
        )
        for subset in subsets
    ]


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch input sorted by tile (its first column) into stacked column arrays that never split a tile."""
    buffer = np.empty((3, 0), np.int64)
    for batch in batches:
        buffer = np.hstack([buffer, [column.to_numpy() for column in batch.columns]])
        if last_tile_start := np.count_nonzero(buffer[0] != buffer[0, -1:]):
            yield buffer[:, :last_tile_start]
            buffer = buffer[:, last_tile_start:]
    if buffer.size:
        yield buffer


def _find_candidate_pairs(
    tiles: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows that share a tile and match in at least `min_matches` byte positions."""
    octets, mask_bytes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)
        for values in (fingerprints, masks)
    )
    rows, positions = np.nonzero(mask_bytes == 0)
    terms = (
        np.unique(tiles, return_inverse=True)[1][rows] << 11
        | positions << 8
        | octets[rows, positions]
    )
    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    # For each (row, position): the offset in `postings` and the count of the subsequent rows in its posting list.
    starts = (np.argsort(order) + 1).reshape(len(fingerprints), -1)
    counts = (
        np.searchsorted(terms[order], terms, "right").reshape(starts.shape) - starts
    )
    known_matches = 8 - starts.shape[1]

    probe_rows = np.flatnonzero(counts.any(axis=1))
    for batch_start in range(0, len(probe_rows), _PROBES_PER_BATCH):
        probes = probe_rows[batch_start : batch_start + _PROBES_PER_BATCH]
        lengths = counts[probes].ravel()
        offsets = np.arange(lengths.sum()) + np.repeat(
            starts[probes].ravel() - np.cumsum(lengths) + lengths, lengths
        )
        cooccurrences = (
            np.repeat(probes * len(fingerprints), counts[probes].sum(axis=1))
            + postings[offsets]
        )
        pairs, match_counts = np.unique(cooccurrences, return_counts=True)
        yield np.divmod(
            pairs[known_matches + match_counts >= min_matches], len(fingerprints)
        )


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as the graph of all pairs within `max_distance`.

    `fingerprints` must be distinct and materialised. Buckets with more than `tile_rows` fingerprints are salted into
    splits of about that size, and each pair of splits forms a tile.
    """
    if not 0 <= max_distance <= 6:
        raise ValueError("The distance must lie between 0 and 6 bits.")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles, masks, values in _rebatch_by_tile(batches):
            nodes, node_indices = np.unique(values, return_inverse=True)
            labels = np.arange(len(nodes))
            for left, right in _find_candidate_pairs(
                tiles, masks, values, 8 - max_distance
            ):
                is_close = (
                    np.bitwise_count((values[left] ^ values[right]).view(np.uint64))
                    <= max_distance
                )
                labels = merge_labels(
                    labels, node_indices[left[is_close]], node_indices[right[is_close]]
                )
            is_non_root = nodes[labels] != nodes
            yield pa.record_batch(
                {"a": nodes[is_non_root], "b": nodes[labels[is_non_root]]}
            )

    masks = lit(_bucket_masks(max_distance)).cast("array<bigint>")
    bucketed = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    bucketed = bucketed.withColumn("bytes", col("fingerprint").bitwiseAND(col("mask")))
    num_splits = coalesce("_splits", lit(1))
    salt = pmod(xxhash64("fingerprint"), num_splits)
    tile = xxhash64("mask", "bytes", least(salt, "other"), greatest(salt, "other"))
    return (
        bucketed.join(
            find_hot_keys(bucketed, ["mask", "bytes"], tile_rows),
            ["mask", "bytes"],
            "left",
        )
        .withColumn("other", explode(sequence(lit(0), num_splits - 1)))
        .select(tile.alias("tile"), "mask", "fingerprint")
        .repartition("tile")
        .sortWithinPartitions("tile")
        .mapInArrow(build_edges, "a bigint, b bigint")
        .distinct()
    )


def _with_canonical_keys(
    documents: DataFrame, shingle_words: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper`: the smallest key in its group, or null for singletons."""
    fingerprints = documents.select(
        document_key().alias("key"),
        compute_simhash("text", shingle_words).alias("fingerprint"),
    )
    fingerprints = materialize(fingerprints, "fingerprints")
    rows_per_task = balanced_rows_per_task(fingerprints)
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("key").alias("key"), F.count("*").alias("copies")
    )
    distinct = materialize(distinct, "distinct-fingerprints")
    components = connected_components(
        materialize(find_spanning_edges(distinct, max_distance, tile_rows), "links")
    )

    grouped = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    grouped = grouped.filter(col("component").isNotNull() | (col("copies") > 1))
    grouped = materialize(
        grouped.withColumn("component", coalesce("component", "fingerprint")), "groups"
    )
    canonical = grouped.groupBy("component").agg(F.min("key").alias("keeper"))
    canonical = salted_join(
        grouped, canonical, ["component"], ["fingerprint"], rows_per_split=rows_per_task
    )
    return salted_join(
        fingerprints,
        canonical.select("fingerprint", "keeper"),
        ["fingerprint"],
        ["key"],
        "left",
        rows_per_task,
    )


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the `doc_id`, `fingerprint` and `component_id` of each row in `documents` (doc_id, text).

    `component_id` is the smallest doc_id in the row's connected component, where edges link fingerprints within
    Hamming distance `max_distance`. Null and empty texts have fingerprint 0 and are matched like any other. Duplicate
    rows are preserved. `component_id` is null only if every doc_id in the component is. Other columns are ignored.
    """
    grouped = _with_canonical_keys(documents, shingle_words, max_distance, tile_rows)
    return grouped.select(
        "key.doc_id",
        "fingerprint",
        coalesce("keeper", "key")["doc_id"].alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with the smallest doc_id, from each of the `near_duplicate_groups`. Keeps all columns."""
    grouped = _with_canonical_keys(documents, shingle_words, max_distance, tile_rows)
    members = materialize(
        grouped.select("key", "keeper").filter(col("keeper").isNotNull()), "members"
    )
    # Cast to the exact type of the materialised key so the window and the join share one shuffle.
    key = document_key().cast(members.schema["key"].dataType)
    affected, unaffected = split_affected(pack_row(documents, key=key), members)
    deduplicated = first_per_key(affected, ["key"], col("row.doc_id"))
    canonical = deduplicated.join(
        members.filter(col("key") != col("keeper")), "key", "left_anti"
    )
    return canonical.unionByName(unaffected).select("row.*")
