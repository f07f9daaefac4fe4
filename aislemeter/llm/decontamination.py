"""Detect and remove benchmark contamination in training documents.

The benchmark's normalized word windows (n-grams) are broadcast as a hash index. Each task hashes all windows in its
documents, looks them up and verifies the words of every match, so hash collisions never cause false positives. The
corpus is not shuffled. A benchmark over the broadcast size limit is sharded, and the corpus is scanned once per shard.

A word is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_set,
    concat_ws,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from aislemeter.llm.batches import map_texts, splitmix64
from aislemeter.llm.columns import document_key, let, pack_row, unpack_row
from aislemeter.operators.frames import union_by_name
from aislemeter.sources.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 128 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_BYTE_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# Overhead per index entry, excluding its words and item ID: its hash, its offsets and its share of the prefilter.
_ENTRY_BYTES = 64
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SPAN_FIELDS = ("first_word", "end_word", "start", "end")
_SPANS_TYPE = f"array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"


def build_benchmark_windows(
    benchmark_df: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return each distinct `window` per `item_id` as space-separated words. A shorter item yields a single window."""
    words = regexp_extract_all(
        translate("text", _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower()),
        lit(_WORD_PATTERN),
        0,
    )
    items_df = benchmark_df.select(
        col("item_id").cast("string"), words.alias("words")
    ).filter(size("words") > 0)
    starts = sequence(lit(1), greatest(size("words") - window_words + 1, lit(1)))
    windows = transform(
        starts, lambda start: array_join(F.slice("words", start, window_words), " ")
    )
    return items_df.select("item_id", explode(array_distinct(windows)).alias("window"))


def _tokenize_and_hash(
    texts: Sequence[bytes],
) -> tuple[bytes, np.ndarray, np.ndarray, np.ndarray]:
    """Return a buffer of the normalized texts, each prefixed with a space, and every word's start, end and hash."""
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(_BYTE_NORMALIZATION_TABLE)
    is_word_byte = np.frombuffer(buffer, np.uint8) != 0x20
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    # Matches are verified later, so it is enough to hash a word's length and its first and last eight bytes.
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)
    lengths = (ends - starts).astype(np.uint64)
    excess_bits = 8 * (8 - np.minimum(lengths, 8))
    head = uint64_view[starts] << excess_bits
    tail = uint64_view[np.maximum(starts, ends - 8)] << excess_bits
    return buffer, starts, ends, splitmix64(splitmix64(head + lengths) + tail)


def _build_hash_index(windows: pa.Table) -> dict:
    """Build an index of distinct windows and their items, sorted by hash, with a prefilter on the top hash bits."""
    entries = windows.group_by("window").aggregate([("item_id", "distinct")])
    hashes, lengths = [np.empty(0, np.uint64)], set()
    for batch in entries.to_batches(16_384):
        if texts := batch["window"].to_pylist():
            word_counts = np.array([text.count(b" ") + 1 for text in texts])
            word_hashes = _tokenize_and_hash(texts)[3]
            window_starts = np.cumsum(word_counts) - word_counts
            rolling_hashes = np.zeros(len(texts), np.uint64)
            for offset in range(word_counts.max()):
                has_word = word_counts > offset
                rolling_hashes[has_word] = (
                    rolling_hashes[has_word] * _HASH_MULTIPLIER
                    + word_hashes[window_starts[has_word] + offset]
                )
            hashes.append(rolling_hashes)
            lengths.update(word_counts.tolist())
    hashes = np.concatenate(hashes)
    order = np.argsort(hashes)
    filter_bits = len(hashes).bit_length() + 4
    prefilter = np.zeros(1 << filter_bits, bool)
    prefilter[hashes >> (64 - filter_bits)] = True
    return {
        "entries": entries.take(order),
        "hashes": hashes[order],
        "present": prefilter,
        "shift": 64 - filter_bits,
        "lengths": lengths,
    }


def _find_hash_matches(
    word_hashes: np.ndarray, index: dict
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (window length, first word positions, entry positions) for windows whose hash matches an index entry."""
    rolling_hashes = word_hashes
    for length in range(1, max(index["lengths"], default=0) + 1):
        if length in index["lengths"]:
            window_starts = np.flatnonzero(
                index["present"][rolling_hashes >> index["shift"]]
            )
            lower_bounds, upper_bounds = (
                np.searchsorted(index["hashes"], rolling_hashes[window_starts], side)
                for side in ("left", "right")
            )
            if (match_counts := upper_bounds - lower_bounds).any():
                entry_indices = np.repeat(
                    upper_bounds - match_counts.cumsum(), match_counts
                ) + np.arange(match_counts.sum())
                yield length, np.repeat(window_starts, match_counts), entry_indices
        rolling_hashes = rolling_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[length:]


def _extract_window_texts(
    buffer: bytes,
    starts: np.ndarray,
    ends: np.ndarray,
    window_starts: np.ndarray,
    length: int,
) -> pa.Array:
    """Return the `length` words starting at each of `window_starts`, joined by single spaces."""
    binary_type = pa.large_binary()
    boundaries = np.column_stack([starts, ends]).ravel()
    # Build a zero-copy view of the buffer in which words and separators alternate.
    segments = pa.Array.from_buffers(
        binary_type,
        len(boundaries) - 1,
        [None, pa.py_buffer(boundaries), pa.py_buffer(buffer)],
    )
    words = [segments.take(2 * (window_starts + offset)) for offset in range(length)]
    return pc.binary_join_element_wise(*words, pa.scalar(b" ", binary_type))


def _scan_texts(
    texts: list[bytes], prior_overlaps: list[dict | None], index: dict
) -> pa.Array:
    """Return each text's word counts, matched spans and item IDs, merged with `prior_overlaps` from earlier shards."""
    buffer, starts, ends, word_hashes = _tokenize_and_hash(texts)
    text_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
    first_words = np.searchsorted(starts, text_offsets)
    windows = index["entries"]["window"]
    entry_items = index["entries"]["item_id_distinct"]

    # Reserve a padding slot after each text's words so that spans cannot cross text boundaries.
    mask_offsets = first_words + np.arange(len(first_words))
    is_hit = np.zeros(mask_offsets[-1], bool)
    item_ids = [set(prior["item_ids"] if prior else ()) for prior in prior_overlaps]
    for offset, prior in zip(mask_offsets, prior_overlaps):
        for span in prior["spans"] if prior else ():
            is_hit[offset + span["first_word"] : offset + span["end_word"]] = True
    for length, window_starts, entry_indices in _find_hash_matches(word_hashes, index):
        rows = first_words.searchsorted(window_starts, "right") - 1
        is_exact_match = pc.equal(
            _extract_window_texts(buffer, starts, ends, window_starts, length),
            windows.take(entry_indices),
        ).to_numpy()
        is_valid_match = is_exact_match & (
            window_starts + length <= first_words[rows + 1]
        )
        is_hit[(window_starts + rows)[is_valid_match, None] + np.arange(length)] = True
        matched_rows, matched_entries = np.divmod(
            np.unique((rows * len(entry_items) + entry_indices)[is_valid_match]),
            len(entry_items),
        )
        for row, matched_ids in zip(
            matched_rows.tolist(), entry_items.take(matched_entries).to_pylist()
        ):
            item_ids[row].update(matched_ids)

    span_starts, span_ends = (
        np.flatnonzero(np.diff(is_hit, prepend=False)).reshape(-1, 2).T
    )
    rows = mask_offsets.searchsorted(span_starts, "right") - 1
    word_bounds = [span_starts, span_ends] - mask_offsets[rows]
    byte_bounds = [
        starts[span_starts - rows],
        ends[span_ends - rows - 1],
    ] - text_offsets[rows]
    spans = pa.StructArray.from_arrays(
        [bounds.astype(np.int32) for bounds in (*word_bounds, *byte_bounds)],
        _SPAN_FIELDS,
    )
    fields = {
        "n_words": np.diff(first_words),
        "n_hit": np.add.reduceat(is_hit, mask_offsets[:-1], dtype=np.int64),
        "spans": pa.ListArray.from_arrays(
            span_starts.searchsorted(mask_offsets).astype(np.int32), spans
        ),
        "item_ids": pa.array(list(map(sorted, item_ids)), pa.list_(pa.string())),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _compute_overlap(
    text_col: str, prior_overlap: Column, broadcast_index: Broadcast
) -> Column:
    result_type = (
        f"n_words bigint, n_hit bigint, spans {_SPANS_TYPE}, item_ids array<string>"
    )
    return map_texts(
        lambda texts, prior_overlaps: _scan_texts(
            texts, prior_overlaps, broadcast_index.value
        ),
        result_type,
        text_col,
        prior_overlap,
    )


def _with_overlap(
    documents_df: DataFrame, benchmark_df: DataFrame, window_words: int, max_bytes: int
) -> DataFrame:
    """Return each document as a `row` struct along with its benchmark `overlap`."""
    windows_df = build_benchmark_windows(benchmark_df, window_words)
    entry_bytes = octet_length(concat_ws("", "window", "item_id")) + _ENTRY_BYTES
    num_shards = max(
        math.ceil((windows_df.agg(F.sum(entry_bytes)).first()[0] or 0) / max_bytes), 1
    )

    def broadcast_shard(shard: int) -> Broadcast:
        shard_df = windows_df.filter(
            pmod(xxhash64("window", "item_id"), lit(num_shards)) == shard
        )
        table = shard_df.select(col("window").cast("binary"), "item_id").toArrow()
        return documents_df.sparkSession.sparkContext.broadcast(
            _build_hash_index(table)
        )

    packed_df = pack_row(documents_df, key=document_key())
    prior_overlap = lit(None).cast("boolean")
    overlap_dfs = []
    for shard in range(1, num_shards):
        broadcast_index = broadcast_shard(shard)
        shard_overlap_df = packed_df.select(
            "key",
            _compute_overlap("row.text", prior_overlap, broadcast_index).alias(
                "overlap"
            ),
        )
        overlap_dfs.append(
            materialize(shard_overlap_df.filter(size("overlap.spans") > 0), "overlaps")
        )
        broadcast_index.destroy()
    if overlap_dfs:
        merged_arrays = [
            flatten(collect_set(f"overlap.{name}")).alias(name)
            for name in ("spans", "item_ids")
        ]
        packed_df = packed_df.join(
            union_by_name(overlap_dfs)
            .groupBy("key")
            .agg(struct(*merged_arrays).alias("earlier")),
            "key",
            "left",
        )
        prior_overlap = col("earlier")
    return packed_df.select(
        "row",
        _compute_overlap("row.text", prior_overlap, broadcast_shard(0)).alias(
            "overlap"
        ),
    )


def find_contamination(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row of `documents_df` (doc_id, text) with its overlap with `benchmark_df` (item_id, text).

    `n_words` is the word count and `n_hit` is the number of words covered by any matching benchmark window. `spans`
    lists the runs of matched words as zero-based, half-open ranges: [`first_word`, `end_word`) in words and
    [`start`, `end`) in UTF-8 bytes. `item_ids` lists the distinct items with a matching window, sorted as strings.

    Null and empty texts have no words, in either input. An item with a null ID still matches but is not listed.
    Duplicate rows each get a result, an empty benchmark matches nothing, and existing columns with these four names
    are replaced.
    """
    return unpack_row(
        _with_overlap(documents_df, benchmark_df, window_words, max_broadcast_bytes),
        col("overlap"),
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def extract_clean_segments(text_bytes: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], F.length(text_bytes))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(text_bytes, start + 1, end - start).cast(
                "string"
            ),
        )

    return when(size(spans) == 0, text).otherwise(
        array_join(let(text.cast("binary"), extract_clean_segments), "\n")
    )


def decontaminate(
    documents_df: DataFrame,
    benchmark_df: DataFrame,
    max_hit_share: float = 0.0,
    window_words: int = WINDOW_WORDS,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove the contamination detected by `find_contamination`, leaving the columns and all clean rows unchanged.

    A document is dropped if its fraction of matched words exceeds `max_hit_share`. In the remaining documents, each
    span is replaced with a newline. A threshold of 0 only drops whole documents, and 1 only removes spans.
    """
    overlap_df = _with_overlap(
        documents_df, benchmark_df, window_words, max_broadcast_bytes
    )
    retained_df = overlap_df.filter(
        col("overlap.n_hit") <= max_hit_share * col("overlap.n_words")
    )
    return unpack_row(
        retained_df,
        struct(_remove_spans(col("row.text"), col("overlap.spans")).alias("text")),
    )
