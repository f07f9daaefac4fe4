"""Format chosen and rejected conversations for preference training.

The leading turns common to both sides form the prompt, which is rendered and tokenised once. Each side's remaining
turns form its completion, with a loss mask that is 1 on the assistant's text and its end-of-turn token.

Conversations are assembled in chunks with a bounded number of turns, so even one that holds a third of all rows is
never collected in a single task, however its turns are numbered. A typical conversation fits in one chunk. When both
sides of a pair are stored together, their shared turns are shuffled only once.
"""

import base64
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_join,
    array_position,
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    exists,
    explode,
    floor,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from aislemeter.operators.frames import union_by_name
from aislemeter.operators.running import running_sums, with_range_blocks
from aislemeter.operators.skew import find_hot_keys, salted_join
from aislemeter.sources.scratch import materialize

TURNS_PER_CHUNK = 1024
DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_SIZE = 1_000_000
# Pre-tokenisation regex used by the public 50,000-token byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SIDES = ("chosen", "rejected")
_CHUNKS_PER_SPLIT = 64


@dataclass(frozen=True)
class ChatTemplate:
    """Formats each turn as `opening`, role, newline, text, `closing`, newline.

    The two special tokens get the first two ids after the vocabulary. Inside a role or text they are ordinary text.
    """

    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    trained_role: str = "assistant"
    unknown_role: str = "unknown"

    def render(self, turns: Column | str) -> Column:
        """Render an array of turns as a single string."""
        opening = lit(self.opening)
        newline = lit("\n")
        closing = lit(self.closing)
        texts = transform(
            turns,
            lambda turn: concat(
                opening, turn.role, newline, turn.text, closing, newline
            ),
        )
        return array_join(texts, "")


def load_tokenizer(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> tiktoken.Encoding:
    """Load a tokenizer from a BPE ranks file, by default in TOKENIZER_DIR. Executors don't need the file."""
    lines = (
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        .read_bytes()
        .splitlines()
    )
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    special_tokens = {"<|endoftext|>": max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special_tokens
    )


def _encode(tokenizer: tiktoken.Encoding, text: str) -> list[int]:
    """Encode the full text as token ids, treating special tokens as ordinary text."""
    try:
        return tokenizer.encode(text, disallowed_special=())
    except ValueError:
        # The native regex engine fails on about a million consecutive spaces. This finds the same matches in Python.
        return tokenizer._encode_only_native_bpe(text)


def _tokenise(
    conversations: pa.Array, tokenizer: tiktoken.Encoding, trained_role: str
) -> pa.Array:
    opening_id = tokenizer.n_vocab
    closing_id = tokenizer.n_vocab + 1
    newline_ids = _encode(tokenizer, "\n")
    all_ids, masks = [], []
    for turns in conversations:
        ids, mask = [], bytearray()
        for turn in turns.as_py():
            header = [opening_id, *_encode(tokenizer, turn["role"]), *newline_ids]
            body = [*_encode(tokenizer, turn["text"]), closing_id]
            ids += header + body + newline_ids
            mask += (
                bytes(len(header))
                + bytes([turn["role"] == trained_role]) * len(body)
                + bytes(len(newline_ids))
            )
        all_ids.append(np.array(ids, np.int32))
        masks.append(np.frombuffer(mask, np.int8))
    fields = [
        pa.array(all_ids, pa.list_(pa.int32())),
        pa.array(masks, pa.list_(pa.int8())),
    ]
    return pa.StructArray.from_arrays(fields, ["ids", "mask"])


def _explode_turns(conversations: DataFrame, template: ChatTemplate) -> DataFrame:
    role = coalesce("role", lit(template.unknown_role))
    text = coalesce("text", lit(""))
    sides = when(col("is_chosen").isNull(), lit([True, False])).otherwise(
        array("is_chosen")
    )
    return conversations.select(
        struct("conv_id").alias("pair"),
        explode(sides).alias("side"),
        struct(
            "turn", struct(role.alias("role"), text.alias("text")).alias("said")
        ).alias("entry"),
    )


def _group_turn_chunks(turns: DataFrame, chunk_id: Column) -> DataFrame:
    """Collect both sides' turns for each chunk of a pair, with the length of their common prefix as `shared`.

    Turns from both sides go into one set, which Spark partially aggregates before the shuffle. Each side stores only
    the hashes of its turns, which need to be unique only within a chunk.
    """

    def get_side_turns(side: str) -> Column:
        return F.filter("entries", lambda entry: array_contains(side, xxhash64(entry)))[
            "said"
        ].alias(side)

    side_filters = dict(zip(_SIDES, (col("side"), ~col("side"))))
    hashes = [
        collect_set(when(side_filters[side], xxhash64("entry"))).alias(side)
        for side in _SIDES
    ]
    entries = sort_array(collect_set("entry")).alias("entries")
    chunks = turns.groupBy("pair", chunk_id.alias("part")).agg(entries, *hashes)
    turn_matches = zip_with(
        *_SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)
    )
    prefix_length = array_position(array_append(turn_matches, False), False) - 1
    return chunks.select("pair", "part", *map(get_side_turns, _SIDES)).withColumn(
        "shared", prefix_length.cast("int")
    )


def _completion_turns(side: str) -> Column:
    return F.slice(side, col("shared") + 1, size(side))


def _has_trained_role_turn(turns: Column | str, template: ChatTemplate) -> Column:
    return exists(turns, lambda turn: turn.role == template.trained_role)


def _chunk_long_pairs(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Chunk long pairs by each turn's position within its side, using `_group_turn_chunks`.

    Adds `fork`, the first chunk where the sides diverge, and `answered`, whether both completions contain a response.
    """
    blocks = with_range_blocks(turns.distinct(), ["pair", "side", "entry"])
    ranked = running_sums(
        blocks, ["pair", "side"], ["entry"], col("block"), place=lit(1)
    )
    chunks = materialize(
        _group_turn_chunks(ranked, floor((col("place") - 1) / turns_per_part)), "parts"
    )
    first_diff_chunk = F.min(when(col("chosen") != col("rejected"), col("part")))

    def has_response(side: str) -> Column:
        last_response_chunk = F.max(
            when(_has_trained_role_turn(side, template), col("part"))
        )
        return bool_or(_has_trained_role_turn(_completion_turns(side), template)) | (
            last_response_chunk > first_diff_chunk
        ).eqNullSafe(True)

    has_both_responses = has_response("chosen") & has_response("rejected")
    pair_summary = chunks.groupBy("pair").agg(
        first_diff_chunk.alias("fork"), has_both_responses.alias("answered")
    )
    return salted_join(
        chunks, pair_summary, ["pair"], ["part"], "left", _CHUNKS_PER_SPLIT
    )


def union_chosen_and_rejected(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the chosen and rejected turns into the input schema of `format_preferences`."""
    sides = ((chosen, True), (rejected, False))
    return union_by_name(
        df.select("conv_id", "turn", "role", "text", lit(is_chosen).alias("is_chosen"))
        for df, is_chosen in sides
    )


def format_preferences(
    conversations: DataFrame,
    tokenizer: tiktoken.Encoding,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_CHUNK,
    max_vocabulary_size: int = MAX_VOCABULARY_SIZE,
) -> DataFrame:
    """Build one training example per `conv_id` from `conversations` (conv_id, turn, role, text, is_chosen).

    Each example has the number of `prompt_turns`; the texts `prompt`, `chosen` and `rejected`; `prompt_ids`,
    `chosen_ids` and `rejected_ids`; and `chosen_mask` and `rejected_mask`. The prompt followed by a completion is that
    side's full conversation. `is_trainable` is true if both completions contain a response; it is false if the sides
    are identical or one is missing. Nothing is truncated: a side's turns beyond the first `turns_per_part` go in
    additional rows, to be concatenated in `part` order. Turn numbers are used only for ordering and may differ between
    the sides.

    Input rows are deduplicated. Turns are ordered by number (nulls first), then by role and text. Null text is treated
    as empty, a null role becomes the template's unknown role, and rows with a null conv_id form one pair. A turn with
    a null is_chosen belongs to both sides. Extra columns are ignored.

    The tokenizer is broadcast, so this raises ValueError if it has more than `max_vocabulary_size` tokens.
    """
    if tokenizer.n_vocab > max_vocabulary_size:
        raise ValueError(
            f"A vocabulary of more than {max_vocabulary_size} tokens isn't broadcast."
        )
    broadcast_tokenizer = conversations.sparkSession.sparkContext.broadcast(tokenizer)
    trained_role = template.trained_role

    @arrow_udf("ids array<int>, mask array<tinyint>")
    def tokenise(conversations: pa.Array) -> pa.Array:
        return _tokenise(conversations, broadcast_tokenizer.value, trained_role)

    turns = _explode_turns(conversations, template)
    long_pairs = find_hot_keys(turns, ["pair"], turns_per_part)
    short_pair_chunks = _group_turn_chunks(
        turns.join(long_pairs, "pair", "left_anti"), lit(0).cast("bigint")
    )
    long_pair_chunks = _chunk_long_pairs(
        turns.join(long_pairs, "pair", "left_semi"), template, turns_per_part
    )
    chunks = (
        union_by_name([short_pair_chunks, long_pair_chunks])
        .withColumn(
            "shared", when(col("part") > col("fork"), 0).otherwise(col("shared"))
        )
        .withColumns(
            {
                "prompt": F.slice("chosen", 1, col("shared")),
                **{side: _completion_turns(side) for side in _SIDES},
            }
        )
        .withColumns({f"{name}_tokens": tokenise(name) for name in ("prompt", *_SIDES)})
    )
    return chunks.select(
        "pair.conv_id",
        "part",
        coalesce(
            "answered",
            _has_trained_role_turn("chosen", template)
            & _has_trained_role_turn("rejected", template),
        ).alias("is_trainable"),
        col("shared").alias("prompt_turns"),
        *[template.render(name).alias(name) for name in ("prompt", *_SIDES)],
        col("prompt_tokens.ids").alias("prompt_ids"),
        *[
            col(f"{side}_tokens.{field}").alias(f"{side}_{field}")
            for side in _SIDES
            for field in ("ids", "mask")
        ],
    )
