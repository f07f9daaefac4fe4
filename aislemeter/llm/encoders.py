"""Serializable token counters for public tokenizers, each versioned by a hash of everything that affects its counts."""

import hashlib
import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from importlib import metadata
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

# The library that loads each tokenizer file format.
LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
WORD_CACHE_SIZE = 1 << 19

# Normalizers that never cross whitespace boundaries, and initial pre-tokenizers that drop all whitespace.
_WORDWISE_NORMALISERS = (
    *[
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ],
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = (
    *[{"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")],
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)

TokenCounter = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class Encoder:
    """A tokenizer's `library` name, serialized `model` and `version` hash.

    If `is_wordwise` is true, a text's token count equals the sum of its words' token counts, regardless of the ASCII
    whitespace between them.
    """

    library: str
    model: bytes
    version: str
    is_wordwise: bool


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return [] if stage is None else stage.get(steps_key, [stage])


def _is_wordwise(config: dict) -> bool:
    pre_tokenizers = _get_stage_steps(config["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALISERS
            for step in _get_stage_steps(config["normalizer"], "normalizers")
        )
        and any(step in _WORDWISE_PRE_TOKENIZERS for step in pre_tokenizers[:1])
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
    )


def load_encoder(file_name: str, folder: str | None = None) -> Encoder:
    """Load a tokenizer file from `folder` (default: $TOKENIZER_DIR). Executors do not need access to the file."""
    path = Path(folder or os.environ["TOKENIZER_DIR"], file_name)
    if path.suffix not in LIBRARY_BY_EXTENSION:
        raise ValueError(
            f"A tokenizer's file must end in {' or '.join(LIBRARY_BY_EXTENSION)}."
        )
    library = LIBRARY_BY_EXTENSION[path.suffix]
    model = path.read_bytes()
    is_wordwise = library == "tokenizers" and _is_wordwise(json.loads(model))
    version = hashlib.sha256(
        f"{library} {metadata.version(library)}\n".encode() + model
    ).hexdigest()
    return Encoder(library, model, version, is_wordwise)


def make_token_counter(library: str, model: bytes) -> TokenCounter:
    """Create a single-threaded token counter for full texts, with no added special tokens, truncation or padding."""
    if library == "sentencepiece":
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        return lambda texts: list(map(len, processor.encode(texts, num_threads=1)))
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: list(
        map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))
    )


def make_cached_word_counter(counter: TokenCounter) -> TokenCounter:
    """Add a per-word cache to a wordwise token counter. Counts are unchanged, and only cache misses are tokenized."""
    cache: dict[str, int] = {}

    def count_tokens(texts: list[str]) -> list[int]:
        if len(cache) > WORD_CACHE_SIZE:
            cache.clear()
        word_lists = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        distinct_words = words.dictionary.to_numpy(zero_copy_only=False)
        counts = np.fromiter(
            (cache.get(word, -1) for word in distinct_words),
            np.int64,
            len(distinct_words),
        )
        is_cache_miss = counts < 0
        counts[is_cache_miss] = counter(distinct_words[is_cache_miss].tolist())
        # Do not cache long words: they rarely repeat and would make memory usage unbounded.
        should_cache = is_cache_miss & (
            pc.binary_length(words.dictionary).to_numpy() <= 64
        )
        cache.update(zip(distinct_words[should_cache], counts[should_cache].tolist()))
        cumulative_counts = np.append(0, np.cumsum(counts[words.indices.to_numpy()]))
        return np.diff(cumulative_counts[word_lists.offsets.to_numpy()]).tolist()

    return count_tokens
