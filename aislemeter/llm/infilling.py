"""The fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), used to train a model to infill text.

Each text is split at two points, and the middle is moved to the end, with a sentinel token before each part. Texts
stay UTF-8 encoded throughout. A sparse index of multibyte characters converts between code point and byte offsets, so
nothing is decoded, Python returns only the split points, and Spark slices bytes without counting characters. No
shuffle is required.
"""

from dataclasses import astuple, dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    conv,
    lit,
    make_valid_utf8,
    octet_length,
    sha2,
    struct,
    substring,
    substring_index,
    when,
)

from aislemeter.llm.batches import map_texts
from aislemeter.llm.columns import pack_row, unpack_row

UNITS = ("token", "character", "byte")
PLAIN = "plain"
# The order of the parts in each FIM format.
FORM_PART_ORDER = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}

_SPLIT_FIELDS = (
    "n_units",
    "prefix_chars",
    "middle_chars",
    "prefix_bytes",
    "middle_bytes",
)


@dataclass(frozen=True)
class SentinelTokens:
    """The tokens that precede each part. They must not overlap, or text could complete one and mask a split point."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        for (i, token), (j, other) in product(enumerate(astuple(self)), repeat=2):
            overlaps = any(
                other.startswith(token[start:]) for start in range(1, len(token))
            )
            if overlaps or i != j and token in other:
                raise ValueError(f"The markers {token!r} and {other!r} overlap.")


class MultibyteIndex:
    """Positions of the multibyte characters in valid UTF-8. Between them, each byte is one code point."""

    def __init__(self, data: np.ndarray):
        self.byte_starts = np.flatnonzero(data >= 0xC0)
        lead_bytes = data[self.byte_starts]
        # Entry i is the total number of continuation bytes in the first i multibyte characters.
        self.excess = np.concatenate(
            [[0], np.cumsum(1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0))]
        )
        self.char_starts = self.byte_starts - self.excess[:-1]

    def to_bytes(self, char_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            char_offsets + self.excess[np.searchsorted(self.char_starts, char_offsets)]
        )

    def to_chars(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets to code point offsets, rounding up inside a character."""
        n_multibyte = np.searchsorted(self.byte_starts, byte_offsets)
        return np.maximum(
            byte_offsets - self.excess[n_multibyte],
            np.append(0, self.char_starts + 1)[n_multibyte],
        )


def _token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start offset of each text, run of ASCII letters and other character, plus the end offset."""
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary = np.append(data & 0xC0 != 0x80, True)
    is_boundary[1:-1] &= ~(is_letter[1:] & is_letter[:-1])
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _find_split_points(unit: str, texts: list[bytes], *draws: list[int]) -> pa.Array:
    """Compute `_SPLIT_FIELDS` for each text, splitting at its two `draws` modulo (number of units + 1)."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    text_offsets = np.cumsum([0, *map(len, texts)])
    index = MultibyteIndex(data)
    if unit == "token":
        boundaries = _token_boundaries(data, text_offsets)
        unit_offsets = np.searchsorted(boundaries, text_offsets)
        to_byte_offsets = boundaries.take
    elif unit == "character":
        unit_offsets = index.to_chars(text_offsets)
        to_byte_offsets = index.to_bytes
    else:
        unit_offsets = text_offsets
        to_byte_offsets = np.asarray
    counts = np.diff(unit_offsets)
    split_points = unit_offsets[:-1] + np.sort(
        [np.zeros_like(counts), *(np.array(draws) % (counts + 1))], axis=0
    )
    char_offsets = index.to_chars(to_byte_offsets(split_points))
    return pa.StructArray.from_arrays(
        [
            counts,
            *np.diff(char_offsets, axis=0),
            *np.diff(index.to_bytes(char_offsets), axis=0),
        ],
        _SPLIT_FIELDS,
    )


def apply_fill_in_middle(
    documents: DataFrame,
    percent: int = 90,
    spm_percent: int = 20,
    unit: str = "token",
    seed: int = 1,
    sentinels: SentinelTokens = SentinelTokens(),
) -> DataFrame:
    """Apply FIM to the full `text` of `percent` of the documents, `spm_percent` of those in suffix-first format.

    Adds `form` ('plain', 'psm' or 'spm') and `n_units`, plus `prefix_chars`, `middle_chars`, `prefix_bytes` and
    `middle_bytes`, which are null for plain rows. Existing columns with these names are replaced. Both split points are
    sampled uniformly from `unit` boundaries: a 'token' is a run of ASCII letters or any other single character, and a
    'byte' split inside a character moves to the end of that character.

    All randomness derives from the SHA-256 of `seed:doc_id`, so reruns and duplicate rows give the same result; rows
    without an id hash their text instead. Equal split points give an empty middle. Null text is treated as empty, and
    invalid UTF-8 becomes U+FFFD. Empty texts and texts containing a sentinel stay plain, so `restore_original_text`
    always works.
    """
    if unit not in UNITS:
        raise ValueError(f"The unit must be one of {', '.join(UNITS)}.")
    text, form, draws, splits = map(col, ("text", "form", "draws", "cuts"))
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col("row.doc_id").cast("string"), text)), 256
    )
    hash_values = [
        conv(substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)
    ]
    has_sentinel = array_contains(
        array(*[text.contains(sentinel) for sentinel in astuple(sentinels)]), True
    )
    is_plain = (text == "") | (draws[2] % 100 >= percent) | has_sentinel
    split_schema = ", ".join(f"{name} bigint" for name in _SPLIT_FIELDS)
    with_splits = (
        pack_row(documents, text=make_valid_utf8(coalesce(text, lit(""))))
        .withColumn("draws", array(*hash_values))
        .withColumn(
            "cuts",
            map_texts(
                partial(_find_split_points, unit),
                split_schema,
                text,
                draws[0],
                draws[1],
            ),
        )
        .withColumn(
            "form",
            when(is_plain, PLAIN)
            .when(draws[3] % 100 < spm_percent, "spm")
            .otherwise("psm"),
        )
    )

    prefix_end = splits["prefix_bytes"]
    middle_end = splits["prefix_bytes"] + splits["middle_bytes"]
    spans = {
        "prefix": (lit(0), prefix_end),
        "middle": (prefix_end, middle_end),
        "suffix": (middle_end, octet_length(text)),
    }

    def render_part(part: str) -> Column:
        start, end = (offset.cast("int") for offset in spans[part])
        part_text = substring(text.cast("binary"), start + 1, end - start).cast(
            "string"
        )
        return concat(lit(getattr(sentinels, part)), part_text)

    fim_texts = [
        when(form == name, concat(*map(render_part, parts)))
        for name, parts in FORM_PART_ORDER.items()
    ]
    lengths = [
        when(form != PLAIN, splits[name]).alias(name) for name in _SPLIT_FIELDS[1:]
    ]
    return unpack_row(
        with_splits,
        struct(
            coalesce(*fim_texts, text).alias("text"), form, "cuts.n_units", *lengths
        ),
    )


def restore_original_text(
    text: Column, form: Column, sentinels: SentinelTokens = SentinelTokens()
) -> Column:
    """Invert `apply_fill_in_middle` for a `text` in the given `form`, using only the sentinel tokens."""

    def reassemble(parts: tuple[str, ...]) -> Column:
        remaining, part_texts = text, {}
        for part in reversed(parts):
            sentinel = getattr(sentinels, part)
            remaining, part_texts[part] = substring_index(
                remaining, sentinel, 1
            ), substring_index(remaining, sentinel, -1)
        return concat(part_texts["prefix"], part_texts["middle"], part_texts["suffix"])

    return coalesce(
        *[
            when(form == name, reassemble(parts))
            for name, parts in FORM_PART_ORDER.items()
        ],
        text,
    )
