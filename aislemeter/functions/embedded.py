"""Parsers for the JSON objects and list literals that shops embed in attributes and CSV fields."""

import ast
import warnings
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    arrow_udf,
    concat,
    from_json,
    get,
    lit,
    schema_of_variant,
    size,
    transform,
    when,
)

from aislemeter.functions.numbers import DECIMAL_PATTERN, parse_number

LABELS_TYPE = "array<struct<alt: string, title: string>>"
_ARROW_LABELS_TYPE = pa.list_(pa.struct([("alt", pa.string()), ("title", pa.string())]))
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(
    text: Column, texts: Sequence[str] = (), variants: Sequence[str] = ()
) -> Column:
    """Parse a JSON object into a struct with the string fields in `texts` and the variant fields in `variants`.

    Return null unless `text` is exactly one valid JSON object. The input is wrapped in an array because `from_json`
    otherwise ignores trailing text and returns the same result for malformed JSON as for `{}`.

    Never read strings from a variant field. Variants preserve the JSON type, but Spark decodes their strings with the
    JVM's default charset, which corrupts accented characters on many machines.
    """
    fields = ", ".join(
        [
            *[f"`{key}`: string" for key in texts],
            *[f"`{key}`: variant" for key in variants],
        ]
    )
    objects = from_json(
        concat(lit("["), text, lit(", {}]")),
        f"array<struct<{fields}>>",
        _STRICT_JSON_OPTIONS,
    )
    # Spark doesn't share subexpressions between a condition and its branch, so the lambda avoids parsing twice.
    return transform(
        array(objects), lambda parsed: when(size(parsed) == 2, get(parsed, 0))
    )[0]


def get_json_string(text: Column, key: str) -> Column:
    """Return the field `key` of the JSON object in `text`, or null if it is not a string."""
    is_string = (
        schema_of_variant(parse_json_object(text, variants=[key])[key]) == "STRING"
    )
    return when(is_string, parse_json_object(text, texts=[key])[key])


def parse_json_number(value: Column) -> Column:
    """Convert a variant field from `parse_json_object` to a double if it is a number or a plain decimal string."""
    text = value.try_cast("string")
    is_string = schema_of_variant(value) == "STRING"
    return when(is_string, parse_number(text, DECIMAL_PATTERN)).otherwise(
        parse_number(text)
    )


def _parse_labels(text: str) -> list[tuple[bytes | None, ...]] | None:
    try:
        entries = ast.literal_eval(text.strip())
        if not isinstance(entries, list):
            return None
        labels = [(entry.get("alt"), entry.get("title")) for entry in entries]
        return [
            tuple(None if value is None else value.encode() for value in label)
            for label in labels
        ]
    except (
        SyntaxError,
        ValueError,
        TypeError,
        AttributeError,
        MemoryError,
        RecursionError,
    ):
        return None


def _parse_label_batch(texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    with warnings.catch_warnings(action="ignore"):
        labels = [_parse_labels(text) for text in encoded.dictionary.to_pylist()]
    return pa.array(labels, _ARROW_LABELS_TYPE).take(encoded.indices)


def parse_label_list(text: Column) -> Column:
    """Parse a Python list literal like `[{'alt': 'Bio', 'title': None}]`. Return null for any other input."""
    return arrow_udf(_parse_label_batch, LABELS_TYPE)(text)
