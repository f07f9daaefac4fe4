"""Trimming, matching and tokenising text."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    get,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    translate,
)

# The characters with Unicode's White_Space property, and a regex that matches any one of them.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE_PATTERN = r"\p{IsWhite_Space}"

# The Angstrom sign is the last code point that decomposes to a letter from a to z.
_MAX_LATIN_CODE_POINT = 0x212B


def trim(text: Column) -> Column:
    """Strip leading and trailing whitespace, including the non-breaking spaces that Spark's built-in `trim` keeps."""
    return btrim(text, lit(WHITE_SPACE))


def matches(text: Column, pattern: str) -> Column:
    """Return whether `text` fully matches `pattern`."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_match(text: Column, pattern: str) -> Column:
    """Return the first match of `pattern`, or null. Unlike `regexp_substr`, it searches only once in a conditional."""
    return get(regexp_extract_all(text, lit(pattern), 0), 0)


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


@cache
def _build_latin_folding_table() -> tuple[str, str]:
    """Build the `translate` arguments that map uppercase and accented forms of a-z to lowercase ASCII."""
    mapping = {}
    for char in map(chr, range(_MAX_LATIN_CODE_POINT + 1)):
        base_letter = unicodedata.normalize("NFD", char)[0].lower()
        if "a" <= base_letter <= "z" and base_letter != char:
            mapping[char] = base_letter
    return "".join(mapping), "".join(mapping.values())


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase the Latin letters in `text` and strip their accents, whether composed or decomposed."""
    return translate(regexp_replace(text, r"\p{M}+", ""), *_build_latin_folding_table())


def name_tokens(name: Column) -> Column:
    """Split a name into sorted, distinct word and number tokens after folding case and accents.

    For example, 'Maçã 1,5kg' yields 1, 5, kg and maca.
    """
    return sort_array(
        array_distinct(
            regexp_extract_all(fold_case_and_accents(name), lit("[a-z]+|[0-9]+"), 0)
        )
    )
