"""Parse total pack contents from product names: '1,5 L' is 1500 ml and '6x33cl' is 1980 ml.

The existing rules in `packs` parse both incorrectly. Whole-pack prices and the models use this parser, and
`cleaning.find_pack_size_mismatches` lists the names on which the two disagree.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    when,
)

from aislemeter.functions.numbers import null_if_not_finite, parse_amount
from aislemeter.functions.text import SPACE_PATTERN, first_match, fold_case_and_accents

# Maps each standard unit to {conversion factor: unit aliases without accents}.
SIZE_WORDS = {
    "g": {1000: ("kg", "quilo", "quilos"), 1: ("g", "gr", "grama", "gramas")},
    "ml": {1000: ("l", "lt", "litro", "litros"), 100: ("dl",), 10: ("cl",), 1: ("ml",)},
    "piece": {
        1: tuple(
            "un unit units unidade unidades piece pieces rolo rolos dose doses par pares".split()
        ),
        12: ("dozen", "duzia", "duzias"),
        6: ("meia duzia",),
    },
    "m": {1: ("m", "mt")},
}

_OPTIONAL_SPACE_PATTERN = f"{SPACE_PATTERN}*+"
_NUMBER_PATTERN = "([0-9]++(?:[.,][0-9]++)?)"
_AMOUNT_PATTERN = rf"(?<![0-9])(?:{_NUMBER_PATTERN}{_OPTIONAL_SPACE_PATTERN}[x×]{_OPTIONAL_SPACE_PATTERN})?{_NUMBER_PATTERN}{_OPTIONAL_SPACE_PATTERN}"


def _build_size_pattern(*units: str) -> str:
    alias_patterns = [
        alias.replace(" ", _OPTIONAL_SPACE_PATTERN)
        for unit in units
        for aliases in SIZE_WORDS[unit].values()
        for alias in aliases
    ]
    return rf"{_AMOUNT_PATTERN}(?:{'|'.join(alias_patterns)})(?![\p{{L}}\p{{Nd}}])"


def find_contents(product_name: Column) -> Column:
    """Extract the first weight or volume in `product_name` as lowercase text, falling back to count, then length."""
    normalized_name = fold_case_and_accents(product_name)
    return coalesce(
        *[
            first_match(normalized_name, _build_size_pattern(*units))
            for units in (["g", "ml"], ["piece"], ["m"])
        ]
    )


def parse_contents(size_text: Column) -> Column:
    """Parse the result of `find_contents` into a struct of contents and contents_unit (a key of `SIZE_WORDS`)."""
    compact_text = regexp_replace(size_text, SPACE_PATTERN, "")
    pack_count, amount, unit_text = (
        regexp_extract(compact_text, f"{_AMOUNT_PATTERN}([a-z]+)", group)
        for group in (1, 2, 3)
    )
    conversions = [
        (unit_text.isin([alias.replace(" ", "") for alias in aliases]), unit, factor)
        for unit, aliases_by_factor in SIZE_WORDS.items()
        for factor, aliases in aliases_by_factor.items()
    ]
    factor = coalesce(*[when(is_match, factor) for is_match, _, factor in conversions])
    unit = coalesce(*[when(is_match, unit) for is_match, unit, _ in conversions])
    total = coalesce(parse_amount(pack_count), lit(1)) * parse_amount(amount) * factor
    return struct(
        null_if_not_finite(total).alias("contents"), unit.alias("contents_unit")
    )
