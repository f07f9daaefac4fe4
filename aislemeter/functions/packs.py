"""Extract pack sizes from product names and convert them to grams, millilitres or pieces.

The tracker's existing rules are deliberately unchanged so that stored unit prices stay comparable. They are
case-sensitive and don't handle word boundaries or decimal commas ('1,5 l' is parsed as 5 l, '6 latas' as 6 l).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    regexp_extract,
    struct,
    substring_index,
    when,
)

from aislemeter.functions.text import SPACE_PATTERN, first_match

# Units found in product names. Order matters: if one is a prefix of another, the first listed takes precedence.
COUNT_UNITS = ("un", "pieces", "dozen", "meia dúzia", "par", "rolos", "doses")
DOZEN_UNITS = ("dozen", "meia dúzia")
LENGTH_UNITS = ("mt", "m")
BOTTLE_UNITS = ("cl", "ml")
# Maps each weight or volume unit to (standard unit, conversion factor).
STANDARD_UNITS = {"kg": ("g", 1000), "g": ("g", 1), "l": ("ml", 1000), "ml": ("ml", 1)}

_OPTIONAL_SPACE_PATTERN = f"{SPACE_PATTERN}*+"
# The lookbehind prevents the regex from retrying the match at every digit of a long number.
_INTEGER_PATTERN = "[0-9](?<![0-9]{2})[0-9]*+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?"
_MULTIPLIER_PATTERN = (
    f"{_INTEGER_PATTERN}{_OPTIONAL_SPACE_PATTERN}x{_OPTIONAL_SPACE_PATTERN}"
)


def _find_first_size(
    name: Column, amount_pattern: str, units: tuple[str, ...]
) -> Column:
    unit_pattern = "|".join(units).replace(" ", _OPTIONAL_SPACE_PATTERN)
    return first_match(
        name, f"{amount_pattern}{_OPTIONAL_SPACE_PATTERN}(?:{unit_pattern})"
    )


def find_pack(name: Column) -> Column:
    """Extract the pack size text from `name`, trying counts, lengths, multipacks and single weights in that order."""
    return coalesce(
        _find_first_size(name, _INTEGER_PATTERN, COUNT_UNITS),
        when(
            ~name.contains("ml"), _find_first_size(name, _INTEGER_PATTERN, LENGTH_UNITS)
        ),
        when(
            name.contains("x"),
            _find_first_size(
                name, _MULTIPLIER_PATTERN + _INTEGER_PATTERN, BOTTLE_UNITS
            ),
        ),
        when(
            name.contains("x"),
            _find_first_size(
                name, _MULTIPLIER_PATTERN + _DECIMAL_PATTERN, tuple(STANDARD_UNITS)
            ),
        ),
        _find_first_size(name, _DECIMAL_PATTERN, tuple(STANDARD_UNITS)),
    )


def parse_pack(pack_text: Column) -> Column:
    """Parse the result of `find_pack` into a struct of weight_value, weight_unit and quantity."""
    item_size = substring_index(pack_text, "x", -1)
    amount = regexp_extract(item_size, "[0-9.]+", 0)
    unit = regexp_extract(item_size, "(?s)[a-z].*", 0)
    is_measure = unit.isin(*STANDARD_UNITS, *BOTTLE_UNITS)
    factor = when(is_measure, 1).when(unit.isin(*DOZEN_UNITS), 12)
    quantity = when(
        pack_text.contains("x"), regexp_extract(pack_text, "[0-9]+", 0)
    ).when(~is_measure, amount)
    return struct(
        (amount.try_cast("double") * factor).alias("weight_value"),
        unit.alias("weight_unit"),
        quantity.try_cast("bigint").alias("quantity"),
    )


def standardize_pack(pack: Column) -> Column:
    """Convert the result of `parse_pack` to standard units.

    Multipacks keep the weight of a single item. The quantity is retained only for count units.
    """
    unit = pack["weight_unit"]
    factor = coalesce(
        *[
            when(unit == raw_unit, factor)
            for raw_unit, (_, factor) in STANDARD_UNITS.items()
        ]
    )
    std_unit = coalesce(
        *[
            when(unit == raw_unit, std_unit)
            for raw_unit, (std_unit, _) in STANDARD_UNITS.items()
        ]
    )
    return struct(
        (pack["weight_value"] * factor).alias("weight_value"),
        std_unit.alias("weight_unit"),
        when(unit.isin(*COUNT_UNITS), pack["quantity"]).alias("quantity"),
    )


def volume_ml(weight_value: Column, weight_unit: Column) -> Column:
    """Return a standardized pack size in millilitres, or null if it is not a volume."""
    return when(weight_unit == "ml", weight_value)
