"""Parsers for prices and other numbers. Invalid input returns null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    call_function,
    exp,
    get,
    lit,
    log,
    regexp_extract_all,
    replace,
    shiftright,
    sort_array,
    substring_index,
    when,
)

from aislemeter.functions.text import matches, trim

DECIMAL_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
FLOAT_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def null_if_not_finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(number) < math.inf, number)


def parse_number(text: Column, pattern: str = FLOAT_PATTERN) -> Column:
    """Cast `text` to a double if it fully matches `pattern`. A plain cast would also accept 'inf' or '1.0d'."""
    return when(matches(text, pattern), text.try_cast("double"))


def parse_price(text: Column) -> Column:
    """Parse a European-format price such as '1.234,56€ / UN'.

    The euro sign and everything from the first slash onward are dropped. If a comma is present, it is the decimal
    separator and dots are treated as thousands separators.
    """
    amount = trim(substring_index(replace(text, lit("€")), "/", 1))
    normalized = replace(replace(amount, lit(".")), lit(","), lit("."))
    return null_if_not_finite(
        parse_number(when(amount.contains(","), normalized).otherwise(amount))
    )


def parse_amount(text: Column) -> Column:
    """Parse an unsigned number with a decimal comma or point, as used in nutrition tables."""
    return parse_number(replace(text, lit(","), lit(".")), r"[0-9]+(?:\.[0-9]+)?")


def parse_count(text: Column) -> Column:
    """Parse a string of digits as an int. Return null for any other input or on overflow."""
    return when(matches(text, "[0-9]+"), text.try_cast("int"))


def largest_count(text: Column) -> Column:
    """The largest run of digits in `text` as an int: '24 de 312 artigos' gives 312."""
    digit_groups = regexp_extract_all(text, lit("[0-9]+"), 0)
    return array_max(digit_groups.cast("array<double>")).try_cast("int")


def to_cents(price: Column) -> Column:
    """Convert a price to cents, rounding half up. The decimal cast turns 1.005 into 101; floating point gives 100."""
    return (price.try_cast("decimal(14, 2)") * 100).cast("bigint")


def array_median(values: Column) -> Column:
    """Return the median of a small array with no null elements, or null if it is empty."""
    sorted_values = sort_array(values)
    size = F.size(values)
    return (
        get(sorted_values, shiftright(size - 1, 1))
        + get(sorted_values, shiftright(size, 1))
    ) / 2


def block_index(number: Column, block_size: Column | int) -> Column:
    """Return the block index of `number` using integer division by `block_size`, which preserves ordering."""
    return call_function("div", number.cast("bigint"), lit(block_size).cast("bigint"))


def geometric_mean(ratio: Column) -> Column:
    """Return an aggregate expression for the geometric mean of positive numbers."""
    return exp(avg(log(ratio)))
