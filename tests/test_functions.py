"""Example-based and property-based tests for column functions."""

import csv
import io
import re
import unicodedata
from datetime import date, datetime

import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, regexp_replace, struct
from aislemeter.functions.dates import (
    format_compact_timestamp,
    parse_stamp_date,
    week_start,
)
from aislemeter.functions.embedded import parse_json_object
from aislemeter.functions.numbers import largest_count, parse_price, to_cents
from aislemeter.functions.packs import find_pack, parse_pack, standardize_pack
from aislemeter.functions.text import SPACE_PATTERN, WHITE_SPACE, name_tokens, trim
from tests.brute_force import values

# Each example runs a Spark job, so use few examples and batch many values into each.
few_examples = settings(
    max_examples=8, deadline=None, derandomize=True, suppress_health_check=HealthCheck
)

PRICE_CASES = {
    "0,95€ / UN": 0.95,
    "2,99€/kg": 2.99,
    "1.234,56€": 1234.56,
    "1,234.56": 1.23456,
    "1.234": 1.234,
    "12": 12.0,
    "€1.5": 1.5,
    "1e3": 1000.0,
    " 1,5\u00a0€ ": 1.5,
    "-2,00€": -2.0,
    **dict.fromkeys(
        [
            "1,234,567",
            "Desde 3,00€",
            "",
            "nan",
            "inf",
            "1_0",
            "1.0d",
            "1e999",
            "1 2",
            None,
        ]
    ),
}
# Product name -> (parsed pack size, pack size in standard units).
PACK_SIZE_CASES = {
    "Salada 300 g": ((300, "g", None), (300, "g", None)),
    "Lasanha 1kg": ((1, "kg", None), (1000, "g", None)),
    "Agua 0.75l": ((0.75, "l", None), (750, "ml", None)),
    "Leite 1,5 l": ((5, "l", None), (5000, "ml", None)),
    "Sumo 330ml": ((330, "ml", None), (330, "ml", None)),
    "Sopa 1 L": ((None, None, None), (None, None, None)),
    "Atum 4x200g": ((200, "g", 4), (200, "g", None)),
    "Cerveja 6x25cl": ((25, "cl", 6), (None, None, None)),
    "Cerveja 33cl": ((None, None, None), (None, None, None)),
    "Agua 6 x 330\u00a0ml": ((330, "ml", 6), (330, "ml", None)),
    "Burger 2×135 g": ((135, "g", None), (135, "g", None)),
    "Fio 20mt": ((None, "mt", 20), (None, None, None)),
    "Filme 20 m": ((None, "m", 20), (None, None, None)),
    "Pack 2 maçãs 500 g": ((None, "m", 2), (None, None, None)),
    "Pack 2 mini 500 ml": ((500, "ml", None), (500, "ml", None)),
    "Detergente 60 doses": ((None, "doses", 60), (None, None, 60)),
    "Luvas 1par": ((None, "par", 1), (None, None, 1)),
    "Capsulas 16 un": ((None, "un", 16), (None, None, 16)),
    "Capsulas 16nun": ((None, None, None), (None, None, None)),
    "Papel 12 rolos": ((None, "rolos", 12), (None, None, 12)),
    "Ovos 2 dozen": ((24, "dozen", 2), (None, None, 2)),
    "Ovos 1 meia dúzia": ((12, "meia dúzia", 1), (None, None, 1)),
    "Ovos 1 meiadúzia": ((None, "meiadúzia", 1), (None, None, None)),
    "Toalhitas 3 unit": ((None, "un", 3), (None, None, 3)),
    "Pack 6 latas": ((6, "l", None), (6000, "ml", None)),
    "Pilhas 500 g 4 un": ((None, "un", 4), (None, None, 4)),
    "Saco 0g": ((0, "g", None), (0, "g", None)),
    "Versão 1.2.3 g": ((2.3, "g", None), (2.3, "g", None)),
    "Grãos 99999999999999999999 un": ((None, "un", None), (None, None, None)),
    None: ((None, None, None), (None, None, None)),
}


def evaluate(spark, column_fn, inputs):
    df = spark.createDataFrame(pa.table({"value": list(inputs)}))
    return [result for (result,) in df.select(column_fn(col("value"))).collect()]


def text_lists_strategy(*fragments):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=8).map("".join),
        min_size=150,
        max_size=150,
    )


def test_parses_prices(spark):
    assert evaluate(spark, parse_price, PRICE_CASES) == list(PRICE_CASES.values())


@few_examples
@given(st.lists(st.integers(0, 10**11), min_size=50, max_size=50))
def test_formatted_prices_round_trip_to_cents(spark, cents):
    formatted = [
        f"{amount // 100:_}".replace("_", ".") + f",{amount % 100:02}€ / UN"
        for amount in cents
    ]
    assert evaluate(spark, lambda text: to_cents(parse_price(text)), formatted) == cents


@few_examples
@given(
    text_lists_strategy(
        "1", "20", "0", ",", ".", "€", "/", " ", "\u00a0", "-", "e", "\n"
    )
)
def test_price_parsing_matches_brute_force(spark, texts):
    assert evaluate(spark, parse_price, texts) == list(map(values.price, texts))


def test_to_cents_uses_decimal_half_up_rounding(spark):
    assert evaluate(spark, to_cents, [1.005, 2.675, 0.015, 1.0049999, 1e9]) == [
        101,
        268,
        2,
        100,
        10**11,
    ]


def test_parses_and_standardizes_pack_sizes(spark):
    def parse_and_standardize(name):
        parsed = parse_pack(find_pack(name))
        return struct(parsed, standardize_pack(parsed))

    assert (
        dict(
            zip(
                PACK_SIZE_CASES, evaluate(spark, parse_and_standardize, PACK_SIZE_CASES)
            )
        )
        == PACK_SIZE_CASES
    )


@few_examples
@given(
    text_lists_strategy(
        "1", "25", "0.5", " ", "x", "g", "kg", "l", "ml", "cl", "m", "un", "dozen", "a"
    )
)
def test_pack_parsing_matches_brute_force(spark, names):
    packs = evaluate(
        spark, lambda name: standardize_pack(parse_pack(find_pack(name))), names
    )
    assert [pack.asDict() for pack in packs] == list(map(values.standard_pack, names))


def test_finds_pack_size_after_very_long_number(spark):
    assert evaluate(spark, find_pack, ["7" * 200_000 + " e 250 g"]) == ["250 g"]


def test_name_tokens_follow_unicode_decomposition_for_every_character(spark):
    # Exclude marks added after Unicode 3.2, since Java and Python may support different Unicode versions.
    legacy_category = unicodedata.ucd_3_2_0.category
    assigned_chars = [
        char
        for char in map(chr, range(0x10000))
        if legacy_category(char) not in ("Cn", "Cs", "Co")
    ]
    stable_chars = [
        char
        for char in assigned_chars
        if legacy_category(char)[0] == unicodedata.category(char)[0]
    ]
    names = [f"x{char}y 1" for char in stable_chars]

    def tokenize(name):
        unaccented = "".join(
            char
            for char in unicodedata.normalize("NFD", name)
            if unicodedata.category(char)[0] != "M"
        )
        return sorted(set(re.findall("[a-z]+|[0-9]+", unaccented.lower())))

    assert evaluate(spark, name_tokens, names) == list(map(tokenize, names))


def test_whitespace_matches_unicode_definition(spark):
    all_chars = "".join(map(chr, range(1, 0x3100)))
    spaces = evaluate(
        spark, lambda text: regexp_replace(text, f"[^{SPACE_PATTERN}]", ""), [all_chars]
    )
    assert spaces == [WHITE_SPACE]
    assert evaluate(spark, trim, [f"{WHITE_SPACE}a b{WHITE_SPACE}"]) == ["a b"]


def test_largest_count(spark):
    cases = {"24 de 312 artigos": 312, "1.234": 234, "007": 7, "2147483647": 2**31 - 1}
    cases |= {"A contar": None, "9" * 30: None}
    assert evaluate(spark, largest_count, cases) == list(cases.values())


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    assert evaluate(
        spark,
        lambda text: format_compact_timestamp(text.cast("timestamp_ntz")),
        ["2026-03-08 02:30:00.9"],
    ) == [f"{datetime(2026, 3, 8, 2, 30):%Y%m%d_%H%M%S}"]
    assert evaluate(spark, parse_stamp_date, ["20260308_023000"]) == [date(2026, 3, 8)]


def test_weeks_start_on_monday_across_year_boundary(spark):
    days = [date(2025, 12, 29), date(2026, 1, 4), date(2026, 1, 5)]
    assert evaluate(spark, week_start, days) == [days[0], days[0], days[2]]


def test_embedded_json_object_is_parsed_once(spark):
    def extract_name(text):
        return parse_json_object(text, ["name"])["name"]

    assert str(extract_name(col("text"))).count("from_json") == 1
    texts = [
        '{"name": "Pão"}',
        '{"name": "a"}, {"name": "b"}',
        '{"name": "a"} x',
        '{"name"',
        "",
        None,
    ]
    assert evaluate(spark, extract_name, texts) == ["Pão", None, None, None, None, None]
