"""Tests for whole-pack prices, downstream analytics and published reports, against hand-computed values."""

import json
import math
import re

import pytest

from aislemeter.analytics.cleaning import find_pack_size_mismatches
from aislemeter.analytics.observations import (
    get_daily_prices_between,
    build_observations,
)
from aislemeter.analytics.premiums import MAX_LABELS_PER_TASK, estimate_label_premiums
from aislemeter.analytics.promotions import infer_promotions, build_promotion_calendar
from aislemeter.analytics.value import decompose_inflation, compute_whole_pack_prices
from aislemeter.jobs.reports import (
    LastPriceCheckpoints,
    export_catalog,
    write_price_report,
)
from aislemeter.jobs.stores import (
    StoredDayRange,
    get_observations_table,
    store_observations,
)
from tests.builders import make_date, make_shop_row
from tests.support import make_df, shuffled_rows

DAILY_PRICES_SCHEMA = """source string, product_id string, price_date date, category string, product_name string, promotion string,
    cents bigint"""
EXPECTED_PACK_SIZES = {
    "Leite 1 litro": ("l", 1),
    "Agua 5 LITROS": ("l", 5),
    "Arroz 500 gr": ("kg", 0.5),
    "Farinha 500\xa0gramas": ("kg", 0.5),
    "Batata 2 Quilos": ("kg", 2),
    "Sumo 1,5 L": ("l", 1.5),
    "Natas 2dl": ("l", 0.2),
    "Cerveja 6x33cl": ("l", 1.98),
    "Iogurte 2×125 g": ("kg", 0.25),
    "Queijo 1,5 X 100g": ("kg", 0.15),
    "Cápsulas 16 un 80 g e 1 kg": ("kg", 0.08),
    "Papel 12 rolos 30 m": ("piece", 12),
    "Meias 3 pares": ("piece", 3),
    "Ovos 2 dúzias": ("piece", 24),
    "Ovos 1 meia dúzia": ("piece", 6),
    **dict.fromkeys(
        [
            "Atum 6 latas",
            "Fio 5 m",
            "Saco 0g 3 un",
            "Sal 5 g2",
            "9" * 400 + " kg",
            "",
            None,
        ],
        (None, None),
    ),
}


def create_daily_prices_df(spark, rows):
    """Create a daily prices DataFrame for one shop and category from (product_id, day, name, promotion, cents)."""
    return spark.createDataFrame(
        [
            ("s", str(product_id), make_date(day), "c", *rest)
            for product_id, day, *rest in rows
        ],
        DAILY_PRICES_SCHEMA,
    )


def test_unit_price_uses_total_pack_size(spark):
    priced_rows = compute_whole_pack_prices(
        create_daily_prices_df(
            spark,
            [(1, day, name, None, 300) for day, name in enumerate(EXPECTED_PACK_SIZES)],
        )
    ).collect()
    assert len(priced_rows) == len(EXPECTED_PACK_SIZES)
    for row in priced_rows:
        unit, amount = EXPECTED_PACK_SIZES[row.product_name]
        assert (row.unit, row.amount, row.unit_price) == pytest.approx(
            (unit, amount, amount and 3 / amount)
        )


def test_reports_only_misparsed_pack_sizes(spark):
    correctly_parsed = [
        "Leite 1 litro",
        "Agua 5 litros",
        "Arroz 500 gr",
        "Farinha 500 gramas",
    ]
    misparsed = {
        "Sumo 1,5 L": "missed",
        "Cerveja 6x33cl": "missed",
        "Iogurte 2×125 g": "misread",
        "6 latas": "invented",
    }
    shop_df = make_df(
        spark,
        "shop_a_rows",
        [
            make_shop_row("shop_a", "1", 0, 1.0, name)
            for name in [*correctly_parsed, *misparsed]
        ],
    )
    assert (
        dict(
            find_pack_size_mismatches({"shop_a": shop_df})
            .select("product_name", "kind")
            .collect()
        )
        == misparsed
    )


def test_infers_promotions_from_temporary_price_drops(spark):
    series = {
        "with an error and a small step": {
            0: 100,
            1: 91,
            2: 9100,
            3: 88,
            22: 100,
            23: 100,
            4: 90,
        },
        "too shallow": {0: 100, 1: 92, 2: 100},
        "too long": {0: 100, 1: 80, 23: 100},
        "twice down": {0: 100, 1: 80, 2: 60, 3: 100},
        "at the ends": {0: 80, 1: 100, 2: 80},
    }
    rows = [
        (name, day, None, None, cents)
        for name, prices in series.items()
        for day, cents in prices.items()
    ]
    assert sorted(
        row[1:]
        for row in infer_promotions(create_daily_prices_df(spark, rows)).collect()
    ) == [
        ("twice down", make_date(2), make_date(2), 1, 60, 80, 100),
        ("with an error and a small step", make_date(1), make_date(4), 3, 88, 100, 100),
    ]


def test_calendar_lists_product_cycles_and_shops_with_concurrent_promotions(spark):
    start_days = {
        ("a", "1"): [0, 20, 42, 56, 70],
        ("a", "2"): [0, 2, 4, 18],
        ("b", "1"): [6],
    }
    start_days |= {("c", "1"): [3], ("c", "2"): [3]}
    rows = [
        (*product_key, make_date(day), make_date(day + 1))
        for product_key, days in start_days.items()
        for day in days
    ]
    promotions_df = spark.createDataFrame(
        rows, ["source", "product_id", "start_date", "end_date"]
    )
    name_keys_df = spark.createDataFrame(
        [(shop, "1", "sal") for shop in "abc"], ["source", "product_id", "name_key"]
    )
    calendar_df = (
        build_promotion_calendar(promotions_df, name_keys_df)
        .filter(f"week_start <= '{make_date(7)}'")
        .drop("week_start")
    )
    assert sorted(calendar_df.collect()) == [
        ("a", "1", 2, 2, "sal", ["b", "c"]),
        ("a", "2", 6, None, None, []),
        ("b", "1", 1, None, "sal", []),
        ("b", "1", 1, None, "sal", ["a", "c"]),
        ("c", "1", 2, None, "sal", ["a", "b"]),
        ("c", "2", 2, None, None, []),
    ]


def test_decomposes_inflation_into_components(spark):
    rows = [
        (1, 0, "1 kg", None, 100),
        (1, 1, "250 g", None, 121),
        (1, 2, "250 g", "-", 121),
        (1, 3, "1 l", None, 900),
    ]
    rows += [
        (2, 0, "2 un", "Poupe", 100),
        (2, 1, "sem medida", None, 1),
        (2, 2, "2 un", None, 144),
    ]
    (weekly_row,) = decompose_inflation(
        compute_whole_pack_prices(create_daily_prices_df(spark, rows))
    ).collect()
    assert weekly_row[3:] == pytest.approx((2, 1.1, 1.2, 2, 1.1 * 1.2 * 2))


@pytest.mark.parametrize("labels_in_one_task", [MAX_LABELS_PER_TASK, 0])
def test_recovers_identifiable_label_premiums(spark, labels_in_one_task):
    factors = {"Bio": 1.25, "Gémeo": 2, "Par": 1}
    labels_by_product = {
        product_id: [[], ["Bio"], ["Gémeo", "Par"], list(factors)][product_id % 4]
        for product_id in range(12)
    }
    rows = [
        (
            product_id,
            0,
            f"{sqrt_size**2} kg",
            None,
            int(400 * sqrt_size * math.prod(map(factors.get, labels))),
        )
        for (product_id, labels), sqrt_size in zip(
            labels_by_product.items(), [1, 2, 3] * 4
        )
    ]
    labels_df = spark.createDataFrame(
        [
            (str(product_id), labels)
            for product_id, labels in labels_by_product.items()
            if labels
        ],
        ["product_id", "labels"],
    )
    prices_df = compute_whole_pack_prices(
        create_daily_prices_df(spark, [*rows, (1, 1, "1 kg", "Poupe", 1)])
    )
    premiums_df = estimate_label_premiums(prices_df, labels_df, labels_in_one_task)
    expected = [
        ("Bio", 6, 6, pytest.approx(1.25)),
        ("Gémeo", 6, 6, None),
        ("Par", 6, 6, None),
    ]
    assert sorted(premiums_df.collect()) == expected


def test_estimates_all_premiums_when_labels_exceed_per_task_limit(spark):
    # Each category has one unlabelled product and one priced at a premium for a label unique to that category.
    percents = [
        100 + category_id % 50 for category_id in range(3 * MAX_LABELS_PER_TASK)
    ]
    rows = [
        (
            str(category_id),
            "kg",
            f"{kind} {category_id}",
            1.0,
            None,
            cents * (1 + category_id % 7),
        )
        for category_id, percent in enumerate(percents)
        for kind, cents in (("plain", 100), ("labelled", percent))
    ]
    schema = "category string, unit string, product_id string, amount double, promotion string, cents bigint"
    label_rows = [
        (f"labelled {category_id}", [str(category_id)])
        for category_id in range(len(percents))
    ]
    prices_df = spark.createDataFrame(rows, schema)
    labels_df = spark.createDataFrame(label_rows, ["product_id", "labels"])
    factors = {
        int(row.label): 100 * row.price_factor
        for row in estimate_label_premiums(prices_df, labels_df).collect()
    }
    assert factors == pytest.approx(dict(enumerate(percents)))


def test_report_reads_and_overwrites_only_its_partitions_but_uses_prior_prices(
    spark, tmp_path, capsys
):
    def run_report(prices, start_day, end_day):
        rows = [
            make_shop_row("shop_a", "1", day, price) for day, price in prices.items()
        ]
        store_observations(
            build_observations({"shop_a": make_df(spark, "shop_a_rows", rows)}), output
        )
        report_df = write_price_report(
            spark,
            StoredDayRange(output, make_date(start_day), make_date(end_day)),
            output,
        )
        return {
            (row.price_date - make_date()).days: (row.new_count, row.rise_ratio)
            for row in report_df.collect()
        }

    output = str(tmp_path)
    table = get_observations_table(spark, output)
    assert run_report({0: 1.0, 400: 2.0, 401: 3.0}, 400, 401) == {
        400: (0, 2.0),
        401: (0, 1.5),
    }
    existing_files = list(
        tmp_path.glob(f"price_report/price_date={make_date(400)}/part-*")
    )
    assert run_report({433: 6.0}, 433, 433) == {
        400: (0, 2.0),
        401: (0, 1.5),
        433: (0, 2.0),
    }
    LastPriceCheckpoints(table.read(), output).before(make_date(434)).explain(
        "formatted"
    )
    assert re.search(
        rf"PartitionFilters: .*price_date#\d+ > {make_date(433)}",
        capsys.readouterr().out,
    )

    # Correcting day 433 invalidates its last-price checkpoint.
    assert run_report({433: None, 434: 6.0}, 434, 434)[434] == (0, 2.0)
    assert run_report({}, 433, 433) == {400: (0, 2.0), 401: (0, 1.5), 434: (0, 2.0)}
    assert existing_files and all(path.exists() for path in existing_files)

    get_daily_prices_between(table.read(), make_date(400), make_date(401)).explain(
        "formatted"
    )
    assert re.search(
        r"PartitionFilters: .*price_date#\d+ >= .*price_date#\d+ <= ",
        capsys.readouterr().out,
    )


def test_catalog_export_overwrites_previous_export(spark, tmp_path):
    for rows in (
        [("shop_a", "1", "Pão"), ("shop_b", "2", "Sal")],
        [("shop_a", "007", None)],
    ):
        catalog_df = spark.createDataFrame(
            rows, "source string, product_id string, product_name string"
        )
        assert sorted(export_catalog(catalog_df, str(tmp_path)).collect()) == rows
    (part_file,) = tmp_path.glob("product_catalog/source=*/part-*")
    assert json.loads(part_file.read_text()) == {
        "product_id": "007",
        "product_name": None,
    }


def test_report_shuffles_daily_prices_once_before_writing(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    rows = [
        make_shop_row("shop_a", str(product_id), day, 1.0)
        for product_id in range(50)
        for day in range(3)
    ]
    store_observations(
        build_observations({"shop_a": make_df(spark, "shop_a_rows", rows)}),
        str(tmp_path),
    )
    monkeypatch.setattr(LastPriceCheckpoints, "before", interrupt)
    with shuffled_rows(spark) as shuffle_row_counts, pytest.raises(KeyboardInterrupt):
        write_price_report(
            spark,
            StoredDayRange(str(tmp_path), make_date(0), make_date(2)),
            str(tmp_path),
        )
    assert (
        sum(shuffle_row_counts)
        == len(rows)
        == spark.read.parquet(f"{tmp_path}/daily_prices").count()
    )
