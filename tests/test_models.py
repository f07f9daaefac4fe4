"""Tests for the ML jobs: held-out accuracy, data leakage and robustness to edge-case rows."""

import json
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from aislemeter.models import forecast
from aislemeter.models.segments import PROFILE_NUTRIENTS
from aislemeter.plans import learned
from tests import odd_rows
from tests.brute_force.products import nutrient_facts
from tests.brute_force.values import group_rows, select_columns
from tests.builders import (
    make_date,
    make_fetch,
    log_file,
    make_log_record,
    shop_a_tile_html,
    shop_b_tile_html,
    shop_c_tile_html,
)
from tests.support import assert_same_rows, collect_rows, write_tables


def mean_absolute_log_error(pairs):
    return statistics.fmean(
        abs(math.log(predicted / actual)) for predicted, actual in pairs
    )


def read_model_report(model_dir, name):
    return json.loads((model_dir / f"{name}_report.json").read_text())


def with_changed_prices(tables, predicate):
    """Return `tables` with valid shelf prices perturbed in the shop_a and shop_c rows matching `predicate`."""

    def perturb_price(row):
        is_valid = isinstance(row["price"], int | float) and 0.01 <= row["price"] <= 1e9
        price = 0.5 + 1 / row["price"] if is_valid and predicate(row) else row["price"]
        return row | {"price": price, "product_price": price}

    return tables | {
        name: list(map(perturb_price, tables[name]))
        for name in ("shop_a_rows", "shop_c_rows")
    }


def test_product_matching_meets_f1_threshold(spark, data_dirs, tmp_path):
    labels_df = spark.read.parquet(f"{data_dirs['sf0.1']}/match_labels.parquet")
    predictions_df = learned.learned_product_match(
        spark, data_dirs["sf0.1"], str(tmp_path)
    )
    rows = predictions_df.join(labels_df, "pair_id").dropna().collect()
    true_positives = sum(row.is_match and row.predicted_match for row in rows)
    assert len(rows) >= 200
    assert (
        f1 := 2
        * true_positives
        / sum(row.is_match + row.predicted_match for row in rows)
    ) >= 0.9
    assert select_columns(
        read_model_report(tmp_path, "product_match"), "pairs", "f1"
    ) == pytest.approx({"pairs": len(rows), "f1": f1})


def test_held_out_labels_do_not_affect_product_matches(spark, data_dirs, tmp_path):
    tables = odd_rows.build_tables()
    held_out = [row for row in tables["match_labels"] if row["pair_id"] % 5 == 0]
    for row in held_out:
        row["is_match"] = not row["is_match"]
    scores = collect_rows(learned.learned_product_match(spark, data_dirs["odd"]))
    assert sorted(row["pair_id"] for row in scores) == [
        row["pair_id"] for row in held_out
    ]
    assert all(
        0 <= row["score"] <= 1 and row["predicted_match"] == (row["score"] >= 0.5)
        for row in scores
    )
    assert_same_rows(
        learned.learned_product_match(spark, write_tables(tmp_path, tables)), scores
    )


def test_department_classifier_meets_accuracy_threshold(spark, data_dirs, tmp_path):
    test_rows = (
        learned.learned_department(spark, data_dirs["sf0.1"], str(tmp_path))
        .filter("role = 'test'")
        .collect()
    )
    assert len(test_rows) >= 200
    assert (
        accuracy := statistics.fmean(
            row.predicted_department == row.known_department for row in test_rows
        )
    ) >= 0.9
    assert read_model_report(tmp_path, "department") == pytest.approx(
        {"products": len(test_rows), "accuracy": accuracy}
    )


def test_fair_price_model_beats_median_baseline(spark, data_dirs, tmp_path):
    rows = learned.learned_fair_price(
        spark, data_dirs["sf0.1"], str(tmp_path)
    ).collect()
    median = statistics.median(row.usual_cents for row in rows if not row.is_test)
    test_rows = [row for row in rows if row.is_test]
    baseline = mean_absolute_log_error((median, row.usual_cents) for row in test_rows)
    assert len(test_rows) >= 200
    assert (
        error := mean_absolute_log_error(
            (row.predicted_cents, row.usual_cents) for row in test_rows
        )
    ) <= 0.3 * baseline
    expected = {"products": len(test_rows), "error": error, "baseline_error": baseline}
    assert read_model_report(tmp_path, "fair_price") == pytest.approx(expected)


def test_held_out_prices_do_not_affect_fair_prices(spark, data_dirs, tmp_path):
    def predict_prices(data_dir):
        return {
            row[:2]: row.predicted_cents
            for row in learned.learned_fair_price(spark, data_dir).collect()
        }

    tables = with_changed_prices(
        odd_rows.build_tables(),
        lambda row: (row["product_id"] or "").endswith(("0", "5")),
    )
    original_predictions = predict_prices(data_dirs["odd"])
    assert all(0 < cents < math.inf for cents in original_predictions.values())
    assert predict_prices(write_tables(tmp_path, tables)) == pytest.approx(
        original_predictions
    )


def test_forecast_trains_on_full_price_history(spark, tmp_path):
    def forecast_first_day(promotion_weeks):
        rows = [
            ("shop_a", "1", make_date(day), 80 if day // 7 in promotion_weeks else 100)
            for day in range(357)
        ]
        daily_df = spark.createDataFrame(
            rows, ["source", "product_id", "price_date", "cents"]
        )
        histories_df = forecast.build_price_histories(daily_df, make_date(356))
        forecast.train(histories_df, str(tmp_path))
        return (
            forecast.predict(histories_df, str(tmp_path))
            .orderBy("price_date")
            .first()
            .predicted_cents
        )

    # The promotions from 40 or more weeks ago are the only evidence that a promotion ends after one week.
    assert forecast_first_day({50}) == pytest.approx(80)
    assert forecast_first_day({3, 10, 50}) == pytest.approx(100)


def test_replayed_features_are_point_in_time_correct_and_outlier_date_adds_few_rows(
    spark,
):
    def collect_features(series, replay):
        rows = [
            ("s", key, make_date(day), cents)
            for key, history in series.items()
            for day, cents in history.items()
        ]
        daily_df = spark.createDataFrame(
            rows, ["source", "product_id", "price_date", "cents"]
        )
        features_df = forecast.build_forecast_features(
            forecast.build_price_histories(daily_df, make_date()), replay
        )
        return features_df.select(
            *features_df.columns[features_df.columns.index("days_ahead") :]
        ).collect()

    rng = random.Random(0)
    days = [
        day
        for day in range(-299, 1)
        if not -200 < day < -120 and (day == -299 or rng.random() < 0.9)
    ]
    prices = {
        day: rng.choice([80 if day % 21 < 6 else 100] * 20 + [70, 9000]) for day in days
    }
    offsets = [
        offset
        for offset in range(7, 286, 7)
        if any(-offset < day <= 7 - offset for day in prices)
    ]
    replayed = [
        row[:-1] for row in collect_features({"1": prices}, replay=True) if row.actual
    ]
    shifted_series = {
        str(offset): {day + offset: cents for day, cents in prices.items()}
        for offset in offsets
    }
    assert len(replayed) == sum(day > -max(offsets) for day in prices)
    assert Counter(replayed) <= Counter(
        row[:-1] for row in collect_features(shifted_series, replay=False)
    )
    assert (
        len(collect_features({"1": prices | {-20_000: 100}}, replay=True)) < 1.2 * 300
    )


def test_nutrition_segments_have_low_within_cluster_variance(
    spark, data_dirs, tmp_path
):
    rows = learned.learned_nutrition_segments(
        spark, data_dirs["sf0.1"], str(tmp_path)
    ).collect()
    facts = group_rows(
        nutrient_facts(data_dirs["sf0.1"]), "detail_id", "nutrient", "unit"
    )
    profiles = np.array(
        [
            [
                facts[row.detail_id, name, "g"][0]["per_100"]
                for name in PROFILE_NUTRIENTS
            ]
            for row in rows
        ]
    )
    scaled = profiles / profiles.std(axis=0)
    segments = np.array([row.segment for row in rows])
    within_variance = sum(
        scaled[segments == segment].var(axis=0).sum() * np.mean(segments == segment)
        for segment in range(8)
    )
    assert len(rows) == len({row.product_id for row in rows}) >= 500
    assert within_variance <= 0.15 * scaled.var(axis=0).sum()
    assert {path.name for path in tmp_path.iterdir()} == {
        "segment_scaling",
        "segment_centres",
    }


def test_extracts_log_templates_and_flags_rare_and_new_ones(spark, tmp_path):
    names = ["despensa", "bebidas e sumos", "roupa-2", "frescos"]
    messages = [
        (f"Saved {count} rows for {names[count % 4]}", 1, count % 20)
        for count in range(1200)
    ]
    messages += [(f"Opening {name}", 2, day) for name in names for day in range(20)]
    messages += [
        ("Run finished", 3, 0),
        ("Run finished", 3, 19),
        ("Proxy 10.0.0.1 refused", 4, 18),
    ]
    lines = log_file(
        "node",
        [
            make_log_record(message, line=line, day=day)
            for message, line, day in messages
        ],
    )
    templates_df = learned.learned_log_templates(
        spark, write_tables(tmp_path, {"log_lines": lines * 2})
    )
    assert sorted(
        templates_df.select("template", "record_count", "is_rare", "is_new").collect()
    ) == [
        ("Opening <*>", 80, False, False),
        ("Proxy <*> refused", 1, True, True),
        ("Run finished", 2, False, False),
        ("Saved <*> rows for <*>", 1200, False, False),
    ]


def test_recovers_missing_fields_after_markup_redesign(spark, tmp_path):
    redesigns = {
        "shop_a": lambda tile: tile.replace("data-src", "data-lazy"),
        "shop_b": lambda tile: tile.replace(
            '<span class="product-cards_price">', '<i class="old">9€</i><span>'
        ),
        "shop_c": lambda tile: tile.replace('<span class="value"', "<!--").replace(
            "</span>", "-->"
        ),
    }
    pages = []
    for day, product_ids in enumerate([range(4), range(1, 5), range(2, 6)]):
        tiles_by_shop = {
            "shop_a": [shop_a_tile_html(str(product_id)) for product_id in product_ids],
            "shop_b": [
                shop_b_tile_html(
                    str(product_id),
                    price=f"{product_id},{day if product_id == 2 else 0}€",
                )
                for product_id in product_ids
            ],
            "shop_c": [shop_c_tile_html(str(product_id)) for product_id in product_ids],
        }
        for shop, tiles in tiles_by_shop.items():
            pages.append(
                make_fetch(
                    shop,
                    "x",
                    1,
                    *(map(redesigns[shop], tiles) if day else tiles),
                    day=day,
                )
            )

    repairs_df = learned.learned_markup_repair(
        spark, write_tables(tmp_path, {"listing_pages": pages})
    )
    grouped_repairs = group_rows(
        collect_rows(repairs_df.orderBy("run_date", "tile_no")),
        "source",
        "field_name",
        "locator",
    )
    assert {
        key: [row["recovered_value"] for row in rows]
        for key, rows in grouped_repairs.items()
    } == {
        ("shop_a", "image_url", "a > img.ct-tile-image[data-lazy]"): [
            f"https://img.example/{product_id}.jpg"
            for product_id in (1, 2, 3, 4, 2, 3, 4, 5)
        ],
        (
            "shop_b",
            "product_price",
            "tile > span::text",
        ): "1,0€ 2,1€ 3,0€ 4,0€ 2,2€ 3,0€ 4,0€ 5,0€".split(),
        ("shop_c", "product_price", None): [None] * 8,
    }
