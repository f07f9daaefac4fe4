"""Queries that train a model, save it, predict from the saved copy and report how well it does on held-out data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import date_sub, lit

from aislemeter.analytics.logs import get_header_lines, parse_lines
from aislemeter.analytics.matching import build_name_keys
from aislemeter.analytics.observations import daily_prices
from aislemeter.models import department, fair_price, forecast, product_match, segments
from aislemeter.models.log_templates import extract_log_templates
from aislemeter.models.markup_repair import repair_markup
from aislemeter.shops import SHOP_C
from aislemeter.sources.scratch import materialize, create_scratch_folder
from aislemeter.sources.tables import read_shop_rows, read_table


def learned_product_match(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """A match score for each held-out pair of products, learned so that people needn't judge every pair."""
    model_dir = model_dir or create_scratch_folder(spark, "model")
    daily = daily_prices(read_shop_rows(spark, data_dir), ["product_name"])
    pairs = product_match.build_pair_features(
        read_table(spark, data_dir, "match_labels"), daily
    )
    product_match.train(pairs, model_dir)
    predictions = product_match.predict(pairs.filter("is_test"), model_dir)
    product_match.evaluate(predictions, model_dir)
    return predictions.select("pair_id", "score", "predicted_match")


def learned_department(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """A department for every product, guessed from its name, so that all shops share shop_c's classification."""
    model_dir = model_dir or create_scratch_folder(spark, "model")
    rows = read_shop_rows(spark, data_dir)
    labelled = department.label_products(
        build_name_keys(daily_prices(rows, ["product_name"])), rows[SHOP_C]
    )
    products = materialize(labelled, "products")
    department.train(products, model_dir)
    predictions = materialize(
        department.predict(products, model_dir).drop("name_key"), "predictions"
    )
    department.evaluate(predictions, model_dir)
    return predictions


def learned_fair_price(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """The price that a product's description suggests. A usual price far from it marks the product as dear or cheap."""
    model_dir = model_dir or create_scratch_folder(spark, "model")
    products = fair_price.build_product_features(read_shop_rows(spark, data_dir))
    fair_price.train(products, model_dir)
    predictions = fair_price.predict(products, model_dir)
    fair_price.evaluate(predictions, model_dir)
    return predictions


def learned_price_forecast(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """A week of predicted prices for every active product, to tell whether to buy now or wait.

    The last week of the data is held out and forecast, so that the error can be reported.
    """
    model_dir = model_dir or create_scratch_folder(spark, "model")
    daily = materialize(
        daily_prices(read_shop_rows(spark, data_dir), details=()), "daily"
    )
    cut_off = daily.agg(date_sub(F.max("price_date"), forecast.HORIZON_DAYS)).first()[0]
    histories = forecast.build_price_histories(daily, cut_off)
    forecast.train(histories, model_dir)
    predictions = forecast.predict(histories, model_dir)
    forecast.evaluate(predictions, daily, model_dir)
    return predictions


def learned_nutrition_segments(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Eight groups of foods with similar fat, carbohydrate, protein and salt, for comparing like with like."""
    model_dir = model_dir or create_scratch_folder(spark, "model")
    profiles = segments.build_nutrient_profiles(
        read_table(spark, data_dir, "product_pages")
    )
    if profiles.isEmpty():
        return profiles.select("product_id", "detail_id", lit(0).alias("segment"))
    segments.train(profiles, model_dir)
    return segments.predict(profiles, model_dir)


def learned_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kinds of message that the scrapers log, so that a new or rare kind stands out from the mass."""
    return extract_log_templates(
        get_header_lines(parse_lines(read_table(spark, data_dir, "log_lines")))
    )


def learned_markup_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The new place and the values of each field that a redesign hid, so that those days' data isn't lost."""
    return repair_markup(read_table(spark, data_dir, "listing_pages"))
