"""Fair price model: ridge regression of log price on name tokens, pack size, brand, category and shop."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    concat,
    concat_ws,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    log2,
    sequence,
    struct,
    transform,
    when,
)

from aislemeter.analytics.cleaning import with_pack_contents
from aislemeter.analytics.matching import build_name_keys
from aislemeter.analytics.observations import (
    MAX_PRICE,
    daily_prices,
    build_observations,
)
from aislemeter.models.common import (
    partition_for_training,
    is_held_out,
    tokenise_name,
    report,
)
from aislemeter.operators.quantiles import exact_quantiles
from aislemeter.shops import PRODUCT_KEY
from aislemeter.sources.scratch import materialize
from aislemeter.sources.tables import ShopRows

_HASH_BUCKETS = 2**14
_SIZE_STEPS_PER_DOUBLING = 2


def _latest_non_null(column: str) -> Column:
    dated_value = when(
        col(column).isNotNull(), struct("price_date", "loaded_at", column)
    )
    return F.max(dated_value)[column].alias(column)


def _size_terms() -> Column:
    """Encode pack size as one term per size bucket up to its own, so the model can fit a non-linear size effect."""
    size_bucket = F.round(
        log2(greatest("contents", lit(1))) * _SIZE_STEPS_PER_DOUBLING
    ).cast("int")
    return transform(
        sequence(lit(0), size_bucket),
        lambda bucket: concat_ws(">", "contents_unit", bucket),
    )


def build_product_features(shop_rows: ShopRows) -> DataFrame:
    """Return each product's `usual_cents`, `is_test` flag and feature terms.

    Features come from the latest observations rather than the daily prices, which use price as a tie-breaker. This
    prevents target leakage from a product's price into its own features.
    """
    prices = build_name_keys(
        daily_prices(shop_rows, ["product_name"]),
        F.median("cents").alias("usual_cents"),
    )
    descriptions = (
        build_observations(shop_rows)
        .groupBy("product_id", "source")
        .agg(*map(_latest_non_null, ["product_name", "brand", "category"]))
    )
    tags = array_compact(
        array(
            *[concat(lit(f"{name}="), name) for name in ("source", "brand", "category")]
        )
    )
    terms = concat(tokenise_name(col("product_name")), tags, _size_terms()).alias(
        "terms"
    )
    products = with_pack_contents(
        prices.select(*PRODUCT_KEY, "usual_cents").join(descriptions, list(PRODUCT_KEY))
    )
    return materialize(
        products.select(
            *PRODUCT_KEY, "usual_cents", is_held_out().alias("is_test"), terms
        ),
        "products",
    )


def _hash_features(products: DataFrame) -> DataFrame:
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_HASH_BUCKETS, binary=True
    ).transform(products)


def _model_path(model_dir: str) -> str:
    return f"{model_dir}/fair_price"


def train(products: DataFrame, model_dir: str) -> None:
    """Fit the model on the training split of `products` and save it."""
    train_df = products.filter(~col("is_test")).select(
        "terms", log("usual_cents").alias("label")
    )
    # Add a featureless product priced at one euro as a prior, so fitting succeeds even on an empty training set.
    prior = products.sparkSession.range(1, numPartitions=1).select(
        array().cast("array<string>"), log(lit(100))
    )
    regression = LinearRegression(
        regParam=0.0003, standardization=False, maxIter=40, solver="l-bfgs"
    )
    model = regression.fit(
        _hash_features(partition_for_training(train_df.union(prior)))
    )
    model.write().overwrite().save(_model_path(model_dir))


def predict(products: DataFrame, model_dir: str) -> DataFrame:
    """Return `predicted_cents` for each product, clamped to the valid price range."""
    scored = LinearRegressionModel.load(_model_path(model_dir)).transform(
        _hash_features(products)
    )
    cents = least(greatest(exp("prediction"), lit(1)), lit(100.0 * MAX_PRICE))
    return scored.select(
        *PRODUCT_KEY, "usual_cents", "is_test", cents.alias("predicted_cents")
    )


def evaluate(predictions: DataFrame, model_dir: str) -> dict[str, float | None]:
    """Report the mean absolute log error on the test split for the model and a training-median baseline."""
    median = exact_quantiles(
        predictions.filter(~col("is_test")), ["is_test"], "usual_cents", {"median": 0.5}
    )
    test_df = predictions.filter("is_test").withColumn(
        "median", median.select("median").scalar()
    )
    return report(
        _model_path(model_dir),
        test_df,
        products=count("*"),
        error=avg(F.abs(log(col("predicted_cents") / col("usual_cents")))),
        baseline_error=avg(F.abs(log(col("median") / col("usual_cents")))),
    )
