"""Classify products from all shops into one department taxonomy, trained on shop_c's product names.

Each word in a name votes for the departments it occurred in, weighted by how concentrated it is in each. The model is
stored as a table of these votes, so its vocabulary can scale with the catalogue.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    col,
    count,
    desc,
    explode,
    lit,
    when,
)

from aislemeter.models.common import is_held_out, tokenise_name, report
from aislemeter.operators.frames import first_per_key
from aislemeter.operators.skew import salted_join
from aislemeter.shops import PRODUCT_KEY, SHOP_C

# Token appended to every name. Its low-weight vote is the class prior, which decides when all words are unknown.
_PRIOR_TOKEN = ""
_PRIOR_WEIGHT = 1e-6
# Pseudocount added to each word's total, so words seen only once or twice don't get overconfident votes.
_SMOOTHING = 0.5
_SHARPENING_EXPONENT = 3


def label_products(products: DataFrame, shop_c_rows: DataFrame) -> DataFrame:
    """Add each product's `known_department` and its `role`: 'train', 'test' or 'unlabelled'."""
    label_counts = (
        shop_c_rows.filter(col("product_category").isNotNull())
        .groupBy(
            lit(SHOP_C).alias("source"),
            "product_id",
            col("product_category").alias("known_department"),
        )
        .count()
    )
    labels = first_per_key(
        label_counts, PRODUCT_KEY, desc("count"), "known_department"
    ).drop("count")
    role = (
        when(col("known_department").isNull(), "unlabelled")
        .when(is_held_out(), "test")
        .otherwise("train")
    )
    return (
        products.select(*PRODUCT_KEY, "name_key")
        .join(labels, list(PRODUCT_KEY), "left")
        .withColumn("role", role)
    )


def _explode_name_words(products: DataFrame) -> DataFrame:
    return products.withColumn(
        "word", explode(array_append(tokenise_name(col("name_key")), _PRIOR_TOKEN))
    )


def _model_path(model_dir: str) -> str:
    return f"{model_dir}/department"


def train(products: DataFrame, model_dir: str) -> None:
    """Train on the `products` whose role is 'train', and save the model."""
    examples = _explode_name_words(products.filter(col("role") == "train"))
    counts = examples.groupBy(
        "word", col("known_department").alias("department")
    ).count()
    share = col("count") / (
        F.sum("count").over(Window.partitionBy("word")) + _SMOOTHING
    )
    vote = when(col("word") == _PRIOR_TOKEN, share * _PRIOR_WEIGHT).otherwise(
        F.pow(share, _SHARPENING_EXPONENT)
    )
    # Decimal sums are order-independent, so identical names always get identical totals.
    votes = counts.select(
        "word", "department", vote.cast("decimal(18, 15)").alias("vote")
    )
    votes.write.mode("overwrite").parquet(_model_path(model_dir))


def predict(products: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_department` to `products`, based only on `name_key`."""
    votes = products.sparkSession.read.parquet(_model_path(model_dir))
    words = _explode_name_words(products).select(*PRODUCT_KEY, "word")
    product_votes = salted_join(words, votes, ["word"], PRODUCT_KEY)
    totals = product_votes.groupBy(*PRODUCT_KEY, "department").agg(
        F.sum("vote").alias("vote")
    )
    predictions = first_per_key(totals, PRODUCT_KEY, desc("vote"), "department")
    return products.join(
        predictions.select(
            *PRODUCT_KEY, col("department").alias("predicted_department")
        ),
        list(PRODUCT_KEY),
        "left",
    )


def evaluate(predictions: DataFrame, model_dir: str) -> dict[str, float | None]:
    """Report classification accuracy on the test set."""
    is_correct = col("predicted_department").eqNullSafe(col("known_department"))
    test_set = predictions.filter(col("role") == "test")
    return report(
        _model_path(model_dir),
        test_set,
        products=count("*"),
        accuracy=avg(is_correct.cast("int")),
    )
