"""Cross-shop product matching (same item and pack size): logistic regression on manually labelled pairs."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    exists,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    log,
    median,
    size,
    struct,
    try_divide,
)

from aislemeter.analytics.cleaning import with_pack_contents
from aislemeter.analytics.matching import build_name_keys
from aislemeter.models.common import partition_for_training, tokenise_name, report
from aislemeter.operators.skew import salted_join
from aislemeter.shops import PRODUCT_KEY
from aislemeter.sources.scratch import materialize

HOLDOUT_MODULUS = 5
_MIN_WORD_LENGTH = 3
_MAX_UNMATCHED_WORDS = 3


def _is_fuzzy_match(word: Column, other: Column) -> Column:
    """Check whether one word is a prefix of the other or their edit distance is at most 1."""
    return (
        word.startswith(other)
        | other.startswith(word)
        | (levenshtein(word, other, 1) >= 0)
    )


def _count_unmatched_words(left_words: Column, right_words: Column) -> Column:
    left_only = array_except(left_words, right_words)
    right_only = array_except(right_words, left_words)
    return size(
        F.filter(
            left_only,
            lambda word: ~exists(
                right_only, lambda other: _is_fuzzy_match(word, other)
            ),
        )
    )


def _distance_features(left: Column, right: Column) -> list[Column]:
    """Return distance features for two products, each ranging from 0 (no difference) to 1."""
    unmatched_counts = [
        _count_unmatched_words(left["words"], right["words"]),
        _count_unmatched_words(right["words"], left["words"]),
    ]
    shared_count = size(array_intersect(left["words"], right["words"]))
    contents_log_diff = F.abs(log(left["contents"]) - log(right["contents"]))
    distances = [
        left.isNull() | right.isNull(),
        1 - try_divide(shared_count, least(size(left["words"]), size(right["words"]))),
        least(*unmatched_counts),
        greatest(*unmatched_counts) / _MAX_UNMATCHED_WORDS,
        contents_log_diff > 0.001,
        left["contents"].isNull() != right["contents"].isNull(),
        F.abs(log(left["usual_cents"] / right["usual_cents"])),
    ]
    return [
        least(coalesce(value.cast("double"), lit(0.0)), lit(1.0)) for value in distances
    ]


def build_pair_features(match_labels: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """Return `pair_id`, `is_match`, `is_test` and `features` for each reviewed pair. Unknown products are allowed."""
    products = with_pack_contents(
        build_name_keys(daily_prices, median("cents").alias("usual_cents"))
    )
    words = F.filter(
        tokenise_name(col("name_key")), lambda word: length(word) >= _MIN_WORD_LENGTH
    )
    profile = struct(words.alias("words"), "contents", "usual_cents").alias("profile")
    profiles = materialize(products.select(*PRODUCT_KEY, profile), "profiles")

    pairs = match_labels
    for side in ("left", "right"):
        join_keys = [f"{side}_{key}" for key in PRODUCT_KEY]
        pairs = salted_join(
            pairs, profiles.toDF(*join_keys, side), join_keys, ["pair_id"], "left"
        )
    features = array(*_distance_features(col("left"), col("right"))).alias("features")
    is_test = (col("pair_id") % HOLDOUT_MODULUS == 0).alias("is_test")
    return materialize(pairs.select("pair_id", "is_match", is_test, features), "pairs")


def _model_path(model_dir: str) -> str:
    return f"{model_dir}/product_match"


def train(pairs: DataFrame, model_dir: str) -> None:
    """Fit the model on the labelled `pairs` in the training split and save it."""
    labelled = pairs.filter(~col("is_test") & col("is_match").isNotNull()).select(
        "is_match", "features"
    )
    # Add a zero-distance match and a maximum-distance non-match as a prior, so both classes are always present.
    num_features = len(_distance_features(col("left"), col("right")))
    prior = pairs.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 0).alias("is_match"),
        array_repeat(col("id").cast("double"), num_features).alias("features"),
    )
    train_df = partition_for_training(labelled.unionByName(prior)).select(
        col("is_match").cast("double").alias("label"),
        array_to_vector(col("features")).alias("features"),
    )
    model = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4).fit(train_df)
    model.write().overwrite().save(_model_path(model_dir))


def predict(pairs: DataFrame, model_dir: str) -> DataFrame:
    """Add the match probability (`score`) and `predicted_match` to `pairs`."""
    model = LogisticRegressionModel.load(_model_path(model_dir))
    scored = model.transform(
        pairs.withColumn("features", array_to_vector(col("features")))
    )
    score = vector_to_array(col("probability"))[1]
    return scored.select(
        *pairs.drop("features").columns,
        score.alias("score"),
        (score >= 0.5).alias("predicted_match"),
    )


def evaluate(predictions: DataFrame, model_dir: str) -> dict[str, float | None]:
    """Report precision, recall and F1 on the labelled pairs in the test split."""
    actual = col("is_match")
    predicted = col("predicted_match")
    true_positives = count_if(actual & predicted)
    return report(
        _model_path(model_dir),
        predictions.filter(col("is_test") & actual.isNotNull()),
        pairs=count("*"),
        precision=try_divide(true_positives, count_if(predicted)),
        recall=try_divide(true_positives, count_if(actual)),
        f1=try_divide(2 * true_positives, count_if(predicted) + count_if(actual)),
    )
