"""Segment food products by nutrient profile, using k-means on standardised values."""

from functools import partial

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler, StandardScalerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, forall

from aislemeter.analytics.nutrition import PROTEIN, grams_per_100, parse_nutrient_lines
from aislemeter.functions.numbers import null_if_not_finite
from aislemeter.operators.frames import first_per_key, with_columns_evaluated_once
from aislemeter.session import run_concurrently
from aislemeter.sources.scratch import materialize

# Fat, carbohydrates, protein and salt, as labelled on product pages.
PROFILE_NUTRIENTS = ("Lípidos", "Hidratos de carbono", PROTEIN, "Sal")


def build_nutrient_profiles(product_pages: DataFrame) -> DataFrame:
    """Return each product's `profile` (values per 100 g) from its latest page that lists all `PROFILE_NUTRIENTS`."""
    profile = array(
        *[null_if_not_finite(grams_per_100(nutrient)) for nutrient in PROFILE_NUTRIENTS]
    )
    pages = with_columns_evaluated_once(
        parse_nutrient_lines(product_pages.filter(col("product_id").isNotNull())),
        profile=profile,
    )
    complete_pages = pages.filter(forall("profile", lambda value: value.isNotNull()))
    latest_pages = first_per_key(
        complete_pages, ["product_id"], desc("fetched_at"), desc("detail_id")
    )
    return materialize(
        latest_pages.select("product_id", "detail_id", "profile"), "profiles"
    )


def _vectorise_profiles(profiles: DataFrame) -> DataFrame:
    return profiles.withColumn("profile", array_to_vector(col("profile")))


def train(
    profiles: DataFrame, model_dir: str, num_segments: int = 8, num_runs: int = 4
) -> None:
    """Fit and save the scaler and the best of `num_runs` k-means models; one run can end in a poor local optimum."""
    scaler = StandardScaler(
        inputCol="profile", outputCol="features", withMean=True
    ).fit(_vectorise_profiles(profiles))
    scaled = scaler.transform(_vectorise_profiles(profiles))
    jobs = [
        partial(KMeans(k=num_segments, seed=seed, predictionCol="segment").fit, scaled)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(profiles.sparkSession, *jobs),
        key=lambda model: model.summary.trainingCost,
    )
    scaler.write().overwrite().save(f"{model_dir}/segment_scaling")
    best_model.write().overwrite().save(f"{model_dir}/segment_centres")


def predict(profiles: DataFrame, model_dir: str) -> DataFrame:
    """Assign a `segment` to each profile."""
    scaled = StandardScalerModel.load(f"{model_dir}/segment_scaling").transform(
        _vectorise_profiles(profiles)
    )
    model = KMeansModel.load(f"{model_dir}/segment_centres")
    return model.transform(scaled).select("product_id", "detail_id", "segment")
