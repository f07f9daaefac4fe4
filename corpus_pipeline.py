"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the corpus tables, and processes the full
output of the previous stage. All stages but the last preserve the input schema, including extra columns of any name.
Every stage handles texts of any length without truncation and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from aislemeter.llm import decontamination, language, mixing, sharding, simhash
from aislemeter.llm.columns import is_held_out
from aislemeter.llm.queries import MAX_EPOCHS, MIX_BUDGET, NUM_SHARDS, WEIGHT_CYCLE
from aislemeter.llm.tables import read_table
from aislemeter.sources.scratch import create_scratch_folder, scratch_step

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the size of Arrow batches sent to Python, unless already configured. Their buffers are off-heap."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in the corpus.

    This drops null and empty texts. Documents without a lang or an id are excluded from training but still classified,
    and duplicate rows are kept or dropped together. Raises an error if the corpus has letters but no lang labels.
    """
    _limit_arrow_batch_size(spark)
    prototypes = language.fit_prototypes(docs.filter(~is_held_out()))
    return language.filter_by_language(
        docs, prototypes if prototypes.languages else language.fit_prototypes(docs)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Null and empty texts form a single group. Duplicate rows are reduced to one, and null ids sort last.
    """
    _limit_arrow_batch_size(spark)
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a window of benchmark text.

    Null and empty texts are kept, and an empty benchmark drops nothing. Duplicate rows are kept or dropped together.
    """
    _limit_arrow_batch_size(spark)
    return decontamination.decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. A document sampled twice appears as two identical rows.

    Null is treated as a separate source and sorts last. Null and empty texts have zero size. Duplicate rows each count.
    """
    plan = mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, WEIGHT_CYCLE), [MIX_BUDGET], MAX_EPOCHS
    )
    return mixing.sample_mix(docs, plan, MIX_BUDGET)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Shuffle the rows and add shard and slot columns, replacing any existing columns with those names.

    Every row gets its own slot regardless of its values, including duplicates and rows with nulls.
    """
    return sharding.shuffle_into_shards(docs, NUM_SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def _run_stages(spark: SparkSession, sf_dir: str, stage_count: int) -> DataFrame:
    """Run and materialize the first `stage_count` stages. Each stage's input is freed once its output is written."""
    if stage_count == 0:
        return read_table(spark, sf_dir, "documents")
    name, stage = STAGES[stage_count - 1]
    output_dir = create_scratch_folder(spark, name)
    with scratch_step(spark):
        result = stage(spark, _run_stages(spark, sf_dir, stage_count - 1), sf_dir)
        result.write.mode("append").parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Each stage's output is written to Parquet and read back by the next."""
    was_configured = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is not None
    try:
        return _run_stages(spark, sf_dir, len(STAGES))
    finally:
        if not was_configured:
            spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
