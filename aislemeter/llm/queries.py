"""Predefined queries that take `(spark, data_dir)` and run the corpus operators over full tables.

Two queries take DataFrames instead, because no corpus table contains the rejected answers or labelled findings they
need. Queries that can be expressed in plain SQL have a DuckDB equivalent in `<name>.sql` next to this file.
"""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    rint,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zeroifnull,
    zip_with,
)

from aislemeter.llm import (
    decontamination,
    language,
    lines,
    mixing,
    quality,
    search,
    sharding,
    simhash,
    whitening,
)
from aislemeter.llm.columns import is_held_out, word_count
from aislemeter.llm.encoders import load_encoder
from aislemeter.llm.infilling import apply_fill_in_middle, restore_original_text
from aislemeter.llm.preferences import format_preferences, load_tokenizer
from aislemeter.llm.secret_scan import scan_secrets, train_secret_model
from aislemeter.llm.tables import read_table
from aislemeter.llm.token_counts import count_tokens
from aislemeter.llm.vectors import is_finite_vector
from aislemeter.sources.scratch import materialize, create_scratch_folder

QUANTISATION_STEPS = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20
NUM_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
MIN_QUALITY = 0.3
WEIGHT_CYCLE = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2
WHITENED_COMPONENTS = 32
QUANTISATION_OFFSET = 1_000_000
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def load_query_sql(name: str) -> str:
    """Load the SQL equivalent of the query `name`. It expects views named after the corpus tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text("utf-8")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark n-gram, and summarise the matching benchmark items."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes fitted on the training split."""
    documents = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        documents, language.fit_prototypes(documents.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, returning each document's cleaned text and the removed line numbers."""
    cleaned = lines.drop_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return cleaned.withColumn("n_removed", size("removed_lines"))


def _read_quantised_embeddings(
    spark: SparkSession, data_dir: str, offset: int = 0
) -> DataFrame:
    """Read the finite embeddings and quantise each to an integer `vector` by scaling, flooring and adding `offset`."""
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    quantised = transform(
        "embedding",
        lambda value: floor(value.cast("double") * QUANTISATION_STEPS) + offset,
    )
    return finite_embeddings.select("vec_id", quantised.alias("vector"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th embedding by quantised inner product, excluding self-matches."""
    scaled = transform(
        "embedding", lambda value: value.cast("double") * QUANTISATION_STEPS
    )
    # Avoid F.floor, which silently clamps values that overflow 64 bits.
    quantised = transform(
        scaled,
        lambda value: (rint(value) - (rint(value) > value).cast("int")).cast("bigint"),
    )
    finite_embeddings = read_table(spark, data_dir, "embeddings").filter(
        is_finite_vector("embedding")
    )
    vectors = finite_embeddings.select("vec_id", quantised.alias("vector"))
    queries = vectors.filter(col("vec_id") % QUERY_STRIDE == 0)
    return search.top_inner_products(
        search.build_index(vectors), queries, NUM_NEIGHBOURS
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents uniformly into 40 shards of equal row count, returning their shard, slot, size and checksum."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    return sharding.shuffle_into_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    ).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def preference_examples(conversations: DataFrame) -> DataFrame:
    """Format each chosen/rejected pair, distinguished by `is_chosen`, as one prompt and two masked completions."""
    return format_preferences(conversations, load_tokenizer())


def redacted_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Redact secrets with a model trained on labelled `findings`, using each document's source as its path."""
    scanned = scan_secrets(documents, train_secret_model(findings), path="source")
    return scanned.select(
        "doc_id", "n_candidates", size("secrets").alias("n_secrets"), "secrets", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a network fitted on the labelled documents in the training split."""
    documents = read_table(spark, data_dir, "documents")
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~is_held_out())
        .withColumnRenamed("quality", "label")
    )
    scored = quality.score_quality(
        documents, quality.train_quality_model(documents, labels)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes, including repeats, to a data mix 1.5 times the corpus size."""
    documents = read_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size")), "sizes"
    )
    plan = mixing.plan_mix(
        sizes,
        mixing.assign_cyclic_weights(sizes, WEIGHT_CYCLE),
        [MIX_BUDGET],
        MAX_EPOCHS,
        col("size"),
    )
    copy_counts = mixing.count_copies(sizes, plan, MIX_BUDGET)
    return copy_counts.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
    )


def _scaled_squared_deviation(vectors: DataFrame, count: int) -> Column:
    """Return each vector's squared distance from the mean, scaled by `count` squared, or null on 64-bit overflow."""
    dim_sums = (
        vectors.select(posexplode("vector"))
        .groupBy("pos")
        .agg(F.sum(col("col").cast("decimal(28, 0)")))
    )
    # Split each sum into count * quotient + remainder, so intermediate values overflow only if the exact result does.
    means = [divmod(int(total), count) for _, total in sorted(dim_sums.collect())]
    quotients, remainders = (
        lit([mean[i] for mean in means]).cast("array<bigint>") for i in range(2)
    )
    scaled = zip_with(
        "vector",
        quotients,
        lambda x, quotient: try_multiply(zeroifnull(x) - quotient, lit(count)),
    )
    deviations = zip_with(scaled, remainders, try_subtract)
    return aggregate(
        deviations,
        lit(0).cast("bigint"),
        lambda acc, x: try_add(acc, try_multiply(x, x)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten quantised embeddings along the top 32 components, reporting explained variance and whitening error."""
    vectors = _read_quantised_embeddings(spark, data_dir, QUANTISATION_OFFSET)
    model = whitening.fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened = whitening.whiten(vectors, model).withColumn(
        "deviation", _scaled_squared_deviation(vectors, model.count)
    )
    return whitened.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "whitened")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(lit(model.explained.tolist()).cast("array<double>"), "place").alias(
            "explained"
        ),
        lit(whitening.identity_error(vectors, model)).alias("identity_error"),
    )


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format, split points and hashes of its output and restored text."""
    return apply_fill_in_middle(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("text", 256).alias("output_sha256"),
        sha2(restore_original_text(col("text"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, cache_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window.

    A new cache is created if `cache_dir` is not given.
    """
    documents = read_table(spark, data_dir, "documents")
    encoder = load_encoder(COUNTING_TOKENIZER)
    counts = count_tokens(
        documents, encoder, cache_dir or create_scratch_folder(spark, "token-cache")
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )
