"""Cached token counting, so each text is encoded once per tokenizer version.

The cache is a Parquet table of tokenizer digest, content digest and token count. Document digests are joined against
it, and for each cache miss one text is encoded and its count appended. The join uses only digests: texts known to be
cached are filtered out map-side, and texts known to be new and unique are encoded map-side. Cache entries that no
document needs are also filtered out map-side, so a small batch doesn't shuffle a large cache.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    sha2,
    struct,
    trim,
    unhex,
)

from aislemeter.llm.affected import split_affected
from aislemeter.llm.batches import iter_text_slices
from aislemeter.llm.columns import pack_row, unpack_row
from aislemeter.llm.encoders import (
    Encoder,
    make_token_counter,
    make_cached_word_counter,
)
from aislemeter.operators.skew import salted_join
from aislemeter.sources import files
from aislemeter.sources.scratch import materialize

_CACHE_KEY_COLUMNS = ["tokenizer", "key"]
_CACHE_SCHEMA = "key binary, n_tokens bigint, tokenizer string"


def _normalise_text(encoder: Encoder) -> Column:
    """Normalise the `text` column without changing its token count."""
    text = make_valid_utf8(coalesce("text", lit("")))
    return (
        trim(regexp_replace(text, r"\s(?:\s++|(?<! ))", " "))
        if encoder.is_wordwise
        else text
    )


def _sha256_digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def read_cache(spark: SparkSession, cache_dir: str) -> DataFrame:
    """Read the cached `n_tokens` per `tokenizer` version and content `key`. Concurrent runs may write duplicates."""
    cache_path = f"{cache_dir}/token_counts"
    if not files.exists(spark, cache_path):
        return spark.createDataFrame([], _CACHE_SCHEMA).limit(0)
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)


def lookup_cache_entries(
    keys: DataFrame, encoder: Encoder, cache_dir: str
) -> DataFrame:
    """Return this tokenizer version's entries for each `key` in the materialised `keys`, plus any hash collisions."""
    entries = read_cache(keys.sparkSession, cache_dir).filter(
        col("tokenizer") == encoder.version
    )
    return split_affected(entries, keys)[0]


def _find_uncached_texts(
    documents: DataFrame, key_stats: DataFrame, encoder: Encoder
) -> DataFrame:
    """Return one normalised `text` for each `key` in the materialised `key_stats` that has no cached count."""
    is_cached = col("n_tokens").isNotNull()
    misses = key_stats.filter(~is_cached)
    texts = documents.select(_normalise_text(encoder).alias("text")).withColumn(
        "key", _sha256_digest(col("text"))
    )
    if not key_stats.filter(is_cached).isEmpty():
        texts, _ = split_affected(texts, misses)
    candidates, unique = split_affected(
        texts, key_stats.filter(is_cached | (col("copies") > 1))
    )
    return unique.union(
        candidates.dropDuplicates(["key"]).join(misses, "key", "left_semi")[
            unique.columns
        ]
    )


def _compute_token_counts(texts: DataFrame, encoder: Encoder) -> DataFrame:
    """Replace each `text` with its `n_tokens`. Only the tokenizer's model file is broadcast."""
    library = encoder.library
    is_wordwise = encoder.is_wordwise
    model = texts.sparkSession.sparkContext.broadcast(encoder.model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = None
        for batch in batches:
            if counter is None:
                counter = make_token_counter(library, model.value)
                counter = make_cached_word_counter(counter) if is_wordwise else counter
            counts = [
                n
                for span in iter_text_slices(batch["text"])
                for n in counter(batch["text"][span].to_pylist())
            ]
            yield pa.record_batch(
                {"key": batch["key"], "n_tokens": pa.array(counts, pa.int64())}
            )

    return texts.mapInArrow(encode, "key binary, n_tokens bigint")


def count_tokens(
    documents: DataFrame,
    encoder: Encoder,
    cache_dir: str,
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keep_columns`, the `n_bytes` and `n_tokens` of its full `text`, and a `was_cached` flag.

    New counts are written to the append-only `token_counts` table in `cache_dir` before this returns. An interrupted
    run therefore leaves a valid cache, and other tokenizers or library versions can share the directory.

    Null text is treated as empty, and invalid UTF-8 bytes count as U+FFFD. Duplicate rows and rows without an id are
    preserved. Result columns overwrite `keep_columns` of the same name, and other columns are ignored.
    """
    spark = documents.sparkSession
    version = lit(encoder.version)
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    keyed = pack_row(
        documents, n_bytes=n_bytes, key=_sha256_digest(_normalise_text(encoder))
    )
    passthrough = struct(*[keyed["row"][name].alias(name) for name in keep_columns])
    keyed = materialize(keyed.withColumn("row", passthrough), "digests")

    lookup_keys = (
        keyed.groupBy("key")
        .agg(count("*").alias("copies"))
        .withColumn("tokenizer", version)
    )
    joined = lookup_keys.join(
        lookup_cache_entries(keyed, encoder, cache_dir), _CACHE_KEY_COLUMNS, "left"
    )
    key_stats = materialize(
        joined.groupBy("key", "copies").agg(F.min("n_tokens").alias("n_tokens")),
        "contents",
    )
    counts = key_stats.filter(col("n_tokens").isNotNull()).select(
        "key", "n_tokens", lit(True).alias("was_cached")
    )
    if not key_stats.filter(col("n_tokens").isNull()).isEmpty():
        new_counts = materialize(
            _compute_token_counts(
                _find_uncached_texts(documents, key_stats, encoder), encoder
            ),
            "new-counts",
        )
        entries = new_counts.withColumn("tokenizer", version)
        entries.write.mode("append").partitionBy("tokenizer").parquet(
            f"{cache_dir}/token_counts"
        )
        counts = counts.union(new_counts.withColumn("was_cached", lit(False)))

    indexed = keyed.withColumn(
        "place", struct("_metadata.file_name", "_metadata.row_index")
    )
    return unpack_row(
        salted_join(indexed, counts, ["key"], ["place"]),
        struct("n_bytes", "n_tokens", "was_cached"),
    )
