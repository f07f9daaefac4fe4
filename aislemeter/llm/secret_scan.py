"""Detect and redact credentials, using a random forest to filter out false positives.

A high-recall regex extracts candidates: long unbroken strings, passwords in URLs, quoted values in assignments, and
values assigned to names such as "password". The forest classifies each candidate by its length, character class
transitions, dictionary word coverage, file path and surrounding words. It is trained on manually labelled findings;
use `extract_candidates` to generate the rows to label.

The trained trees are compiled to SQL CASE expressions, so a scan uses only DataFrame functions and needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    left,
    lit,
    log2,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    when,
    xxhash64,
    zip_with,
)

from aislemeter.llm.columns import let, pack_row, unpack_row
from aislemeter.operators.frames import with_columns_evaluated_once
from aislemeter.sources.scratch import materialize

MAX_FINDINGS = 10_000
MIN_PROBABILITY = 0.5
REDACTION_PLACEHOLDER = "[SECRET]"
# Number of context characters captured on each side of a candidate.
CONTEXT_LENGTH = 48

_PRIVATE_KEY_LABEL_PATTERN = r"[A-Z ]{0,16}PRIVATE KEY(?: BLOCK)?"
# In order: a full private key block including any headers, a password in a URL, a quoted value, an unquoted value
# assigned to a credential-like name, and a long unbroken string.
_SECRET_PATTERNS = (
    rf"-----BEGIN {_PRIVATE_KEY_LABEL_PATTERN}-----(?:[\w+/=\s\\:,.()]++|-(?!-))++-----END {_PRIVATE_KEY_LABEL_PATTERN}-----",
    r"(?<=:)(?<=://[\w.%+-]{0,64}:)[^\s/@]++(?=@)",
    r"""(?<=["'])(?<=[:=].|[:=] .)[^\s"']++(?=["'])""",
    r"""(?<=[:=]|[:=] )(?<=(?i:password|passwd|pwd|secret|token|key) ?[:=] ?)(?![:=])[^\s"',;&]++""",
    r"[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}+(?:={1,2}+(?!\S?\w))?",
)
# A cheap prefilter rejects most positions: a match must start a word, and either begin with ten non-whitespace
# characters or follow a colon, equals sign or quote.
CANDIDATE_PATTERN = rf"""(?<![\w+/-])(?:(?=\S{{10}})|(?<=[:="']|[:=] ))(?:{'|'.join(_SECRET_PATTERNS)})"""
# Keywords that indicate a credential, a benign identifier and a placeholder, respectively.
SECRET_WORDS = (
    "access",
    "api",
    "auth",
    "bearer",
    "credential",
    "key",
    "pass",
    "private",
    "pwd",
    "secret",
    "token",
)
BENIGN_WORDS = (
    "build",
    "checksum",
    "commit",
    "digest",
    "etag",
    "hash",
    "md5",
    "request",
    "revision",
    "sha",
    "uuid",
)
PLACEHOLDER_WORDS = (
    "change",
    "dummy",
    "example",
    "fake",
    "here",
    "insert",
    "placeholder",
    "replace",
    "sample",
    "your",
)
# Path keywords that indicate sample data and configuration files, respectively.
SAMPLE_PATH_WORDS = (
    "doc",
    "example",
    "fixture",
    "lock",
    "mock",
    "readme",
    "sample",
    "spec",
    "test",
)
CONFIG_PATH_WORDS = (
    "conf",
    "credential",
    "deploy",
    "env",
    "prod",
    "properties",
    "secret",
    "setting",
)

_MAX_DICTIONARY_WORDS = 200
_NEIGHBOUR_BUCKETS = 16
_PATH_BUCKETS = 8
_CHAR_CLASSES = {
    "a": "abcdefghijklmnopqrstuvwxyz",
    "A": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "0": "0123456789",
}


@dataclass(frozen=True)
class SecretModel:
    """A trained classifier: its word `dictionary` and its `trees` as SQL expressions over a `features` array."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]


def _count_matches(text: Column, pattern: str) -> Column:
    return regexp_count(text, lit(pattern))


def _extract_words(text: Column, extra_chars: str = "") -> Column:
    return regexp_extract_all(lower(text), lit(rf"[\p{{L}}\p{{N}}{extra_chars}]+"), 0)


def _alternation_pattern(words: Sequence[str]) -> str:
    return "|".join(sorted(words, key=lambda word: (-len(word), word)))


def _word_features(
    words: Column, keyword_lists: Sequence[Sequence[str]], num_buckets: int
) -> Column:
    """Encode `words` as one indicator per keyword list, plus one per hash bucket to cover out-of-vocabulary words."""

    def build_indicators(joined: Column, bucket_ids: Column) -> Column:
        matches = [
            joined.rlike(_alternation_pattern(keywords)) for keywords in keyword_lists
        ]
        return array(
            *matches,
            *[array_contains(bucket_ids, bucket) for bucket in range(num_buckets)],
        ).cast("array<double>")

    def encode_words(tokens: Column) -> Column:
        bucket_ids = transform(
            tokens, lambda word: pmod(F.hash(word), lit(num_buckets))
        )
        return zip_with(
            array(array_join(tokens, " ")), array(bucket_ids), build_indicators
        )[0]

    return let(words, encode_words)


def _character_features(candidate: Column, dictionary: Sequence[str]) -> Column:
    """Return the length, plus length-normalised character class counts, transitions, repeats and dictionary coverage."""
    length = greatest(F.length(candidate), lit(1))
    char_classes = translate(
        candidate,
        "".join(_CHAR_CLASSES.values()),
        "".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items()),
    )

    def compute_features(char_classes: Column) -> Column:
        counts = [
            *[
                F.length(char_classes) - F.length(replace(char_classes, lit(symbol)))
                for symbol in _CHAR_CLASSES
            ],
            _count_matches(char_classes, "a(?=A)|A(?=a)"),
            _count_matches(char_classes, "[aA](?=0)|0(?=[aA])"),
            _count_matches(char_classes, "[aA0](?=[^aA0])|[^aA0](?=[aA0])"),
            _count_matches(candidate, r"(.)(?=\1)"),
            F.length(candidate)
            - F.length(
                regexp_replace(lower(candidate), _alternation_pattern(dictionary), "")
            ),
        ]
        return array(length.cast("double"), *[count / length for count in counts])

    return let(char_classes, compute_features)


def _build_features(
    path: Column,
    before: Column,
    candidate: Column,
    after: Column,
    dictionary: Sequence[str],
) -> Column:
    """Build a candidate's feature array. Context is the two identifiers before and two words after it on its line."""
    line_before = substring_index(right(before, lit(CONTEXT_LENGTH)), "\n", -1)
    line_after = substring_index(left(after, lit(CONTEXT_LENGTH)), "\n", 1)
    keyword_lists = (SECRET_WORDS, BENIGN_WORDS, PLACEHOLDER_WORDS)
    is_value = line_before.rlike("""[:=] ?["']?$""")
    is_quoted = line_before.rlike("""["']$""")
    is_name = line_after.rlike("""^["']? ?[:=]""")
    is_in_url = line_after.startswith("@")
    return concat(
        _character_features(candidate, dictionary),
        array(is_value, is_quoted, is_name, is_in_url).cast("array<double>"),
        _word_features(
            F.slice(reverse(_extract_words(line_before, "_")), 1, 2),
            keyword_lists,
            _NEIGHBOUR_BUCKETS,
        ),
        array(
            array_join(F.slice(_extract_words(line_after), 1, 2), " ")
            .rlike(_alternation_pattern(PLACEHOLDER_WORDS))
            .cast("double")
        ),
        _word_features(
            _extract_words(path), (SAMPLE_PATH_WORDS, CONFIG_PATH_WORDS), _PATH_BUCKETS
        ),
    )


def _prefix_sums(values: Column) -> Column:
    """Compute inclusive prefix sums. The stride doubles on each pass to avoid quadratic time on long arrays."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    return let(
        values,
        lambda arr: aggregate(
            sequence(lit(0), floor(log2(size(arr) + 1))), arr, add_shifted
        ),
    )


def _attach_context(text: Column, candidates: Column, gaps: Column) -> Column:
    """Pair each of the `candidates` with the text `before` and `after` it, which may include other candidates.

    Context is sliced by byte offset, because slicing by character would rescan the text from the start each time.
    """
    byte_lengths = zip_with(
        gaps,
        candidates,
        lambda gap, candidate: octet_length(gap) + octet_length(candidate),
    )
    context_chars = lit(CONTEXT_LENGTH)
    context_bytes = 4 * CONTEXT_LENGTH

    def build_findings(text_bytes: Column) -> Column:
        def decode_slice(start: Column, end: Column) -> Column:
            return make_valid_utf8(
                substring(text_bytes, start + 1, end - start).cast("string")
            )

        def build_finding(candidate: Column, end: Column) -> Column:
            start = end - octet_length(candidate)
            before = right(
                decode_slice(greatest(start - context_bytes, lit(0)), start),
                context_chars,
            )
            after = left(decode_slice(end, end + context_bytes), context_chars)
            return struct(
                before.alias("before"),
                candidate.alias("candidate"),
                after.alias("after"),
            )

        return zip_with(
            candidates, _prefix_sums(array_compact(byte_lengths)), build_finding
        )

    return let(text.cast("binary"), build_findings)


def _with_candidates(documents: DataFrame, path: Column | str) -> DataFrame:
    """Pack each document into a `row` struct and add its `path`, `candidates`, surrounding `gaps` and `findings`."""
    path = coalesce(col(path) if isinstance(path, str) else path, lit(""))
    matches = coalesce(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0), array())
    gaps = when(size("candidates") > 0, split("row.text", CANDIDATE_PATTERN)).otherwise(
        array("row.text")
    )
    packed = pack_row(documents, path=path, candidates=matches).withColumn("gaps", gaps)
    return packed.withColumn(
        "findings", _attach_context(*map(col, ("row.text", "candidates", "gaps")))
    )


def extract_candidates(documents: DataFrame, path: Column | str = "path") -> DataFrame:
    """Return one row (doc_id, path, before, candidate, after) per candidate in the full `text`, as used for scoring.

    Add an `is_secret` column to use these rows as findings for `train_secret_model`. They contain secrets in plaintext.
    Null and empty texts produce no rows, a null `path` is treated as empty, and input rows are not deduplicated.
    """
    return _with_candidates(documents, path).select(
        "row.doc_id", "path", inline("findings")
    )


def _tree_to_sql(lines: Iterator[str]) -> str:
    """Convert the lines of a Spark decision tree's debug string to nested SQL CASE expressions."""
    line = next(lines).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"{leaf[1]}D"
    feature, threshold = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    left_sql = _tree_to_sql(lines)
    _ = next(lines)
    right_sql = _tree_to_sql(lines)
    return f"CASE WHEN features[{feature}] <= {threshold}D THEN {left_sql} ELSE {right_sql} END"


def train_secret_model(
    findings: DataFrame,
    max_findings: int = MAX_FINDINGS,
    num_trees: int = 24,
    max_depth: int = 8,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on at most `max_findings` rows of `findings` (path, before, candidate, after, is_secret).

    `before` and `after` are the text around the candidate. Rows are sampled by hash, and the sample's most frequent
    context words are added to the dictionary. Rows with a null candidate or label are dropped, other nulls become empty
    strings, and duplicates are removed. With no training data, the model classifies every candidate as a secret.
    """
    text_cols = ["path", "before", "candidate", "after"]
    labelled = findings.select(
        *text_cols, col("is_secret").cast("double").alias("label")
    )
    labelled = labelled.dropna(subset=["candidate", "label"]).fillna("").distinct()
    sort_keys = [xxhash64(lit(seed), *labelled.columns), *labelled.columns]
    sample = (
        materialize(labelled.orderBy(*sort_keys).limit(max_findings), "findings")
        .coalesce(1)
        .sortWithinPartitions(*sort_keys)
    )

    words = sample.select(
        explode(_extract_words(concat_ws(" ", "before", "after"))).alias("word")
    )
    word_counts = (
        words.filter(col("word").rlike("^[a-z]{3,20}$"))
        .groupBy("word")
        .count()
        .orderBy(desc("count"), "word")
    )
    top_words = [row.word for row in word_counts.take(_MAX_DICTIONARY_WORDS)]
    dictionary = tuple(
        sorted({*top_words, *SECRET_WORDS, *BENIGN_WORDS, *PLACEHOLDER_WORDS})
    )
    if sample.isEmpty():
        return SecretModel(dictionary, ("1D",))

    examples = materialize(
        sample.select(
            _build_features(*map(col, text_cols), dictionary).alias("x"), "label"
        ),
        "features",
    )
    # With 0/1 labels, variance gives the same splits as Gini impurity, and each leaf predicts its fraction of secrets.
    regressor = RandomForestRegressor(
        numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=2, seed=seed
    )
    model = regressor.fit(
        examples.select(array_to_vector(col("x")).alias("features"), "label").coalesce(
            1
        )
    )
    tree_lines = (iter(tree.toDebugString.splitlines()[1:]) for tree in model.trees)
    return SecretModel(dictionary, tuple(map(_tree_to_sql, tree_lines)))


def _build_scan_result(scored: Column, min_probability: float) -> Column:
    """Build the candidate count, secrets and redacted text from a struct of `candidates`, `gaps` and `probabilities`."""
    candidates = scored["candidates"]
    gaps = scored["gaps"]
    probabilities = scored["probabilities"]

    def build_span(end: Column, i: Column) -> Column:
        return struct(
            (end - F.length(candidates[i])).alias("start"),
            end.alias("end"),
            probabilities[i].alias("probability"),
        )

    def redact_segment(gap: Column, i: Column) -> Column:
        replacement = when(
            get(probabilities, i) >= min_probability, REDACTION_PLACEHOLDER
        ).otherwise(get(candidates, i))
        return concat_ws("", gap, replacement)

    ends = _prefix_sums(
        transform(
            candidates, lambda candidate, i: F.length(gaps[i]) + F.length(candidate)
        )
    )
    return struct(
        size(candidates).alias("n_candidates"),
        F.filter(
            transform(ends, build_span),
            lambda span: span["probability"] >= min_probability,
        ).alias("secrets"),
        when(
            gaps[0].isNotNull(), array_join(transform(gaps, redact_segment), "")
        ).alias("text"),
    )


def scan_secrets(
    documents: DataFrame,
    model: SecretModel,
    path: Column | str = "path",
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Replace secrets in the full `text` with `REDACTION_PLACEHOLDER`, and add `n_candidates` and a `secrets` array.

    Each secret has zero-based `start` and `end` character offsets into the original text, and a predicted `probability`
    of at least `min_probability`. Its value is not included in the output. Null text stays null and has no candidates,
    and a null `path` is treated as empty. Duplicate rows are preserved; columns with the output names are overwritten.
    """

    def extract_features(finding: Column) -> Column:
        return _build_features(
            col("path"),
            finding["before"],
            finding["candidate"],
            finding["after"],
            model.dictionary,
        )

    probability_sql = f"aggregate(array({', '.join(model.trees)}), 0D, (total, vote) -> total + vote) / {len(model.trees)}"
    scored = (
        _with_candidates(documents, path)
        .withColumn("described", transform("findings", extract_features))
        .withColumn(
            "probabilities",
            expr(f"transform(described, features -> {probability_sql})"),
        )
    )
    scan_fields = struct("candidates", "gaps", "probabilities")
    results = with_columns_evaluated_once(
        scored,
        report=let(
            scan_fields, lambda fields: _build_scan_result(fields, min_probability)
        ),
    )
    return unpack_row(results, col("report"))
