"""Deduplicate runs of lines by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only DataFrame functions.

A window is a run of `min_lines` lines, or of fewer lines totalling at least `min_bytes`. Its fingerprint is the line
with the smallest hash. That choice depends only on the window's content, so identical windows always have the same
fingerprint, and only fingerprints need to be shuffled.

Each occurrence of a fingerprint is joined to its first occurrence, rather than to all others, and the match is
extended in both directions over the span in which that line is the minimum. The extensions of neighbouring
fingerprints overlap, so together they cover a repeated run of any length. Windows that extend past the match may still
duplicate each other, and are compared by their own hashes. The result is equivalent to an all-pairs window comparison.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    least,
    lit,
    md5,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from aislemeter.llm.affected import split_affected
from aislemeter.llm.columns import array_sum, document_key, let, pack_row, unpack_row
from aislemeter.operators.frames import union_by_name
from aislemeter.operators.skew import balanced_rows_per_task, salted_join
from aislemeter.sources.scratch import materialize

MIN_LINES = 3
MIN_BYTES = 200

_WHITESPACE_CHARS = " \t\r\x0b\x0c"


def _split_lines(text: Column | str) -> Column:
    return split(text, "\n")


def _hash_lines(documents: DataFrame) -> DataFrame:
    """Return each document's `key` and the `numbers`, `hashes` and `sizes` of its non-blank lines."""

    def hash_line(line: Column, line_number: Column) -> Column:
        digest = unhex(md5(line))
        return struct(
            line_number.alias("numbers"),
            digest.alias("hashes"),
            octet_length(line).alias("sizes"),
        )

    trimmed = transform(
        _split_lines("text"), lambda line: btrim(line, lit(_WHITESPACE_CHARS))
    )
    lines = F.filter(transform(trimmed, hash_line), lambda line: line["sizes"] > 0)
    hashed = documents.select(document_key().alias("key"), lines.alias("lines"))
    return hashed.select("key", "lines.numbers", "lines.hashes", "lines.sizes")


def _count_leading_true(conditions: list[Column]) -> Column:
    """Count the consecutive true values at the start of `conditions`."""
    count = lit(len(conditions))
    for index, condition in reversed(list(enumerate(conditions))):
        count = when(condition, count).otherwise(index)
    return count


def _slice_window(array_col: str) -> Column:
    """Slice `array_col` from index `at - back` to `at + forth`, inclusive."""
    return F.slice(
        array_col, col("at") - col("back") + 1, col("back") + col("forth") + 1
    )


def _meets_min_run_length(min_lines: int, min_bytes: int) -> Column:
    """Check whether the lines from `at - back` to `at + forth` reach `min_lines` or `min_bytes`."""
    has_min_lines = col("back") + col("forth") + 1 >= min_lines
    return has_min_lines | (array_sum(_slice_window("sizes")) >= min_bytes)


def _winnow_fingerprints(lines: DataFrame, min_lines: int, min_bytes: int) -> DataFrame:
    """Select each line that is the rightmost minimum of some window, with its index `at` in the span of those windows."""
    position = col("at")
    fingerprint = col("fingerprint")
    offsets = range(1, min_lines)
    extents = {
        "back": _count_leading_true(
            [get("hashes", position - offset) >= fingerprint for offset in offsets]
        ),
        "forth": _count_leading_true(
            [get("hashes", position + offset) > fingerprint for offset in offsets]
        ),
    }
    spans = (
        lines.select("*", posexplode("hashes").alias("at", "fingerprint"))
        .withColumns(extents)
        .withColumns(
            {name: _slice_window(name) for name in ("numbers", "hashes", "sizes")}
        )
        .withColumn("at", col("back"))
    )
    # Unrolling the sum keeps it in codegen and avoids copying a document's arrays for each of its lines.
    size = sum(
        (coalesce(get("sizes", i), lit(0)).cast("bigint") for i in range(min_lines)),
        lit(0),
    )
    return spans.filter((F.size("sizes") >= min_lines) | (size >= min_bytes)).drop(
        "back", "forth"
    )


def _line_position() -> Column:
    return struct("key", col("numbers")[col("at")].alias("number"))


def _match_first_occurrences(
    fingerprints: DataFrame, min_lines: int, rows_per_split: int
) -> DataFrame:
    """Return each fingerprint's later occurrences, with how many lines before and after match the first occurrence."""
    duplicate_keys = (
        fingerprints.groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
        .select("fingerprint")
    )
    salt_cols = ["key", "numbers"]
    repeats = materialize(
        salted_join(
            fingerprints,
            duplicate_keys,
            ["fingerprint"],
            salt_cols,
            "left_semi",
            rows_per_split,
        ),
        "repeats",
    )
    earliest = F.min(struct(_line_position().alias("position"), "at", "hashes")).alias(
        "earliest"
    )
    joined = salted_join(
        repeats,
        repeats.groupBy("fingerprint").agg(earliest),
        ["fingerprint"],
        salt_cols,
        rows_per_split=rows_per_split,
    )

    def count_matching_lines(direction: int) -> Column:
        offsets = [direction * step for step in range(1, min_lines)]
        hashes, first_hashes = (
            [get(f"{prefix}hashes", col(f"{prefix}at") + offset) for offset in offsets]
            for prefix in ("", "earliest.")
        )
        return _count_leading_true(
            [
                line_hash == first_hash
                for line_hash, first_hash in zip(hashes, first_hashes)
            ]
        )

    duplicates = joined.filter(_line_position() != col("earliest.position"))
    return duplicates.withColumns(
        {
            "agreed_back": count_matching_lines(-1),
            "agreed_forth": count_matching_lines(1),
        }
    ).drop("earliest")


def _find_remaining_repeats(
    matches: DataFrame, min_lines: int, min_bytes: int, rows_per_split: int
) -> DataFrame:
    """Find windows that don't match their fingerprint's first occurrence but duplicate another earlier window."""
    lines_after = F.size("hashes") - col("at") - 1
    windows = (
        matches.filter(
            (col("agreed_back") < col("at")) | (col("agreed_forth") < lines_after)
        )
        .withColumn("back", explode(sequence(lit(0), "at")))
        .withColumn(
            "forth",
            explode(sequence(lit(0), least(lines_after, min_lines - 1 - col("back")))),
        )
        .filter(
            (col("back") > col("agreed_back")) | (col("forth") > col("agreed_forth"))
        )
        .filter(_meets_min_run_length(min_lines, min_bytes))
        .select(
            "fingerprint",
            _slice_window("hashes").alias("window"),
            struct("key", _slice_window("numbers").alias("numbers")).alias("run"),
        )
    )
    join_keys = ["fingerprint", "window"]
    earliest = windows.groupBy(*join_keys).agg(
        F.min("run").alias("earliest"), F.count("*").alias("count")
    )
    joined = salted_join(
        windows,
        earliest.filter(col("count") > 1),
        join_keys,
        ["run"],
        rows_per_split=rows_per_split,
    )
    return joined.filter(col("run") != col("earliest")).select("run.*")


def _find_repeated_lines(
    documents: DataFrame, min_lines: int, min_bytes: int
) -> DataFrame:
    """Return the `key` of each document with a repeated run, and the sorted line numbers to drop as `removed_lines`."""
    lines = materialize(_hash_lines(documents), "line-hashes")
    rows_per_split = balanced_rows_per_task(lines)
    matches = materialize(
        _match_first_occurrences(
            _winnow_fingerprints(lines, min_lines, min_bytes), min_lines, rows_per_split
        ),
        "matches",
    )
    extended = matches.withColumnsRenamed(
        {"agreed_back": "back", "agreed_forth": "forth"}
    )
    extended = extended.filter(_meets_min_run_length(min_lines, min_bytes)).select(
        "key", _slice_window("numbers")
    )
    runs = _find_remaining_repeats(matches, min_lines, min_bytes, rows_per_split).union(
        extended
    )
    line_numbers = runs.select("key", explode("numbers").alias("number"))
    return line_numbers.groupBy("key").agg(
        sort_array(collect_set("number")).alias("removed_lines")
    )


def _remove_lines(text: Column, removed_lines: Column) -> Column:
    def filter_lines(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), F.size(lines) - 1), removed_lines
        )
        return transform(retained_indices, lambda index: lines[index])

    return array_join(let(_split_lines(text), filter_lines), "\n")


def drop_repeated_runs(
    documents: DataFrame, min_lines: int = MIN_LINES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove each run of lines from `text` that also starts earlier in the same document or under a smaller `doc_id`.

    A run must have at least `min_lines` lines or `min_bytes` bytes, so a heading or a closing bracket may repeat. Lines
    are split on line feeds, trimmed of ASCII whitespace and compared by a 128-bit hash. Blank lines are ignored when
    matching and never removed. `removed_lines` lists the zero-based numbers of the removed lines, replacing any
    existing column with that name.

    Every row is returned, even if all its lines are removed. Null and empty texts are unchanged. A null doc_id sorts
    last. Rows with the same doc_id and text are treated as one document and get the same result.
    """
    if min_lines < 1:
        raise ValueError("A run has at least one line.")
    repeated = materialize(
        _find_repeated_lines(documents, min_lines, min_bytes), "removed-lines"
    )
    text = col("row.text")
    removed_lines = col("removed_lines")
    result = struct(
        when(removed_lines.isNull(), text)
        .otherwise(_remove_lines(text, removed_lines))
        .alias("text"),
        coalesce(removed_lines, array()).alias("removed_lines"),
    )
    affected, unaffected = split_affected(
        pack_row(documents, key=document_key()), repeated
    )
    # Force a sort-merge join: Spark underestimates the size of arrays and would otherwise broadcast them.
    return unpack_row(
        union_by_name(
            [affected.join(repeated.hint("merge"), "key", "left"), unaffected]
        ),
        result,
    )
