"""Helpers for building small corpora, plus the edge-case rows and columns that every operator must handle."""

import random
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from aislemeter.llm.queries import load_query_sql
from aislemeter.llm.tables import SCHEMAS
from aislemeter.sources.tables import table_path

# Column names that the operators use internally, plus one that needs quoting.
CLASHING_COLUMNS = (
    "row key result fields overlap earlier fingerprint keeper place origin draw size budget seed piece line file "
    "number candidates gaps features pair part at hashes label digest _salt _splits _metadata a.b"
).split()


def random_text(
    seed: object, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, blank texts, a text longer than any slice, and a duplicate row."""
    duplicate_row = (-5, "Olá, MUNDO 😀\r\n" + random_text("repeated", 30))
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t"),
        (-4, random_text("long", 200_000)),
        duplicate_row,
        duplicate_row,
        (None, "sem id"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in CLASHING_COLUMNS if name not in df.columns}
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with doc_id, text, the columns in `extra_schema` and the clashing columns."""
    return with_clashing_columns(
        spark.createDataFrame(
            list(rows), f"doc_id bigint, text string{extra_schema}"
        ).coalesce(3)
    )


def collect_checking_passthrough(df: DataFrame) -> list[dict]:
    """Collect `df`, assert that the clashing columns passed through unchanged, and return the rows without them."""
    rows = df.toArrow().to_pylist()
    assert len(set(df.columns)) == len(df.columns)
    assert all(row.pop(name) == name for row in rows for name in CLASHING_COLUMNS)
    return rows


def run_reference_sql(query_name: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        result = connection.execute(load_query_sql(query_name))
        columns = [column for column, *_ in result.description]
        return [dict(zip(columns, row)) for row in result.fetchall()]


def get_query_plan(df: DataFrame, capsys) -> str:
    df.explain()
    return capsys.readouterr().out
