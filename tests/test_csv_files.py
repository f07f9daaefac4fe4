"""Compare parallel, chunked CSV reads with a character-by-character reference parser. All files are synthetic."""

import bz2
import csv
import gzip
import random
import zlib
from pathlib import Path

import pytest
from aislemeter.jobs.snapshots import restore_folder
from aislemeter.sources.snapshots import read_snapshot_chunks
from aislemeter.sources.tables import read_table
from tests.builders import make_file_write
from tests.support import make_df, collect_rows

CSV_FRAGMENTS = [
    '"',
    '"',
    '""',
    ",",
    ",",
    "\n",
    "\n",
    "\r\n",
    "\r",
    "a",
    "é€",
    "\ufeff",
]


def reference_records(text):
    """Split CSV text into non-empty raw records, starting with the header."""
    text, records, start, state = text.removeprefix("\ufeff"), [], 0, "field"
    for index, char in enumerate(text):
        if state == "quoted":
            state = "closed" if char == '"' else "quoted"
        elif char == '"' and state != "bare":
            state = "quoted"
        else:
            state = "field" if char in ",\n" else "bare"
            if char == "\n":
                records.append(text[start:index].removesuffix("\r"))
                start = index + 1
    return [record for record in (*records, text[start:]) if record]


def collect_numbered_records(chunks_df):
    """Return sorted (file name, record number, header, record text) tuples for all records."""
    return sorted(
        (Path(chunk["file_path"]).name, record_number, chunk["header"], record)
        for chunk in collect_rows(chunks_df)
        for record_number, record in enumerate(chunk["records"], chunk["first_no"])
    )


def session_with_split_size(spark, split_bytes):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    return session


def test_small_snapshots_are_restored_on_executors_and_read_into_few_partitions(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    parallelism = spark.sparkContext.defaultParallelism
    session.conf.set("spark.sql.files.openCostInBytes", "4m")
    names = [str(index) for index in range(100 * parallelism)]
    writes = [
        make_file_write(f"data/raw/shop_b/20260302/{name}.csv", f"product_name\n{name}")
        for name in names
    ]
    monkeypatch.delattr("aislemeter.sources.texts.replacing_writer")
    restore_folder(make_df(session, "snapshot_files", writes), str(tmp_path))
    chunks_df = read_snapshot_chunks(session, str(tmp_path))
    assert chunks_df.rdd.getNumPartitions() <= parallelism + 1
    assert dict(chunks_df.select("category", "records").collect()) == {
        name: [name] for name in names
    }
