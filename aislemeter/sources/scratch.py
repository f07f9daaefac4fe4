"""Scratch space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from aislemeter.sources import files

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="aislemeter-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a new folder on shared storage, deleted when the active `scratch_step` (or else the application) ends."""
    if step_folder := _step_folder.get():
        return f"{step_folder}/{label}-{uuid.uuid4().hex}"
    return files.create_app_temp_folder(
        spark, f"{_get_scratch_root(spark)}/aislemeter-{label}"
    )


@contextmanager
def scratch_step(spark: SparkSession) -> Iterator[None]:
    """Clean up the block's scratch data on exit, so that it does not accumulate in multi-step jobs."""
    with files.folder_until_done(
        spark, f"{_get_scratch_root(spark)}/aislemeter-step"
    ) as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(
    df: DataFrame, label: str, row_group_limit: int | None = None
) -> DataFrame:
    """Write `df` to scratch space and read it back.

    This avoids recomputing expensive work across plans, truncates the lineage and lets the data survive executor loss.
    Readers load thousands of rows per batch regardless of row size, unless `row_group_limit` caps the number of rows
    per Parquet row group.
    """
    spark = df.sparkSession
    folder = create_scratch_folder(spark, label)
    write_options = (
        {"parquet.block.row.count.limit": row_group_limit} if row_group_limit else {}
    )
    df.write.mode("append").options(**write_options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
