"""Partitioned Parquet tables that are updated incrementally using dynamic partition overwrite."""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit
from pyspark.sql.types import StructType

from aislemeter.session import batched_listing
from aislemeter.sources import files
from aislemeter.sources.scratch import materialize

# Takes the existing rows of the affected partitions and the incoming rows; returns those partitions' new contents.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class StoredTable:
    """A single-writer Parquet table with Hive-style partitions. Partition values are shops, dates or buckets.

    Spark does not overwrite multiple partitions atomically, so an interrupted write could lose data permanently. A
    merge therefore keeps a backup of the affected partitions until it commits.

    Files are written with the session's codec unless `compression` is set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        compression: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.partition_by = list(partition_by)
        self._options = {"compression": compression} if compression else {}

    def exists(self) -> bool:
        """Return whether the initial write has completed."""
        return files.read_marker_file(self.spark, f"{self.path}/_schema") is not None

    def read(self, touched_by: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the partitions present in `touched_by`."""
        return self._read(
            [self.path]
            if touched_by is None
            else self._folders(self._partitions(touched_by))
        )

    def current(self, like: DataFrame) -> DataFrame:
        """Recover and read the table, or return no rows with the schema of `like` if it doesn't exist. Writer only."""
        self.recover()
        return self.read() if self.exists() else like.limit(0)

    def append(self, df: DataFrame, rebalance: bool = True) -> None:
        """Append `df` as new files. An interruption can leave partial output, so readers must tolerate duplicates."""
        self.recover()
        self._writer(df, rebalance).mode("append").parquet(self.path)
        self._declare(df)

    def compact(
        self,
        compact_fn: Callable[[DataFrame], DataFrame],
        covering: Column | bool = True,
    ) -> None:
        """Rewrite the partitions that contain a row matching `covering` by applying `compact_fn` to their rows."""
        self.merge(
            self.read().limit(0),
            lambda existing_df, _: compact_fn(existing_df),
            covering=lit(covering),
        )

    def replace(
        self, df: DataFrame, covering: Column | None = None, rebalance: bool = True
    ) -> None:
        """Overwrite the partitions present in `df` and truncate any other partitions that match `covering`.

        Disable `rebalance` if a shuffle has just distributed `df` evenly. Each task then writes a file per partition.
        """
        self.recover()
        self._write(df, self._covered(covering), rebalance)
        self._declare(df)

    def merge(
        self,
        batch_df: DataFrame,
        merge_fn: MergeFunction,
        batch_id: int | None = None,
        covering: Column | None = None,
    ) -> None:
        """Merge `batch_df` into the table, rewriting the partitions present in it and any others that match `covering`.

        Each `batch_id` is applied at most once. `batch_df` is evaluated more than once, so it should be materialized
        or cheap to recompute.
        """
        commit_id = uuid.uuid4().hex if batch_id is None else f"batch{batch_id}"
        if not self.exists():
            initial_df = merge_fn(batch_df.limit(0), batch_df)
            self._write(initial_df, set())
            files.write_note(self.spark, self._receipt(commit_id))
            self._declare(initial_df)
            return

        self.recover()
        if files.exists(self.spark, self._receipt(commit_id)):
            return
        affected_partitions = self._covered(covering) | self._partitions(batch_df)
        folders = self._folders(affected_partitions)
        existing_df = self._read(folders)
        with files.folder_until_done(
            self.spark, f"{self.path}/_backups/{commit_id}"
        ) as backup_path:
            if folders:
                existing_df.write.mode("append").parquet(backup_path)
            files.write_note(
                self.spark,
                f"{backup_path}/_touched",
                json.dumps(sorted(affected_partitions)),
            )
            self._write(merge_fn(existing_df, batch_df), affected_partitions)
            files.write_note(self.spark, self._receipt(commit_id))

    def upsert(
        self, batch_df: DataFrame, keys: Sequence[str], batch_id: int | None = None
    ) -> None:
        """Insert the rows of `batch_df`, replacing any existing rows that match on `keys`."""

        def apply_upsert(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
            return new_df.unionByName(
                existing_df.join(
                    new_df.select(*keys).distinct(), list(keys), "left_anti"
                )
            )

        self.merge(batch_df, apply_upsert, batch_id)

    def exchange(
        self, old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
    ) -> None:
        """Delete the rows that match `old_df` (a subset of `current`) on `keys`, and insert `new_df`.

        Only the partitions present in either DataFrame are rewritten.
        """

        def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
            unchanged_df = existing_df.join(
                changes_df.filter(~col("_is_new")).select(*keys).distinct(),
                list(keys),
                "left_anti",
            )
            return (
                changes_df.filter("_is_new").drop("_is_new").unionByName(unchanged_df)
            )

        if not self.exists():
            self.replace(new_df)
            return
        deletes_df = old_df.select(
            *dict.fromkeys([*keys, *self.partition_by]), lit(False).alias("_is_new")
        )
        changes_df = new_df.withColumn("_is_new", lit(True)).unionByName(
            deletes_df, allowMissingColumns=True
        )
        self.merge(materialize(changes_df, "changes"), apply_changes)

    def applied_batches(self) -> list[int]:
        """Return the IDs of the batches that have been merged."""
        suffixes = [
            name.partition("batch")[2]
            for name in files.children(self.spark, self._receipt(""))
        ]
        return [int(suffix) for suffix in suffixes if suffix.isdigit()]

    def recover(self) -> None:
        """Roll back an interrupted merge. Runs before every write; only the table's writer may call it."""
        for backup_name in files.children(self.spark, f"{self.path}/_backups"):
            backup_path, commit_id = (
                f"{self.path}/_backups/{backup_name}",
                backup_name.partition("-")[0],
            )
            manifest = files.read_marker_file(self.spark, f"{backup_path}/_touched")
            if manifest and not any(
                files.exists(self.spark, self._receipt(name))
                for name in (commit_id, backup_name)
            ):
                self._write(
                    self.spark.read.schema(self._schema()).parquet(backup_path),
                    set(json.loads(manifest)),
                )
                files.write_note(self.spark, self._receipt(backup_name))

    def _receipt(self, name: str) -> str:
        """Return the path of the marker file that records a committed merge or a restored backup."""
        return f"{self.path}/_done/{name}"

    def _schema(self) -> StructType:
        schema_json = files.read_marker_file(self.spark, f"{self.path}/_schema")
        if schema_json is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return StructType.fromJson(json.loads(schema_json))

    def _declare(self, df: DataFrame) -> None:
        if not self.exists():
            files.write_note(self.spark, f"{self.path}/_schema", df.schema.json())

    def _read(self, folders: list[str]) -> DataFrame:
        schema = self._schema()
        with batched_listing(self.spark):
            return (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*folders)
                .select(*schema.names)
            )

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        # Rebalancing produces one file per small partition and splits large partitions across tasks.
        output_df = df.hint("rebalance", *self.partition_by) if rebalance else df
        return output_df.write.partitionBy(*self.partition_by).options(**self._options)

    def _write(
        self, df: DataFrame, affected_partitions: set[str], rebalance: bool = True
    ) -> None:
        files_before = {
            folder: files.children(self.spark, folder)
            for folder in self._folders(affected_partitions)
        }
        self._writer(df, rebalance).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        # Every write generates new file names, so a partition with the same files got no rows and must be truncated.
        for folder, file_names in files_before.items():
            if files.children(self.spark, folder) == file_names:
                df.limit(0).drop(*self.partition_by).write.mode("overwrite").parquet(
                    folder
                )

    def _covered(self, covering: Column | None) -> set[str]:
        return (
            set()
            if covering is None or not self.exists()
            else self._partitions(self.read().filter(covering))
        )

    def _partitions(self, df: DataFrame) -> set[str]:
        """Collect the names of the partitions present in `df`: at most one per shop or bucket and day."""
        name = concat_ws(
            "/",
            *[
                concat(lit(f"{key}="), col(key).cast("string"))
                for key in self.partition_by
            ],
        )
        return {
            partition
            for (partition,) in df.select(*self.partition_by)
            .distinct()
            .select(name)
            .collect()
        }

    def _folders(self, partitions: Iterable[str]) -> list[str]:
        folders = [f"{self.path}/{partition}" for partition in sorted(partitions)]
        return [folder for folder in folders if files.exists(self.spark, folder)]
