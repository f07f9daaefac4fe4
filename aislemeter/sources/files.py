"""Marker file and directory utilities for any Hadoop-compatible file system available to the session."""

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def _get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return `path` as a fully qualified path, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_local_path(spark: SparkSession, path: str) -> Path | None:
    """Return `path` as a local `Path`, or None if it is not on the local file system."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return Path(uri.getPath()) if uri.getScheme() == "file" else None


def get_mtime_millis(spark: SparkSession, path: str) -> int:
    """Return a file's modification time in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def _takes_accents(spark: SparkSession) -> bool:
    return spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"


def require_readable_names(
    spark: SparkSession, folder: str, pattern: str = "*.csv"
) -> None:
    """Raise if a non-UTF-8 locale would make Spark silently skip non-ASCII `pattern` matches in a local `folder`."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    uri = fs.makeQualified(hadoop_path).toUri()
    if uri.getScheme() == "file" and not _takes_accents(spark):
        if non_ascii_names := sorted(
            path.name
            for path in Path(uri.getPath()).glob(pattern)
            if not path.name.isascii()
        ):
            raise OSError(
                f"Start Spark in a UTF-8 locale to read {', '.join(non_ascii_names)} in {folder}"
            )


def list_file_names(spark: SparkSession, path: str, pattern: str = "*") -> list[str]:
    """List file names matching the glob `pattern`, non-recursively. `path` may be a directory or a single file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    statuses = fs.listStatus(
        hadoop_path, getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    )
    return sorted(status.getPath().getName() for status in statuses if status.isFile())


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a single file, within or across file systems."""
    file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
    file_util.copy(
        *_get_filesystem_and_path(spark, source),
        *_get_filesystem_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within one file system. `target` must not already exist."""
    (fs, source_path), (_, target_path) = _get_filesystem_and_path(
        spark, source
    ), _get_filesystem_and_path(spark, target)
    if fs.exists(target_path) or not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"{source} couldn't be moved to {target}")


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the entries directly in `folder`, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def set_mtimes_in_name_order(spark: SparkSession, folder: str) -> None:
    """Set increasing modification times on the files in `folder`, so a file stream source reads them in name order."""
    now_millis = time.time_ns() // 1_000_000
    for offset, name in enumerate(children(spark, folder)):
        fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{name}")
        fs.setTimes(hadoop_path, now_millis + offset, -1)


def write_note(spark: SparkSession, path: str, text: str = "") -> None:
    """Write `text` to a marker file. The trailing newline tells `read_marker_file` that the write completed."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(f"{text}\n".encode())
    finally:
        stream.close()


def read_marker_file(spark: SparkSession, path: str) -> str | None:
    """Return the text of a marker file written by `write_note`, or None if it is missing or incomplete."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        content = bytes(stream.readAllBytes())
    finally:
        stream.close()
    return content[:-1].decode() if content.endswith(b"\n") else None


def _create_unique_folder(spark: SparkSession, prefix: str) -> str:
    folder = f"{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    return folder


def create_app_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    folder = _create_unique_folder(spark, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new, uniquely named directory and delete it on exit, even if the block raises."""
    folder = _create_unique_folder(spark, prefix)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    try:
        yield folder
    finally:
        fs.delete(hadoop_path, True)


@contextmanager
def folder_until_done(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a new, uniquely named directory. It is deleted on success and kept for recovery on failure."""
    folder = _create_unique_folder(spark, prefix)
    yield folder
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.delete(hadoop_path, True)
