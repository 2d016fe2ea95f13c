"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible storage."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_committed_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths of directories that match a glob pattern and contain a ``_SUCCESS`` marker."""
    fs, marker_glob = _resolve(spark, f"{pattern}/_SUCCESS")
    return sorted(
        marker.getPath().getParent().toString()
        for marker in fs.globStatus(marker_glob) or []
    )


def replace_table(spark: SparkSession, path: str, df: DataFrame) -> None:
    """Write ``df`` to a staging directory, then rename it to ``path`` once the write completes.

    A failed write leaves the existing table unchanged. After a successful write, the previous table
    is kept in the sibling ``_versions`` directory for rollback.
    """
    parent, _, name = path.rpartition("/")
    version_path = f"{parent}/_versions/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    df.write.parquet(f"{version_path}-new")
    (fs, target), (_, staging), (_, backup) = (
        _resolve(spark, p) for p in (path, f"{version_path}-new", version_path)
    )
    if fs.exists(target) and not fs.rename(target, backup):
        raise OSError(
            f"Could not set {path} aside; its new contents are in {version_path}-new"
        )
    if not fs.rename(staging, target):
        fs.rename(backup, target)
        raise OSError(f"Could not move {version_path}-new to {path}")


def write_once(
    spark: SparkSession, path: str, build_df: Callable[[], DataFrame], **options: str
) -> tuple[DataFrame, bool]:
    """Idempotently write ``build_df()`` as Parquet. Return the stored data and whether it was already committed.

    Each attempt writes to its own directory, ``<path>-<random>``, so partial output from a failed
    attempt is never read and needs no cleanup. ``options`` are passed to the DataFrameWriter.
    """
    if committed_paths := list_committed_paths(spark, f"{path}-*"):
        return spark.read.parquet(committed_paths[0]), True
    df = build_df()
    attempt_dir = f"{path}-{uuid.uuid4().hex}"
    # Some clusters disable the _SUCCESS marker, which is needed to detect a committed attempt.
    df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").options(
        **options
    ).parquet(attempt_dir)
    return spark.read.schema(df.schema).parquet(attempt_dir), False


class TemporaryFolder:
    """A uniquely named directory created under ``parent`` and deleted on application exit, if not removed sooner."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/pinned-{uuid.uuid4().hex}"
        self._file_system, self._location = _resolve(spark, self.path)
        self._file_system.mkdirs(self._location)
        self._file_system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)

    def local_path(self) -> str:
        """Return the local path for non-Hadoop tools. The directory must be on a mounted file system."""
        uri = self._file_system.makeQualified(self._location).toUri()
        if uri.getScheme() != "file":
            raise ValueError(f"{self.path} is not on a mounted file system")
        return uri.getPath()
