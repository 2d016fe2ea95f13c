"""Checkpoint intermediate results to shared storage and run independent writes concurrently.

Nothing is cached on executors: a result that is reused, or that must stay stable across task
retries, is written under ``spark.checkpoint.dir``, where it survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import CODEGEN_SETTINGS, defaulting_to
from tillhouse.sources.files import TemporaryFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Partitioned writes avoid a sort by keeping one file open per partition value, each with a small buffer.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 << 20)}

_scoped_checkpoints: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scoped_pins", default=None
)
_checkpoint_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="tillhouse-")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver process."""
    return spark.sparkContext.master.split("[")[0] == "local"


def generate_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder, for jobs without an explicit output path."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(
    rows: DataFrame, spark: SparkSession | None = None, split_by: str | None = None
) -> DataFrame:
    """Materialize ``rows`` as Parquet in the checkpoint folder and read them back, using ``spark`` if given.

    This truncates the lineage and keeps the contents stable. Later steps benefit from column pruning,
    and Spark has accurate size statistics when it decides whether to broadcast. The checkpoint is
    deleted when the enclosing :func:`releasing_pins` block exits, or otherwise when the application ends.

    ``split_by`` names a low-cardinality column to partition by, so each value can be read separately.
    """
    spark = spark or rows.sparkSession
    folder = TemporaryFolder(spark, get_checkpoint_folder(spark))
    if (scope := _scoped_checkpoints.get()) is not None:
        scope.append(folder)
    settings, options = (
        (_CONCURRENT_WRITER_SETTINGS, _SMALL_ROW_GROUP_OPTIONS)
        if split_by
        else ({}, {})
    )
    with defaulting_to(rows.sparkSession, CODEGEN_SETTINGS | settings):
        rows.write.options(**options).parquet(folder.path, "append", split_by)
    checkpointed = spark.read.schema(rows.schema).parquet(folder.path)
    if split_by:
        checkpointed = checkpointed.select(rows.columns)
    _checkpoint_folders[checkpointed] = folder
    return checkpointed


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete checkpoints returned by :func:`pin`, e.g. once a loop has materialized its next iteration."""
    for df in checkpoints:
        _checkpoint_folders.pop(df).remove()


def checkpoint_result(compute: Callable[[], DataFrame]) -> DataFrame:
    """Checkpoint the result of ``compute``, then delete the intermediate checkpoints it created."""
    caller_context = copy_context()
    with releasing_pins():
        return caller_context.run(pin, compute())


@contextmanager
def releasing_pins() -> Iterator[None]:
    """Delete checkpoints created inside the block on exit, so they do not accumulate in a long-running stream."""
    folders: list[TemporaryFolder] = []
    token = _scoped_checkpoints.set(folders)
    try:
        yield
    finally:
        _scoped_checkpoints.reset(token)
        for folder in folders:
            folder.remove()


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``func(item)`` for all items concurrently, so Spark jobs on small tables do not wait for large ones.

    Waits for every call to finish before returning or raising the first failure.
    """
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(1, len(items))) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
    return [future.result() for future in futures]
