"""Spark session utilities for shared scratch storage, checkpointing and task sizing."""

from __future__ import annotations

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from quantloom.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
ROWS_PER_TASK_SETTING = "spark.quantloom.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 1_000_000
_ADAPTIVE_SETTING = "spark.sql.adaptive.enabled"

T = TypeVar("T")


def session() -> SparkSession:
    """Return the active session, or create one with the ``spark-submit`` configuration."""
    builder = SparkSession.builder.appName("quantloom").config(
        "spark.ui.enabled", "false"
    )
    return SparkSession.getActiveSession() or builder.getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        shared_dir = files.make_temp_folder(
            spark, f"{tempfile.gettempdir()}/quantloom-{uuid.uuid4().hex}"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory in shared storage that exists for the lifetime of the application."""
    return files.make_temp_folder(
        spark, f"{get_shared_dir(spark)}/quantloom-{label}-{uuid.uuid4().hex}"
    )


def checkpointed(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def kept_partitioning(spark: SparkSession) -> Iterator[None]:
    """Preserve the partitioning of checkpoints created in this context, so later stages avoid a redundant shuffle.

    Adaptive query execution (AQE) hides a plan's output partitioning, so it is temporarily disabled.
    """
    previous_value = spark.conf.get(_ADAPTIVE_SETTING, None)
    spark.conf.set(_ADAPTIVE_SETTING, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_ADAPTIVE_SETTING)
        elif previous_value != "false":
            spark.conf.set(_ADAPTIVE_SETTING, previous_value)


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Materialize ``frame`` as Parquet in shared storage. Unlike a checkpoint, the result supports column pruning."""
    spark = frame.sparkSession
    path = f"{create_scratch_dir(spark, label)}/table"
    frame.write.parquet(path, compression="zstd")
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` on the executors for reuse within this context. Lost partitions are recomputed."""
    if frame.storageLevel != StorageLevel.NONE:
        yield frame
        return
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent steps concurrently, so small Spark jobs do not leave cores idle, and return their results."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def broadcast_daily(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint to a ``frame`` whose row count per date does not grow with data volume."""
    return broadcast(frame)


def prepare_lookup_table(frame: DataFrame) -> DataFrame:
    """Prepare a narrow ``frame`` that grows with data volume, such as a ticker list, for a join with a large table.

    The frame is checkpointed, counted, and given a broadcast hint if it is small. Otherwise it gets a sort-merge
    join hint, because reshuffling it is what lets AQE split skewed partitions on the other side of the join.
    """
    lookup_df = checkpointed(frame)
    return (
        broadcast(lookup_df) if is_broadcastable(lookup_df) else lookup_df.hint("merge")
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether a narrow, materialized DataFrame has few enough rows to broadcast."""
    return df.count() <= rows_per_task(df.sparkSession) // 4


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task. Larger groups are split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_task_count(spark: SparkSession, row_count: int | None = None) -> int:
    """Estimate the task count for a stage that fans out its input, which AQE would coalesce into too few tasks."""
    if row_count is None:
        task_count = int(spark.conf.get("spark.sql.shuffle.partitions"))
    else:
        task_count = math.ceil(row_count / rows_per_task(spark))
    return max(task_count, spark.sparkContext.defaultParallelism)


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding values already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Within this context, delete shuffle files when each query ends instead of waiting for garbage collection."""
    return default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
