"""Shared file system utilities: existence checks, commit markers and fault-tolerant writes."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from functools import cache, partial
from itertools import batched
from pathlib import Path
from types import SimpleNamespace
from typing import BinaryIO

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

COMMIT_MARKER = "_SUCCESS"
# Moves are I/O-bound, so the thread count is independent of the number of cores.
_MOVES_AT_ONCE = 32
# Local equivalents of the Hadoop FileSystem calls used by moves. A JVM round trip costs far more than the move itself.
_MOUNTED = SimpleNamespace(
    exists=Path.exists,
    isDirectory=Path.is_dir,
    mkdirs=partial(os.makedirs, exist_ok=True),
    rename=Path.rename,
)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it requires Hadoop (e.g. HDFS or an object store)."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" and os.name == "posix" else None


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains a commit marker."""
    return exists(spark, f"{folder}/{COMMIT_MARKER}")


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, marker_path = _get_filesystem_and_path(spark, f"{folder}/{COMMIT_MARKER}")
    fs.create(marker_path).close()


def parquet_writer(rows: DataFrame, mode: str = "overwrite") -> DataFrameWriter:
    """Return a writer that creates a commit marker, even if the cluster has disabled them.

    Dictionary encoding is disabled for doubles: they rarely repeat, and attempting it nearly doubles the write cost.
    """
    encoding_options = {
        f"parquet.enable.dictionary#{name}": False
        for name, dtype in rows.dtypes
        if dtype == "double"
    }
    return (
        rows.write.mode(mode)
        .options(**encoding_options)
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    )


def list_complete_folders(spark: SparkSession, prefix: str) -> list[str]:
    """List the committed folders whose path starts with ``prefix``."""
    fs, pattern = _get_filesystem_and_path(spark, f"{prefix}*/{COMMIT_MARKER}")
    parent = prefix[: prefix.rfind("/") + 1]
    return [
        parent + marker.getPath().getParent().getName()
        for marker in fs.globStatus(pattern) or ()
    ]


def list_entry_names(spark: SparkSession, folder: str) -> list[str]:
    if local_path := resolve_local_path(spark, folder):
        return os.listdir(local_path)
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    return [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]


def make_folder(spark: SparkSession, folder: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def move_if_present(spark: SparkSession, source: str, target: str) -> None:
    """Create the parent of ``target``, and move ``source`` to ``target`` if it exists."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    target_path = _get_filesystem_and_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if fs.exists(source_path):
        _rename(fs, source_path, target_path)


def move_all(
    spark: SparkSession, source: str, target: str, names: Iterable[str]
) -> None:
    """Move the folders ``names`` from ``source`` to ``target`` concurrently, skipping any that do not exist.

    Object stores move a folder file by file. After an interrupted move, only files missing from the target are moved.
    """
    roots = resolve_local_path(spark, source), resolve_local_path(spark, target)
    if all(roots):
        fs, path_cls = _MOUNTED, Path
    else:
        fs, path_cls, roots = (
            _get_filesystem_and_path(spark, target)[0],
            _get_hadoop_path_class(spark),
            (source, target),
        )
    ensure_target_exists = cache(partial(fs.mkdirs, path_cls(roots[1])))

    def move(name: str) -> None:
        source_path, target_path = (path_cls(f"{root}/{name}") for root in roots)
        if not fs.exists(source_path):
            return
        if not fs.exists(target_path):
            ensure_target_exists()
            _rename(fs, source_path, target_path)
        elif fs.isDirectory(source_path):
            for child_name in list_entry_names(spark, f"{source}/{name}"):
                move(f"{name}/{child_name}")

    with ThreadPoolExecutor(_MOVES_AT_ONCE) as pool:
        for batch in batched(names, 100 * _MOVES_AT_ONCE):
            list(pool.map(move, batch))


@contextmanager
def new_file(spark: SparkSession, path: str) -> Iterator[BinaryIO]:
    """Open a binary output stream to a new file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        yield stream


def make_temp_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder``, which must not exist, and register it for deletion when the application exits."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def journaled(rows: DataFrame, prefix: str) -> Iterator[DataFrame]:
    """Stage ``rows`` in a journal folder while the ``with`` block publishes them, and delete it on success.

    After a failure, call :func:`list_complete_folders` with the same ``prefix`` to recover the staged rows.
    """
    spark = rows.sparkSession
    with own_folder(spark, prefix) as folder:
        parquet_writer(rows, "errorifexists").parquet(folder)
        yield spark.read.schema(rows.schema).parquet(folder)


@contextmanager
def own_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique staging folder path, and delete the folder if the ``with`` block succeeds."""
    folder = f"{prefix}{uuid.uuid4().hex}"
    yield folder
    # Delete the commit marker first, so a partially deleted folder is never treated as complete.
    for path in (f"{folder}/{COMMIT_MARKER}", folder):
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        fs.delete(hadoop_path, True)


def _rename(system, origin, destination) -> None:
    if not system.rename(origin, destination):
        raise OSError(f"Could not move {origin} to {destination}.")


def _get_hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
