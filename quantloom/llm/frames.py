"""DataFrame helpers for document keys and for caching results across runs."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct, xxhash64

from quantloom.sources import files


def document_key(doc_id: Column, text: Column) -> Column:
    """Build a key that distinguishes documents even if ids are null or duplicated. Keys sort by id, nulls last."""
    return struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("id"),
        xxhash64(text).alias("content"),
    )


def load_or_compute(
    spark: SparkSession, prefix: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Load the table committed under ``prefix`` by an earlier run, or call ``compute`` and write its result there.

    Each attempt writes to a unique folder, so partial output from an interrupted run is never read or overwritten.
    """
    folder = min(files.list_complete_folders(spark, prefix), default=None)
    if folder is None:
        folder = f"{prefix}{uuid.uuid4().hex}"
        files.parquet_writer(compute(), "errorifexists").parquet(
            folder, compression="zstd"
        )
    return spark.read.parquet(folder)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when a file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return listing.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]
