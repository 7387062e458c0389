"""Parquet feature store holding bars and their features, partitioned by year."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from quantloom.runtime import default_settings, eager_shuffle_cleanup
from quantloom.sources import files, partitions, schemas
from quantloom.sources.tables import read_or_empty

# Each ticker's last row per year stores a digest of its source bars, which a refresh uses to detect stale rows.
_STORE_SCHEMA = f"{schemas.FEATURES}, history_digest bigint"
_COMPRESSION_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


def read_features(
    spark: SparkSession,
    store: str,
    years: Iterable[int] | None = None,
    features: Sequence[str] | None = None,
) -> DataFrame:
    """Read the store, optionally limited to the given years and features. Partitions for other years are pruned."""
    df = partitions.with_unfinished(
        spark.read.schema(schemas.FEATURES).parquet(store), store
    )
    if years is not None:
        df = df.where(col("year").isin(list(years)))
    return df if features is None else df.select("ticker", "date", "year", *features)


def open_for_refresh(spark: SparkSession, store: str) -> DataFrame:
    """Complete any interrupted partition swap and return all rows with their digests. For the store's writer only."""
    partitions.finish(spark, store)
    return read_or_empty(spark, store, _STORE_SCHEMA)


def replace_store(df: DataFrame, store: str) -> None:
    """Overwrite the entire store with ``df``, keeping the existing data until the write completes."""
    if files.exists(df.sparkSession, store):
        existing_years = (
            open_for_refresh(df.sparkSession, store).select("year").distinct().collect()
        )
        replace_years(df, store, [row.year for row in existing_years])
    else:
        # Write directly: there is no existing data to protect, and a rebuild or refresh completes a partial write.
        with _low_disk_usage_settings(df.sparkSession):
            files.parquet_writer(df, "errorifexists").partitionBy("year").parquet(store)


def replace_years(
    df: DataFrame, store: str, years_to_clear: Iterable[int] = ()
) -> None:
    """Atomically overwrite the year partitions present in ``df`` and clear any others in ``years_to_clear``."""
    with _low_disk_usage_settings(df.sparkSession):
        partitions.replace(df, store, "year", years_to_clear)


@contextmanager
def _low_disk_usage_settings(spark: SparkSession) -> Iterator[None]:
    with default_settings(spark, _COMPRESSION_SETTINGS), eager_shuffle_cleanup(spark):
        yield
