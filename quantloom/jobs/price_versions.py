"""Store the full version history of price bars and serve point-in-time queries."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from quantloom.operators.price_versions import known_at, price_versions
from quantloom.sources import files, schemas
from quantloom.sources.price_store import read_prices
from quantloom.sources.reports import write_table


def build_versions(spark: SparkSession, store: str, landed: str, output: str) -> None:
    """Write the version history of every bar, given the landed downloads and the price store that predates them."""
    landed_df = spark.read.schema(schemas.VENDOR_BARS).parquet(landed)
    write_table(
        price_versions(read_prices(spark, store, missing_ok=True), landed_df), output
    )


def read_versions(spark: SparkSession, path: str) -> DataFrame:
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"{path} holds no finished table of price versions.")
    return spark.read.schema(schemas.PRICE_VERSIONS).parquet(path)


def get_prices_as_of(
    spark: SparkSession, path: str, as_of_times: Sequence[datetime.datetime]
) -> DataFrame:
    """Return a snapshot of the price store as of each distinct timestamp, identified by ``known_at``.

    Timestamps are compared with the downloads' ``fetched_at``, so they must be timezone-naive.
    """
    if any(time.tzinfo for time in as_of_times):
        raise ValueError(
            "The times of downloads have no time zone, so these must not have one either."
        )
    timestamps = lit([time.isoformat() for time in sorted(set(as_of_times))]).cast(
        "array<timestamp_ntz>"
    )
    as_of_df = spark.range(1, numPartitions=1).select(
        explode(timestamps).alias("known_at")
    )
    return known_at(read_versions(spark, path), as_of_df).select(
        "known_at", *schemas.BAR_COLUMNS
    )
