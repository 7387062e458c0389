"""Read landing folders as streams, and replay tables through them (e.g. for backfills)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quantloom.runtime import default_settings, create_scratch_dir, estimate_task_count
from quantloom.sources import files

# State grows with the number of tickers, so keep it off-heap in RocksDB and use changelog checkpointing.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files under ``folder``. Set ``files_per_trigger`` only if the job accepts out-of-order rows."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def catch_up(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    with default_settings(spark, STATE_SETTINGS):
        query = writer.trigger(availableNow=True).start()
    query.awaitTermination()


def replay(
    df: DataFrame,
    order_expr: str,
    folder: str,
    job: Callable[[DataFrame], DataStreamWriter],
    num_parts: int = 3,
) -> None:
    """Write ``df`` to the landing ``folder`` one part at a time, resuming ``job`` from its checkpoint after each.

    Parts are ascending, roughly equal-sized ranges of the integer expression ``order_expr``. Ties stay in one part.
    """
    spark = df.sparkSession
    staging_dir = create_scratch_dir(df.sparkSession, "replay")
    quantiles_sql = ", ".join(
        f"{part} / {num_parts}" for part in range(1, num_parts + 1)
    )
    row_count, bounds = df.selectExpr(
        "count(*)", f"percentile_approx({order_expr}, array({quantiles_sql}), 100)"
    ).first()
    part_expr = " + ".join(
        ["0", *(f"int({order_expr} > {bound})" for bound in (bounds or [])[:-1])]
    )
    partitioned_df = df.selectExpr("*", f"{part_expr} AS part")
    # Allow one open writer per part, so tasks can write rows without first sorting by the partition column.
    with default_settings(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(num_parts + 2)}
    ):
        files.parquet_writer(partitioned_df, "append").partitionBy("part").parquet(
            staging_dir
        )
    with default_settings(
        spark,
        {"spark.sql.shuffle.partitions": str(estimate_task_count(spark, row_count))},
    ):
        for part in range(num_parts):
            files.move_if_present(
                spark, f"{staging_dir}/part={part}", f"{folder}/{part}"
            )
            catch_up(spark, job(read_landing_stream(spark, folder, df.schema)))
