"""Read and write result tables: CSV for manual review and Parquet for downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.sources.files import parquet_writer

# Use RFC 4180 quoting and preserve whitespace, so spreadsheets and Spark read the same values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Overwrite ``folder`` with CSV part files that preserve row order when read by file name. Nulls are empty."""
    df.write.mode("overwrite").csv(folder, **_CSV_OPTIONS)


def read_csv(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.csv(
        folder, schema=schema, multiLine=True, mode="FAILFAST", **_CSV_OPTIONS
    )


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with ``df`` as Parquet, and return a DataFrame that reads the saved files."""
    parquet_writer(df).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def write_results(results: DataFrame, folder: str, *sort_columns: str) -> DataFrame:
    """Overwrite ``folder/parquet`` and ``folder/csv``, computing ``results`` once, and return the saved rows.

    The CSV is a single file, so use this for small tables, such as one row per configuration, year or scenario.
    """
    saved_df = write_table(results, f"{folder}/parquet")
    write_csv(saved_df.coalesce(1).sortWithinPartitions(*sort_columns), f"{folder}/csv")
    return saved_df
