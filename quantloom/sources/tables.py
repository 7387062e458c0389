"""Read input tables from a data directory that stores each one as ``<table>.parquet``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from quantloom.sources import files, schemas

TABLE_SCHEMAS = {
    "batch_frames": schemas.BATCH_FRAMES,
    "constituents": schemas.CONSTITUENTS,
    "cost_regimes": schemas.COST_REGIMES,
    "daily_bars": schemas.BARS,
    "failed_lines": schemas.TEXT_LINES,
    "macro_obs": schemas.MACRO_OBSERVATIONS,
    "signal_scores": schemas.SIGNAL_SCORES,
    "sweep_configs": schemas.SWEEP_CONFIGS,
    "target_weights": schemas.TARGET_WEIGHTS,
    "ticker_lines": schemas.TEXT_LINES,
    "trial_returns": schemas.TRIAL_RETURNS,
    "vendor_bars": schemas.VENDOR_BARS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_or_empty(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if ``folder`` does not exist."""
    return (
        spark.read.schema(schema).parquet(folder)
        if files.exists(spark, folder)
        else empty_table(spark, schema)
    )


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> None:
    existing_columns = set(df.columns)
    missing_columns = [
        name for name in required_columns if name not in existing_columns
    ]
    if missing_columns:
        raise ValueError(
            f"The {table_name} lacks the column(s) {', '.join(missing_columns)}."
        )
