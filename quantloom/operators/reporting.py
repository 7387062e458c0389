"""Shared helpers for building small summary tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, struct


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``n`` rows by ``order_by`` with a 1-based ``place``. Each task keeps only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", row_number().over(Window.orderBy(*order_by)))
    )


def attach_summaries(df: DataFrame, *summaries: DataFrame) -> DataFrame:
    """Add the columns of each single-row summary to every row of ``df``. An empty summary yields nulls."""
    for summary in summaries:
        nested_df = df.withColumn(
            "_summary", summary.select(struct(*summary.columns)).scalar()
        )
        df = nested_df.select(*df.columns, "_summary.*")
    return df
