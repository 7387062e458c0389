"""Streaming ingestion of price deliveries, which may be split across micro-batches, duplicated or out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from quantloom.functions.scalars import to_columns
from quantloom.operators.deliveries import (
    DELIVERY_KEYS,
    deduplicate_by_date,
    filter_valid_rows,
)
from quantloom.runtime import prepare_lookup_table
from quantloom.sources import schemas
from quantloom.sources.keyed_table import KeyedTable
from quantloom.sources.price_store import open_histories, replace_histories

# Streamed bars carry their source batch and row IDs for lineage; both are null for batch-loaded bars.
SOURCED_BARS_SCHEMA = f"{schemas.BARS}, batch_id bigint, row_id bigint"


def upsert_prices(landed: DataFrame, store: str, checkpoint: str) -> DataStreamWriter:
    """Upsert each ticker's latest valid delivery into the price store, regardless of arrival order.

    A small metadata table in the store tracks each ticker's current delivery. A newer delivery overwrites the ticker's
    partition without reading it, and an older one is dropped. A partition is read only to merge more rows of the
    current delivery. The metadata table is updated last, so retrying a micro-batch after a failure is idempotent.
    """

    def upsert_batch(batch_df: DataFrame, _micro_batch_id: int) -> None:
        spark = batch_df.sparkSession
        valid_df = filter_valid_rows(batch_df)
        metadata_table = KeyedTable(
            spark, f"{store}/_deliveries", "ticker string, held bigint", ("ticker",)
        )
        accepted_deliveries = prepare_lookup_table(
            valid_df.groupBy("ticker")
            .agg(*to_columns("max(batch_id) AS batch_id"))
            .join(metadata_table.read(), "ticker", "left")
            .where("held IS NULL OR batch_id >= held")
        )
        tickers_to_merge = accepted_deliveries.where("batch_id = held").select("ticker")
        merged_df = deduplicate_by_date(
            valid_df.unionByName(
                open_histories(store, tickers_to_merge, SOURCED_BARS_SCHEMA)
            )
        )
        replace_histories(
            merged_df.join(accepted_deliveries, DELIVERY_KEYS, "left_semi"), store
        )
        metadata_table.upsert(
            accepted_deliveries.selectExpr("ticker", "batch_id AS held")
        )

    return landed.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        upsert_batch
    )
