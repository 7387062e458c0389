"""Incrementally backtest user-submitted configurations into a persistent results table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull, lit, struct, to_json

from quantloom.operators.ledger import DEFAULT_COST_BPS
from quantloom.runtime import checkpointed
from quantloom.sources.keyed_table import KeyedTable
from quantloom.sources.schemas import double_columns_ddl
from quantloom.sweeps.curves import RESULT_METRICS, summarize_curves
from quantloom.sweeps.engine import sweep
from quantloom.sweeps.grid import LOOKBACKS
from quantloom.sweeps.requests import (
    MEAN_REVERSION_SIGNALS,
    build_grid_from_requests,
    validate_requests,
)

log = logging.getLogger(__name__)

_RESULT_SCHEMA = f"config_id string, valid boolean, {double_columns_ddl(*RESULT_METRICS)}, n_position_rows bigint, error string, terms string"


def process_backtest_requests(
    panel: DataFrame,
    configs_df: DataFrame,
    output: str,
    cost_bps: float = DEFAULT_COST_BPS,
    batch_size: int = 2000,
) -> DataFrame:
    """Backtest submitted configurations on a feature panel, upsert by ``config_id``, and return all results.

    Invalid requests get an ``error`` instead of metrics. Requests are committed in batches of ``batch_size``,
    so a restart processes only new, changed or unfinished ones. Each result is stored with a digest of the
    panel, so all requests are reprocessed when prices change.
    """
    table = KeyedTable(panel.sparkSession, output, _RESULT_SCHEMA, ("config_id",))
    run_context_cols = lit(float(cost_bps)).alias("cost_bps"), lit(
        _digest(panel)
    ).alias("panel")
    cache_key = to_json(struct(*configs_df.columns, *run_context_cols))
    requests_df = validate_requests(configs_df).withColumns(
        {"terms": cache_key, "valid": isnull("error")}
    )
    while True:
        pending_df = requests_df.join(table.read(), ["config_id", "terms"], "left_anti")
        batch_df = checkpointed(pending_df.orderBy("config_id").limit(batch_size))
        rows = batch_df.collect()
        if rows:
            results_df = batch_df.join(
                summarize_curves(
                    sweep(panel, build_grid_from_requests(rows), cost_bps)
                ),
                "config_id",
                "left",
            )
            table.upsert(
                results_df.select(
                    "config_id",
                    "valid",
                    *RESULT_METRICS,
                    "n_position_rows",
                    "error",
                    "terms",
                )
            )
            log.info("Answered %d requests", len(rows))
        if len(rows) < batch_size:
            return table.read().drop("terms")


def _digest(panel: DataFrame) -> int | None:
    """Hash every ``panel`` column that a request can read, independently of row order."""
    # xxhash64 skips nulls, so include a null flag for each column.
    feature_cols = [
        name
        for name in ("simple_ret", *LOOKBACKS, *MEAN_REVERSION_SIGNALS)
        if name in panel.columns
    ]
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in ("ticker", "date", *feature_cols)
    )
    return panel.selectExpr(f"bit_xor(xxhash64({hash_args}))").first()[0]
