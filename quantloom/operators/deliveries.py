"""Validate, deduplicate and plan loads of landed price data. A *delivery* is one ticker's full history in one batch."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quantloom.functions.scalars import (
    double,
    to_columns,
    is_number,
    missing_to_zero,
    nan_to_null,
)
from quantloom.runtime import prepare_lookup_table
from quantloom.sources.schemas import BAR_COLUMNS, PRICE_COLUMNS

# Columns that every delivery must include, as named by the vendor.
REQUIRED_VENDOR_COLUMNS = (
    "Date",
    "Open",
    "High",
    "Low",
    "Close",
    "Adj Close",
    "Volume",
)

DELIVERY_KEYS = ["ticker", "batch_id"]

_HAS_ALL_COLUMNS = " AND ".join(
    f"find_in_set('{name}', vendor_columns) > 0" for name in REQUIRED_VENDOR_COLUMNS
)
_IS_VALID_ROW = f"{is_number('close')} AND {_HAS_ALL_COLUMNS}"
_VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")


def unpivot_frames(frames: DataFrame) -> DataFrame:
    """Unpivot the vendor's wide frames to one row per batch, day and requested ticker that has a quote.

    The vendor omits the ticker in single-ticker batches, so those use the first quote regardless of its label.
    """
    return (
        frames.dropDuplicates(["batch_id", "bar_ts"])
        .selectExpr(
            "batch_id", "bar_ts", "requested", "array_compact(quotes) AS quotes"
        )
        .selectExpr("*", "quotes.ticker AS quoted")
        .selectExpr("*", "explode(array_distinct(array_compact(requested))) AS ticker")
        .selectExpr(
            "batch_id",
            "bar_ts",
            "ticker",
            "get(quotes, IF(size(requested) = 1, 0, int(array_position(quoted, ticker)) - 1)) AS quote",
        )
        .where("quote IS NOT NULL")
        .select(
            "batch_id",
            "bar_ts",
            "ticker",
            *(f"quote.{name}" for name in _VALUE_COLUMNS),
        )
    )


def filter_valid_rows(landed: DataFrame) -> DataFrame:
    """Keep rows with a close from deliveries with all required columns, and cast them to the price store's types."""
    return landed.where(_IS_VALID_ROW).selectExpr(
        "batch_id",
        "ticker",
        "date(bar_ts) AS date",
        *(f"{nan_to_null(name)} AS {name}" for name in PRICE_COLUMNS),
        f"bigint({missing_to_zero('volume')}) AS volume",
        "row_id",
    )


def deduplicate_by_date(valid_rows: DataFrame) -> DataFrame:
    """Deduplicate :func:`filter_valid_rows` output by delivery and date, keeping the row that landed first."""
    return valid_rows.groupBy("batch_id", "ticker", "date").agg(
        *to_columns(
            *(f"min_by({name}, row_id) AS {name}" for name in _VALUE_COLUMNS),
            "min(row_id) AS row_id",
        )
    )


def clean_deliveries(landed: DataFrame) -> DataFrame:
    """Return valid, deduplicated bars, one per ``batch_id``, ticker and date."""
    return deduplicate_by_date(filter_valid_rows(landed)).drop("row_id")


def get_rejected_deliveries(landed: DataFrame) -> DataFrame:
    """Return deliveries that :func:`clean_deliveries` drops entirely, with ``reason`` 'missing_column' or 'no_close'."""
    reason = f"CASE WHEN NOT ({_HAS_ALL_COLUMNS}) THEN 'missing_column' WHEN NOT has_close THEN 'no_close' END"
    return (
        landed.groupBy("batch_id", "ticker", "vendor_columns")
        .agg(
            *to_columns(
                "count(*) AS n_rows", f"bool_or({is_number('close')}) AS has_close"
            )
        )
        .selectExpr("batch_id", "ticker", f"{reason} AS reason", "n_rows")
        .where("reason IS NOT NULL")
    )


def get_valid_deliveries(landed: DataFrame) -> DataFrame:
    """Return the ``ticker``, ``batch_id`` and ``fetched_at`` of each delivery that :func:`clean_deliveries` keeps."""
    return (
        landed.where(_IS_VALID_ROW)
        .groupBy(*DELIVERY_KEYS)
        .agg(*to_columns("min(fetched_at) AS fetched_at"))
    )


def count_delivery_rows(landed: DataFrame) -> DataFrame:
    """Per delivery and ``fetched_at``, count all rows including duplicates (``n_rows``) and valid rows (``n_usable``)."""
    return landed.groupBy(*DELIVERY_KEYS, "fetched_at").agg(
        *to_columns("count(*) AS n_rows", f"count_if({_IS_VALID_ROW}) AS n_usable")
    )


def get_latest_deliveries(landed: DataFrame) -> DataFrame:
    """Return each delivered ticker's highest ``batch_id`` with a valid row, or null if there is none."""
    return landed.groupBy("ticker").agg(
        *to_columns(f"max(batch_id) FILTER (WHERE {_IS_VALID_ROW}) AS batch_id")
    )


def get_delivery_bars(landed: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the cleaned bars for the given ``ticker`` and ``batch_id`` pairs.

    If the pairs can be broadcast, Spark filters out the other deliveries during the scan. Otherwise it deduplicates
    rows before the join, so that a delivery that was resent many times does not cause skew.
    """
    return clean_deliveries(landed).join(
        prepare_lookup_table(deliveries.select(DELIVERY_KEYS).dropna()),
        DELIVERY_KEYS,
        "left_semi",
    )


def pending_tickers(requested: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """Return the requested tickers that have no stored bars yet."""
    return requested.join(
        stored_bars.select("ticker").distinct(), "ticker", "left_anti"
    )


def find_missing_tickers(requested: DataFrame, landed: DataFrame) -> DataFrame:
    """Return the requested tickers that have no valid delivery."""
    return requested.join(
        get_latest_deliveries(landed).where("batch_id IS NOT NULL"),
        "ticker",
        "left_anti",
    )


def plan_load(
    requested: DataFrame, landed: DataFrame, stored_bars: DataFrame | None = None
) -> DataFrame:
    """Determine each requested ticker's ``status``, with the failure ``reason`` or the ``batch_id`` to load.

    Tickers already in ``stored_bars`` are skipped; pass None to force a load.
    """
    candidates = requested.join(
        get_latest_deliveries(landed).selectExpr("*", "true AS delivered"),
        "ticker",
        "left",
    )
    if stored_bars is None:
        candidates = candidates.selectExpr("*", "false AS stored")
    else:
        candidates = candidates.join(
            stored_bars.selectExpr("ticker", "true AS stored").distinct(),
            "ticker",
            "left",
        )
    return candidates.selectExpr(
        "*",
        "CASE WHEN stored THEN 'skipped' WHEN batch_id IS NULL THEN 'failed' ELSE 'succeeded' END AS status",
    ).selectExpr(
        "ticker",
        "status",
        "IF(status = 'failed', IF(delivered, 'no_usable_row', 'not_delivered'), NULL) AS reason",
        "IF(status = 'succeeded', batch_id, NULL) AS batch_id",
    )


def build_load_status(plan: DataFrame, loaded_bars: DataFrame) -> DataFrame:
    """Add ``rows_written``, each ticker's row count in ``loaded_bars``, to the output of :func:`plan_load`."""
    counts = loaded_bars.groupBy("ticker").agg(*to_columns("count(*) AS rows_written"))
    return plan.join(counts, "ticker", "left").fillna(0, "rows_written")


def summarize_load(status: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`build_load_status` into one row of totals."""
    return status.selectExpr(
        *(
            f"count_if(status = '{outcome}') AS {outcome}"
            for outcome in ("succeeded", "failed", "skipped")
        ),
        "coalesce(sum(rows_written), 0) AS rows_written",
    )


def update_failure_history(
    previous_failures: DataFrame, current_failures: DataFrame
) -> DataFrame:
    """Return every ticker that ever failed, flagged ``failed_before`` and ``failed_now``, even if it later loaded."""
    return (
        previous_failures.selectExpr("ticker", "true AS is_old")
        .union(current_failures.selectExpr("ticker", "false AS is_old"))
        .groupBy("ticker")
        .agg(
            *to_columns(
                "bool_or(is_old) AS failed_before", "bool_or(NOT is_old) AS failed_now"
            )
        )
    )


def apply_forced_reload(
    stored_bars: DataFrame, requested: DataFrame, landed: DataFrame
) -> DataFrame:
    """Return the bars that the store would contain after a forced reload of ``requested``."""
    to_reload = prepare_lookup_table(
        plan_load(requested, landed).where("status = 'succeeded'")
    )
    unchanged_bars = stored_bars.join(to_reload, "ticker", "left_anti")
    return unchanged_bars.select(*BAR_COLUMNS).union(
        get_delivery_bars(landed, to_reload).select(*BAR_COLUMNS)
    )


def count_restatements(landed: DataFrame, stored_bars: DataFrame) -> DataFrame:
    """For each ticker in both inputs, count the dates its latest delivery adds, removes, shares and changes."""
    compare_cols = ("close", "adj_close", "volume")
    struct_fields = ", ".join(f"{nan_to_null(name)} AS {name}" for name in compare_cols)
    latest_bars = get_delivery_bars(landed, get_latest_deliveries(landed))
    new_df = latest_bars.selectExpr(
        "ticker", "date", "batch_id", f"struct({struct_fields}) AS new"
    )
    old_df = stored_bars.selectExpr("ticker", "date", f"struct({struct_fields}) AS old")
    is_matched = "new IS NOT NULL AND old IS NOT NULL"
    return (
        new_df.join(old_df, ["ticker", "date"], "full")
        .groupBy("ticker")
        .agg(
            *to_columns(
                "max(batch_id) AS batch_id",
                "count_if(old IS NULL) AS n_added",
                "count_if(new IS NULL) AS n_removed",
                f"count_if({is_matched}) AS n_common",
                *(
                    f"count_if({is_matched} AND NOT (new.{name} <=> old.{name})) AS n_{name}_changed"
                    for name in compare_cols
                ),
            )
        )
        .where("batch_id IS NOT NULL AND n_removed + n_common > 0")
    )


def approximate_profile(landed: DataFrame, standard_error: float = 0.01) -> DataFrame:
    """Per year, count the landed rows and estimate the distinct tickers and bars with HyperLogLog.

    Only the sketches are shuffled. An estimate depends only on its sketch's registers, so it is unaffected by
    duplicate rows or partitioning.
    """

    def approx_distinct_sql(*columns: str) -> str:
        return f"approx_count_distinct(xxhash64({', '.join(columns)}), {double(standard_error)})"

    return landed.groupBy(*to_columns("year(bar_ts) AS year")).agg(
        *to_columns(
            "count(*) AS n_rows",
            f"{approx_distinct_sql('ticker')} AS approx_tickers",
            f"{approx_distinct_sql('ticker', 'date(bar_ts)')} AS approx_bars",
        )
    )
