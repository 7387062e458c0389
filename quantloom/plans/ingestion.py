"""Ingestion of index constituents, raw vendor bars and macroeconomic observations into the storage layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quantloom.jobs.macro import build_macro, read_macro
from quantloom.jobs.price_versions import build_versions, read_versions
from quantloom.jobs.prices import load_prices, report_rejections
from quantloom.jobs.research import Workspace, run_research
from quantloom.jobs.universe import build_universe, read_universe
from quantloom.operators import deliveries, macro, universe
from quantloom.operators.price_versions import known_at
from quantloom.plans import standard
from quantloom.runtime import checkpointed, create_scratch_dir
from quantloom.sources import ticker_files
from quantloom.sources.price_store import in_few_tasks, read_prices, replace_histories
from quantloom.sources.schemas import BAR_COLUMNS
from quantloom.sources.tables import read_table, table_path


def universe_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ticker list and sector file from the constituents table, and return the sector file's rows."""
    workspace = Workspace.at(create_scratch_dir(spark, "universe"))
    build_universe(
        spark,
        table_path(data_dir, "constituents"),
        workspace.tickers,
        workspace.sectors,
    )
    return read_universe(spark, workspace.sectors)


def universe_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tickers and sectors in the cleaned constituent list."""
    return universe.universe_profile(standard.universe(spark, data_dir))


def batch_unpivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the vendor's wide multi-ticker frames to one row per batch, day and ticker."""
    return deliveries.unpivot_frames(read_table(spark, data_dir, "batch_frames"))


def tidy_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid deliveries cast to the price store's types, and save and log the rejected ones."""
    vendor_bars = standard.read_vendor_bars(spark, data_dir)
    report_rejections(
        deliveries.get_rejected_deliveries(vendor_bars),
        create_scratch_dir(spark, "rejections"),
    )
    return deliveries.clean_deliveries(vendor_bars)


def rejected_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deliveries that lack a required column or have no close prices, for follow-up with the vendor."""
    return deliveries.get_rejected_deliveries(
        standard.read_vendor_bars(spark, data_dir)
    )


def pending_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested tickers that an incremental load still has to fetch."""
    return deliveries.pending_tickers(
        standard.requested(spark, data_dir), standard.bars(spark, data_dir)
    )


def missing_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested tickers that would fail a forced reload, whether or not they are already stored."""
    return deliveries.find_missing_tickers(
        standard.requested(spark, data_dir), standard.read_vendor_bars(spark, data_dir)
    )


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incremental load status and failure reason for each requested ticker."""
    plan = _plan_incremental_load(spark, data_dir)
    return deliveries.build_load_status(
        plan,
        deliveries.get_delivery_bars(standard.read_vendor_bars(spark, data_dir), plan),
    )


def ingest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the succeeded, failed and skipped tickers and the rows written by an incremental load."""
    return deliveries.summarize_load(ingest_status(spark, data_dir))


def failure_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge an incremental load's failures into the failure list, flagging previous and current failures."""
    workspace = Workspace.at(create_scratch_dir(spark, "failures"))
    ticker_files.write_lines(
        read_table(spark, data_dir, "failed_lines"), workspace.failures
    )
    failed = _plan_incremental_load(spark, data_dir).where("status = 'failed'")
    history = checkpointed(
        deliveries.update_failure_history(
            ticker_files.read_failures(spark, workspace.failures), failed
        )
    )
    ticker_files.merge_failures(history.where("failed_now"), workspace.failures)
    return history


def bar_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the requested tickers that are not yet stored, and return the updated price store."""
    return _load_price_store(spark, data_dir, force=False)


def bar_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite each requested ticker's history with its latest valid delivery, and return the price store."""
    return _load_price_store(spark, data_dir, force=True)


def vendor_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bars that a forced reload would add, remove or change for each ticker."""
    return deliveries.count_restatements(
        standard.read_vendor_bars(spark, data_dir), standard.bars(spark, data_dir)
    )


def point_in_time_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each bar with its validity interval (SCD Type 2)."""
    versions_path = f"{create_scratch_dir(spark, 'versions')}/table"
    build_versions(
        spark,
        table_path(data_dir, "daily_bars"),
        table_path(data_dir, "vendor_bars"),
        versions_path,
    )
    return read_versions(spark, versions_path)


def prices_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's history as of each of its fetch times, including fetches that were rejected."""
    fetch_times = (
        standard.read_vendor_bars(spark, data_dir)
        .selectExpr("ticker", "fetched_at AS known_at")
        .distinct()
    )
    return known_at(point_in_time_prices(spark, data_dir), fetch_times).select(
        "known_at", *BAR_COLUMNS, "version"
    )


def approx_delivery_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw vendor row count and approximate distinct ticker and bar counts per year."""
    return deliveries.approximate_profile(standard.read_vendor_bars(spark, data_dir))


def macro_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the forward-filled daily table of the five macroeconomic series."""
    workspace = Workspace.at(create_scratch_dir(spark, "macro"))
    build_macro(
        spark, table_path(data_dir, "macro_obs"), workspace.macro, standard.RUN_DATE
    )
    return read_macro(spark, workspace.macro)


def bars_with_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each close price with the macroeconomic values as of its date."""
    closes = standard.bars(spark, data_dir).select("ticker", "date", "close")
    return macro.with_macro(closes, standard.read_daily_macro(spark, data_dir))


def research_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages from universe build to baseline sweep, and return the top five with deflated Sharpe ratios."""
    root = _restore_workspace(spark, data_dir)
    input_paths = (
        table_path(data_dir, name)
        for name in ("constituents", "vendor_bars", "macro_obs")
    )
    return run_research(spark, *input_paths, root, standard.RUN_DATE)


def _plan_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    requested = standard.requested(spark, data_dir)
    vendor_bars = standard.read_vendor_bars(spark, data_dir)
    return checkpointed(
        deliveries.plan_load(requested, vendor_bars, standard.bars(spark, data_dir))
    )


def _restore_workspace(spark: SparkSession, data_dir: str) -> str:
    """Create a workspace seeded with the price store and failure list from earlier loads, and return its root."""
    root = create_scratch_dir(spark, "workspace")
    workspace = Workspace.at(root)
    replace_histories(standard.bars(spark, data_dir), workspace.prices)
    ticker_files.write_lines(
        read_table(spark, data_dir, "failed_lines"), workspace.failures
    )
    return root


def _load_price_store(spark: SparkSession, data_dir: str, force: bool) -> DataFrame:
    workspace = Workspace.at(_restore_workspace(spark, data_dir))
    ticker_files.write_lines(
        read_table(spark, data_dir, "ticker_lines"), workspace.tickers
    )
    load_prices(
        spark,
        workspace.tickers,
        table_path(data_dir, "vendor_bars"),
        workspace.prices,
        workspace.failures,
        force,
    )
    return in_few_tasks(read_prices(spark, workspace.prices).select(*BAR_COLUMNS))
