"""DuckDB reference SQL for the audit queries, used by the tests to verify the Spark plans."""

from quantloom.plans.features_sql import (
    DAILY_RETURNS,
    TICKER_WINDOW,
    bar_features_sql,
    strategy_features_sql,
)
from quantloom.plans.ingestion_sql import MACRO_INGEST
from quantloom.sources.schemas import BAR_COLUMNS

ORDERED_PREVIEW = "SELECT * FROM daily_bars ORDER BY ticker, date LIMIT 5"

_TICKER_DATE_RANGES = """
SELECT ticker, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date FROM daily_bars GROUP BY ticker"""

TICKER_COVERAGE = f"""
SELECT *, n_days >= 4000 AS is_full,
       (SELECT count(DISTINCT date) FROM daily_bars WHERE date BETWEEN first_date AND last_date)
       - n_days AS missing_days
FROM ({_TICKER_DATE_RANGES})
"""


def _top_n_sql(query: str, order_by: str, limit: int) -> str:
    return f"""
SELECT *, row_number() OVER (ORDER BY {order_by}, ticker)::INT AS place FROM ({query}) QUALIFY place <= {limit}"""


SHORTEST_HISTORIES = _top_n_sql(_TICKER_DATE_RANGES, "n_days", 5)

MOST_HALTED = _top_n_sql(
    "SELECT ticker, count(*) AS n_halts FROM daily_bars WHERE volume = 0 GROUP BY ticker",
    "n_halts DESC",
    5,
)

MOST_OUTLIERS = _top_n_sql(
    f"SELECT ticker, count(*) AS n_outliers FROM ({DAILY_RETURNS}) WHERE abs(simple_ret) > 0.5 GROUP BY ticker",
    "n_outliers DESC",
    10,
)

NULL_CENSUS = " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) - count("{name}") AS "nulls",
       coalesce(round_even(100 * "nulls" / nullif(count(*), 0), 4), 0) AS pct
FROM daily_bars""" for name in BAR_COLUMNS)

DATA_QUALITY_AUDIT = f"""
SELECT n_rows, n_tickers, min_date, max_date, full_tickers, n_tickers - full_tickers AS partial_tickers,
       n_rows / nullif(n_tickers, 0) AS mean_days, null_cells,
       zero_volume_rows, 100 * zero_volume_rows / nullif(n_rows, 0) AS zero_volume_pct,
       n_returns, outlier_rows, 100 * outlier_rows / nullif(n_returns, 0) AS outlier_pct,
       macro_rows, macro_min_date, macro_max_date
FROM (
    SELECT count(*) AS n_rows, count(DISTINCT ticker) AS n_tickers, min(date) AS min_date, max(date) AS max_date,
           count(*) FILTER (volume = 0) AS zero_volume_rows, count(simple_ret) AS n_returns,
           count(*) FILTER (abs(simple_ret) > 0.5) AS outlier_rows
    FROM ({bar_features_sql("volume, simple_ret")})
)
POSITIONAL JOIN (SELECT count(*) AS full_tickers FROM ({_TICKER_DATE_RANGES}) WHERE n_days >= 4000)
POSITIONAL JOIN (SELECT sum("nulls")::BIGINT AS null_cells FROM ({NULL_CENSUS}))
POSITIONAL JOIN (
    SELECT count(*) AS macro_rows, min(date) AS macro_min_date, max(date) AS macro_max_date FROM ({MACRO_INGEST})
)
"""

_VALID_ADJ_CLOSE = "CASE WHEN adj_close > 0 AND NOT isnan(adj_close) THEN adj_close END"

SPLIT_DETECTION = f"""
SELECT *, CASE WHEN adj_ret IS NULL THEN 'unknown' WHEN abs(adj_ret) > 0.5 THEN 'price_move' ELSE 'split' END AS cause
FROM ({bar_features_sql(f"simple_ret, {_VALID_ADJ_CLOSE} / lag({_VALID_ADJ_CLOSE}) OVER ({TICKER_WINDOW}) - 1 AS adj_ret")})
WHERE abs(simple_ret) > 0.5
"""

FEATURE_BOUNDS_CHECK = f"""
SELECT ticker, count(*) AS n_rows,
       count(*) FILTER (rsi_14 < 0 OR rsi_14 > 100) AS rsi_out_of_bounds,
       count(*) FILTER (abs(mom_252d) >= 5) AS mom_implausible,
       min(date) FILTER (rsi_14 < 0 OR rsi_14 > 100 OR abs(mom_252d) >= 5) AS first_bad_date,
       rsi_out_of_bounds + mom_implausible = 0 AS passed
FROM ({strategy_features_sql()}) GROUP BY ticker
"""
