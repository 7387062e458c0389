"""Reference DuckDB SQL for the final streaming results, used by the tests to verify the Spark jobs."""

from quantloom.plans.backtests_sql import PORTFOLIO_BACKTEST
from quantloom.plans.features_sql import FEATURE_STORE_BUILD
from quantloom.plans.ingestion_sql import NEWEST_DELIVERIES, number
from quantloom.plans.signals_sql import SCORE_STEPS

STREAM_BAR_UPSERT = f"""
WITH fresh AS ({NEWEST_DELIVERIES})
SELECT * FROM daily_bars ANTI JOIN fresh USING (ticker) UNION ALL BY NAME SELECT * FROM fresh
"""

STREAM_QUALITY_MONITOR = f"""
SELECT batch_id, ticker, count(*) AS n_rows, count(*) - count({number("close")}) AS n_missing_close,
       count(*) FILTER (NOT isnan(close) AND coalesce({number("volume")}, 0) = 0) AS n_no_volume,
       min(bar_ts::DATE) FILTER (NOT isnan(close)) AS first_date,
       max(bar_ts::DATE) FILTER (NOT isnan(close)) AS last_date
FROM (SELECT DISTINCT ON (row_id) * FROM vendor_bars) GROUP BY batch_id, ticker
"""

STREAM_ROLLING_FEATURES = f"""
SELECT ticker, date, simple_ret, vol_20d, sma_200d, mom_252d, rsi_14, bb_pct FROM ({FEATURE_STORE_BUILD})
"""

STREAM_POSITION_STATES = f"""
SELECT ticker, date, if(sign = 0, 'exit_', 'enter_') || if(sign + sign_before = 1, 'long', 'short') AS action,
       z AS score, entry_date
FROM ({SCORE_STEPS}) WHERE sign <> sign_before
"""

STREAM_PORTFOLIO_LEDGER = f"""
SELECT portfolio_id, max(date) AS last_date, count(*) AS n_days, sum(cost) AS total_cost,
       arg_max(equity, date) AS equity, min(drawdown) AS max_dd
FROM (
    SELECT *, equity / max(equity) OVER (PARTITION BY portfolio_id ORDER BY date) - 1 AS drawdown
    FROM ({PORTFOLIO_BACKTEST}) WHERE date <= (SELECT max(date) FROM daily_bars)
)
GROUP BY portfolio_id
"""
