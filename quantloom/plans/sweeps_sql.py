"""Reference DuckDB SQL for the sweep queries, used by the tests to verify the Spark plans."""

from itertools import product

from quantloom.plans.backtests_sql import EQUAL_WEIGHT_BENCHMARK, backtest_ctes
from quantloom.plans.ingestion_sql import MACRO_INGEST
from quantloom.plans.performance_sql import metrics_sql

_SIDES = ("long_short", "long_only")
_LOOKBACKS = ("mom_63d", "mom_126d", "mom_252d")
_METRIC_COLUMNS = "sharpe, sortino, max_dd, calmar, cagr, turnover"


def _parameter_grid_sql(prefix: str, **axes: tuple) -> str:
    def to_sql_literal(value: object) -> str:
        return f"{value}::DOUBLE" if isinstance(value, float) else repr(value)

    rows = (
        (f"{prefix}_{index:03d}", *params)
        for index, params in enumerate(product(*axes.values()))
    )
    values_sql = ", ".join(f"({', '.join(map(to_sql_literal, row))})" for row in rows)
    return f"SELECT * FROM (VALUES {values_sql}) AS grid(config_id, {', '.join(axes)})"


def _reversion_grid_sql(prefix: str, scope: str) -> str:
    return _parameter_grid_sql(
        prefix,
        strategy=("mean_reversion",),
        scope=(scope,),
        z_col=("bb_pct",),
        entry_z=(1.0, 1.5, 2.0),
        exit_z=(0.0, 0.5),
        max_holding_days=(5, 10, 20),
    )


_MOMENTUM_GRID = _parameter_grid_sql(
    "mom",
    strategy=("momentum",),
    side=("long_short",),
    lookback_col=_LOOKBACKS,
    top_pct=(0.1, 0.2, 0.3),
    rebalance_days=(5, 21, 63),
)
_EXTENDED_GRID = _parameter_grid_sql(
    "lo",
    side=_SIDES,
    lookback_col=_LOOKBACKS,
    top_pct=(0.05, 0.1, 0.15, 0.2, 0.3),
    rebalance_days=(5, 10, 21, 42, 63, 126),
)

WITH_BASELINE = backtest_ctes(_MOMENTUM_GRID, _reversion_grid_sql("mr", "pooled"))
WITH_EXTENDED = backtest_ctes(_EXTENDED_GRID)
ORDER_BY_SHARPE = "ORDER BY round(sharpe, 8) DESC, config_id"

_MARKET_METRICS = metrics_sql(
    f"SELECT 'market' AS name, date, net_ret AS ret FROM ({EQUAL_WEIGHT_BENCHMARK})",
    "name",
)

BASELINE_SWEEP = f"""
{WITH_BASELINE}
SELECT config_id, strategy, lookback_col, top_pct, rebalance_days, {_METRIC_COLUMNS}, n_position_rows, error,
       z_col, entry_z, exit_z, max_holding_days
FROM results
"""

SIDE_SWEEP = f"""
{WITH_EXTENDED} SELECT config_id, side, lookback_col, top_pct, rebalance_days, {_METRIC_COLUMNS}, error FROM results"""

_LARGE_GRID = f"""
SELECT row_number() OVER (ORDER BY side, lookback_col, top_percent, rebalance_days) AS config_id,
       *, top_percent / 100 AS top_pct
FROM (SELECT *, unnest(range(3, 127, 3))::INT AS rebalance_days
FROM (SELECT *, unnest(range(1, 41))::INT AS top_percent
FROM (SELECT *, unnest({list(_LOOKBACKS)}) AS lookback_col
FROM (SELECT unnest({list(_SIDES)}) AS side))))"""

LARGE_GRID_SWEEP = f"""
{backtest_ctes(_LARGE_GRID)} SELECT side, lookback_col, top_percent, rebalance_days, {_METRIC_COLUMNS} FROM results"""

_MOMENTUM_REQUESTS = f"""
SELECT config_id, side, lookback_col, top_pct, rebalance_days FROM sweep_configs
WHERE strategy = 'momentum' AND side IN {_SIDES} AND lookback_col IN {_LOOKBACKS}
  AND top_pct BETWEEN 0 AND 1 AND rebalance_days >= 1"""
_REVERSION_REQUESTS = """
SELECT config_id, z_col, entry_z, exit_z, max_holding_days, 'pooled' AS scope FROM sweep_configs
WHERE strategy = 'mean_reversion' AND z_col IN ('bb_pct', 'rsi_14')
  AND NOT isnan(entry_z + exit_z + max_holding_days)"""

# Covers all custom_sweep output except the error message text.
CUSTOM_SWEEP_METRICS = f"""
{backtest_ctes(_MOMENTUM_REQUESTS, _REVERSION_REQUESTS)}
SELECT config_id, n IS NOT NULL AS valid, {_METRIC_COLUMNS}, n_position_rows
FROM (SELECT config_id FROM sweep_configs) LEFT JOIN results USING (config_id)
"""

ZSCORE_SCOPE_COMPARISON = f"""
{backtest_ctes(reversion=f"{_reversion_grid_sql('pooled_mr', 'pooled')} UNION ALL {_reversion_grid_sql('date_mr', 'date')}")}
SELECT right(config_id, 6) AS config_id, scope, sharpe, cagr, max_dd, turnover, n_position_rows FROM results
"""

STRATEGY_COMPARISON = f"""
{WITH_BASELINE}
SELECT strategy, count(*) AS n_configs, count(*) FILTER (isfinite(sharpe)) AS n_scored,
       first(config_id {ORDER_BY_SHARPE}) FILTER (isfinite(sharpe)) AS best_config_id,
       first(sharpe {ORDER_BY_SHARPE}) FILTER (isfinite(sharpe)) AS best_sharpe,
       avg(sharpe) FILTER (isfinite(sharpe)) AS mean_sharpe, avg(turnover) FILTER (isfinite(sharpe)) AS mean_turnover
FROM results GROUP BY strategy
"""

PARAMETER_SENSITIVITY = f"""
{WITH_EXTENDED}
SELECT side, top_pct, rebalance_days, count(scored) AS n_scored, avg(scored) AS mean_sharpe, min(scored) AS min_sharpe,
       max(scored) AS max_sharpe, avg(turnover) FILTER (scored IS NOT NULL) AS mean_turnover
FROM (SELECT *, if(isfinite(sharpe), sharpe, NULL) AS scored FROM results) GROUP BY ALL
"""

WINNER_VS_BENCHMARK = f"""
{WITH_EXTENDED},
best AS (SELECT * FROM results WHERE NOT isnan(sharpe) {ORDER_BY_SHARPE} LIMIT 1)
SELECT metric, config_id AS winner_id, round(own, 4) AS winner, round(other, 4) AS benchmark,
       round(own - other, 4) AS delta
FROM (FROM best UNPIVOT (own FOR metric IN (sharpe, sortino, cagr, max_dd, calmar)))
JOIN (FROM ({_MARKET_METRICS}) UNPIVOT (other FOR metric IN (sharpe, sortino, cagr, max_dd, calmar))) USING (metric)
"""

DOMINANT_CONFIGS = f"""
{WITH_EXTENDED}
SELECT config_id, side, r.sharpe, r.max_dd, m.sharpe AS bench_sharpe, m.max_dd AS bench_max_dd
FROM results AS r JOIN ({_MARKET_METRICS}) AS m ON r.sharpe > m.sharpe AND r.max_dd > m.max_dd
WHERE NOT isnan(r.sharpe) AND NOT isnan(r.max_dd)
"""

EXCESS_RETURN_REPORT = f"""
{WITH_BASELINE},
cash AS (SELECT coalesce(avg(fedfunds), 0) / 100 FROM ({MACRO_INGEST}) SEMI JOIN daily_bars USING (date)),
period_returns AS (
    SELECT config_id, frequency, ann, date_trunc(unit, date) AS date, product(1 + net_ret) - 1 AS ret
    FROM (SELECT *, unnest(['daily', 'weekly', 'monthly']) AS frequency, unnest(['day', 'week', 'month']) AS unit,
                 unnest([252, 52, 12]) AS ann FROM ledgers)
    GROUP BY config_id, frequency, ann, date_trunc(unit, date)
),
beside_cash AS (SELECT *, (FROM cash) AS rf FROM period_returns)
SELECT config_id, frequency, n AS n_periods, rf, sharpe, sortino, cagr, max_dd, calmar
FROM ({metrics_sql("FROM beside_cash", "config_id, frequency, ann, rf", "(ret - rf / ann)", "ann")})
"""
