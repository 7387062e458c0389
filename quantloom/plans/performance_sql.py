"""DuckDB reference SQL for the performance queries, used by the tests to verify the Spark plans."""

from quantloom.plans.ingestion_sql import number

NAN = "'NaN'::DOUBLE"
_INFINITY = "'Infinity'::DOUBLE"


def sharpe_sql(ret: str = "ret", periods: str = "252") -> str:
    return f"""
CASE WHEN count({ret}) = 0 THEN {NAN}
     WHEN count({ret}) = 1 OR stddev_samp({ret}) < 1e-12 * greatest(abs(avg({ret})), 1)
         THEN if(avg({ret}) = 0, {NAN}, {_INFINITY})
     ELSE avg({ret}) / stddev_samp({ret}) * sqrt({periods}) END"""


def _equity_curves_sql(returns: str, keys: str) -> str:
    running_window = (
        f"OVER (PARTITION BY {keys} ORDER BY date ROWS UNBOUNDED PRECEDING)"
    )
    return f"""
SELECT *, max(equity) {running_window} AS peak, if(peak = 0, {NAN}, equity / peak - 1) AS drawdown
FROM (SELECT *, product(1 + ret) {running_window} AS equity FROM ({returns}))"""


def metrics_sql(
    returns: str, keys: str, excess: str = "ret", periods: str = "252"
) -> str:
    """Build a query for all metrics grouped by ``keys``; ``returns`` must have ``date`` and ``ret`` columns."""
    return f"""
SELECT {keys}, count(ret) AS n, {sharpe_sql(excess, periods)} AS sharpe,
       CASE WHEN min({excess}) < 0
                THEN avg({excess}) / sqrt(avg({excess} * {excess}) FILTER ({excess} < 0)) * sqrt({periods})
            WHEN avg({excess}) > 0 THEN {_INFINITY} ELSE {NAN} END AS sortino,
       if(n = 0 OR bool_or(peak = 0), {NAN}, min(drawdown)) AS max_dd,
       arg_min(equity, date) AS first_equity, arg_max(equity, date) AS final_equity, min(equity) AS min_equity,
       if(n < 2 OR first_equity <= 0, {NAN}, (final_equity / first_equity) ^ ({periods} / (n - 1)) - 1) AS cagr,
       if(max_dd = 0, {NAN}, cagr / abs(max_dd)) AS calmar
FROM ({_equity_curves_sql(returns, keys)}) GROUP BY {keys}"""


_TRIAL_KEYS = "study_id, trial"
_RETURNS = (
    f"SELECT DISTINCT {_TRIAL_KEYS}, date, {number('ret')} AS ret FROM trial_returns"
)
_NON_NULL_RETURNS = f"SELECT * FROM ({_RETURNS}) WHERE ret IS NOT NULL"

SHARPE_SORTINO = f"SELECT {_TRIAL_KEYS}, n, sharpe, sortino FROM ({metrics_sql(_RETURNS, _TRIAL_KEYS)})"

GROWTH_AND_DRAWDOWN = f"SELECT {_TRIAL_KEYS}, n, max_dd, cagr, calmar FROM ({metrics_sql(_RETURNS, _TRIAL_KEYS)})"

EQUITY_DRAWDOWN_CURVES = f"SELECT * EXCLUDE (ret) FROM ({_equity_curves_sql(_NON_NULL_RETURNS, _TRIAL_KEYS)})"

YEARLY_PERFORMANCE = f"""
SELECT {_TRIAL_KEYS}, year, n, final_equity - 1 AS total_ret, sharpe, cagr, max_dd
FROM ({metrics_sql(f"SELECT *, year(date)::INT AS year FROM ({_NON_NULL_RETURNS})", f"{_TRIAL_KEYS}, year")})
"""
