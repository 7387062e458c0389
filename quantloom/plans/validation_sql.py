"""Reference DuckDB SQL for the walk-forward queries, used by the tests to verify the Spark plans."""

from quantloom.plans.backtests_sql import EQUAL_WEIGHT_BENCHMARK, ledger_sql
from quantloom.plans.ingestion_sql import MACRO_INGEST
from quantloom.plans.performance_sql import metrics_sql, sharpe_sql
from quantloom.plans.sweeps_sql import ORDER_BY_SHARPE, WITH_EXTENDED

_WITH_WINNERS = f"""
{WITH_EXTENDED},
test_years AS (SELECT DISTINCT year(date)::INT AS oos_year FROM daily_bars WHERE year(date) BETWEEN 2014 AND 2025),
training AS (
    SELECT oos_year, config_id, {sharpe_sql()} AS sharpe, count(*) AS train_days
    FROM (SELECT config_id, date, net_ret AS ret FROM ledgers) JOIN test_years ON year(date) < oos_year
    GROUP BY oos_year, config_id
),
winners AS (
    SELECT oos_year, config_id AS winner_id, sharpe AS train_sharpe, train_days,
           count(*) OVER (PARTITION BY oos_year) AS n_candidates
    FROM training WHERE NOT isnan(sharpe) QUALIFY row_number() OVER (PARTITION BY oos_year {ORDER_BY_SHARPE}) = 1
),
chained AS (
    SELECT date, oos_year, winner_id, gross_ret, turnover, ledgers.net_ret, market.net_ret AS bench_ret
    FROM winners JOIN ledgers ON config_id = winner_id AND year(date) = oos_year
    JOIN ({EQUAL_WEIGHT_BENCHMARK}) AS market USING (date)
)"""

WALK_FORWARD_SELECT = f"{_WITH_WINNERS} SELECT * FROM winners"

WALK_FORWARD_LEDGER = f"""
{_WITH_WINNERS}
SELECT * EXCLUDE (bench_ret), 1e6 * product(1 + net_ret) OVER so_far AS capital,
       1e6 * product(1 + bench_ret) OVER so_far AS bench_capital
FROM chained WINDOW so_far AS (ORDER BY date ROWS UNBOUNDED PRECEDING)
"""

WALK_FORWARD_YEARS = f"""
{_WITH_WINNERS}
SELECT oos_year, winner_id, side, lookback_col, top_pct, rebalance_days, own.sharpe AS oos_sharpe, own.cagr AS oos_cagr,
       own.max_dd AS oos_max_dd, market.sharpe AS bench_sharpe, market.cagr AS bench_cagr
FROM winners JOIN configs ON config_id = winner_id
JOIN ({metrics_sql("SELECT oos_year, date, net_ret AS ret FROM chained", "oos_year")}) AS own USING (oos_year)
JOIN ({metrics_sql("SELECT oos_year, date, bench_ret AS ret FROM chained", "oos_year")}) AS market USING (oos_year)
"""

_FRICTION_LAYER_RETURNS = """
SELECT 'L0' AS layer, date, gross_ret - turnover * 5 / 10000 AS ret FROM chained
UNION ALL SELECT 'L1', date, gross_ret - turnover * 10 / 10000 FROM chained
UNION ALL SELECT 'L2', date, (gross_ret - turnover * 10 / 10000) * 0.65 FROM chained"""

FRICTION_LADDER = f"""
{_WITH_WINNERS}
SELECT layer, sharpe, cagr, max_dd, 1e6 * final_equity AS final_value,
       final_equity / nullif(max(final_equity) FILTER (layer = 'L0') OVER (), 0) - 1 AS haircut
FROM ({metrics_sql(_FRICTION_LAYER_RETURNS, "layer")})
"""

_REGIME_SWITCHING_LEDGER = ledger_sql(
    "FROM switched", "SELECT 1 AS fund, date FROM regimes", "fund", "FROM panel"
)

REGIME_SWITCHING_BACKTEST = f"""
{WITH_EXTENDED},
regimes AS MATERIALIZED (
    SELECT *, lag(regime) OVER (ORDER BY date) AS regime_before
    FROM (SELECT date, if(vixcls > 20, 'stressed', 'calm') AS regime
          FROM (SELECT DISTINCT date FROM daily_bars) LEFT JOIN ({MACRO_INGEST}) USING (date))
),
training AS (
    SELECT oos_year, regime_before AS trained_on, config_id, {sharpe_sql("net_ret")} AS sharpe
    FROM ledgers JOIN regimes USING (date) JOIN range(2014, 2026) AS years(oos_year) ON year(date) < oos_year
    GROUP BY oos_year, regime_before, config_id
),
choices AS MATERIALIZED (
    SELECT date, regime, config_id
    FROM regimes LEFT JOIN (
        FROM training WHERE NOT isnan(sharpe)
        QUALIFY row_number() OVER (PARTITION BY oos_year, trained_on {ORDER_BY_SHARPE}) = 1
    ) ON oos_year = year(date) AND trained_on = regime
    WHERE year(date) BETWEEN 2014 AND 2025
),
switched AS (SELECT 1 AS fund, date, ticker, weight FROM choices JOIN weights USING (date, config_id))
SELECT date, regime, config_id AS winner_id, gross_ret, turnover, net_ret, 1e6 * equity AS capital
FROM choices JOIN ({_REGIME_SWITCHING_LEDGER}) USING (date)
"""
