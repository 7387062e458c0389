"""DuckDB reference SQL for the cost and capacity queries, used by the tests to verify the Spark plans."""

from quantloom.plans.backtests_sql import PORTFOLIO_POSITION_CHANGES, backtest_ctes
from quantloom.plans.features_sql import TICKER_WINDOW, strategy_features_sql
from quantloom.plans.ingestion_sql import number
from quantloom.plans.performance_sql import metrics_sql, sharpe_sql
from quantloom.plans.signals_sql import LONG_ONLY_CONFIG
from quantloom.plans.sweeps_sql import ORDER_BY_SHARPE, WITH_BASELINE, WITH_EXTENDED

_REGIME_RETURNS = f"""
SELECT config_id, regime, date,
       (gross_ret - turnover * coalesce({number("cost_bps")}, 0) / 10000
                  - borrowed * coalesce({number("borrow_bps")}, 0) / 10000 / 252)
       * (1 - coalesce({number("tax_rate")}, 0)) AS ret
FROM (SELECT *, unnest((SELECT list(config_id) FROM configs)) AS config_id FROM cost_regimes)
JOIN ledgers USING (config_id)"""

COST_SENSITIVITY = f"""
{WITH_BASELINE} SELECT config_id, regime, sharpe, cagr, max_dd FROM ({metrics_sql(_REGIME_RETURNS, "config_id, regime")})
"""

BORROW_COST = f"""
{WITH_EXTENDED},
best AS (SELECT config_id, sharpe FROM results WHERE side = 'long_short' AND NOT isnan(sharpe) {ORDER_BY_SHARPE} LIMIT 1)
SELECT config_id, sum(fee) AS total_fee, any_value(sharpe) AS sharpe_before, {sharpe_sql()} AS sharpe_after
FROM (SELECT *, borrowed * 50 / 10000 / 252 AS fee, net_ret - fee AS ret FROM best JOIN ledgers USING (config_id))
GROUP BY config_id
"""

PRICE_BASIS_COMPARISON = " UNION ALL ".join(f"""(
{backtest_ctes(LONG_ONLY_CONFIG, features=strategy_features_sql(price=basis))}
SELECT '{basis}' AS basis, (SELECT count(*) FROM panel WHERE abs(simple_ret) > 0.5) AS n_outliers,
       sharpe, cagr, max_dd, 1e6 * final_equity AS final_value
FROM results)""" for basis in ("close", "adj_close"))

_TRADED_VALUE = f"""
SELECT ticker, date, avg(close * volume) OVER ({TICKER_WINDOW} ROWS 19 PRECEDING) AS adv FROM daily_bars QUALIFY adv > 0"""

TRADE_PARTICIPATION = f"""
SELECT portfolio_id, count(*) AS n_trades, count(*) - count(adv) AS n_without_adv,
       median(traded * 1e9 / adv) AS median_participation, max(traded * 1e9 / adv) AS max_participation
FROM ({PORTFOLIO_POSITION_CHANGES}) LEFT JOIN ({_TRADED_VALUE}) USING (ticker, date) WHERE traded > 0 GROUP BY portfolio_id
"""

_FUND_SIZES = "unnest([1e6, 1e7, 1e8, 1e9]::DOUBLE[])"

_WITH_TRADING_DAYS = f"""
{backtest_ctes(LONG_ONLY_CONFIG)},
trading_days AS MATERIALIZED (
    SELECT date, gross_ret, trades, row_number() OVER (ORDER BY date) AS step
    FROM ledgers LEFT JOIN (
        SELECT date, list({{'traded': traded, 'adv': adv}}) AS trades
        FROM moves LEFT JOIN ({_TRADED_VALUE}) USING (ticker, date) WHERE traded > 0 GROUP BY date
    ) USING (date)
)"""


def _market_impact_sql(fund_size: str) -> str:
    cost_rate = (
        f"(1 + 100 * least(coalesce(t.traded * {fund_size} / t.adv, 1), 1)) / 10000"
    )
    return f"coalesce(list_sum([t.traded * {cost_rate} FOR t IN trades]), 0)"


_RETURNS_BY_AUM = f"""
SELECT aum, date, gross_ret - {_market_impact_sql('aum')} AS ret FROM (SELECT *, {_FUND_SIZES} AS aum FROM trading_days)"""

CAPACITY_SWEEP = f"""
{_WITH_TRADING_DAYS}
SELECT aum, sharpe, cagr, max_dd, aum * final_equity AS final_value, min_equity <= 0 AS wiped
FROM ({metrics_sql(_RETURNS_BY_AUM, "aum")})
"""

CAPACITY_COMPOUNDING = f"""
{_WITH_TRADING_DAYS}
SELECT aum, date, cost, capital FROM (
    WITH RECURSIVE fund AS (
        SELECT aum, step, date, 0::DOUBLE AS cost, aum AS capital
        FROM (SELECT *, {_FUND_SIZES} AS aum FROM trading_days WHERE step = 1)
        UNION ALL
        SELECT aum, today.step, today.date, if(capital = 0, 0, {_market_impact_sql("capital")}),
               greatest(capital * (1 + gross_ret - {_market_impact_sql("capital")}), 0)
        FROM fund JOIN trading_days AS today ON today.step = fund.step + 1
    )
    FROM fund
)
"""
