"""DuckDB SQL reference implementations of the backtest queries, used by the tests to validate the Spark plans."""

from quantloom.plans.features_sql import (
    DAILY_RETURNS,
    ROLLING_VOLATILITY,
    strategy_features_sql,
)
from quantloom.plans.ingestion_sql import UNIVERSE_BUILD, number
from quantloom.plans.performance_sql import NAN, metrics_sql
from quantloom.plans.signals_sql import (
    BAND_CONFIG,
    LONG_SHORT_CONFIG,
    momentum_weights_of,
    reversion_weights_of,
    rebalance_schedule_sql,
)

DEDUPE_PANEL = f"""
SELECT portfolio_id, date, ticker, coalesce({number("weight")}, 0) AS weight, count(*) OVER repeats - 1 AS n_repeats
FROM target_weights WINDOW repeats AS (PARTITION BY portfolio_id, date, ticker)
QUALIFY row_id = min(row_id) OVER repeats
"""

_PRICED_WEIGHTS = f"SELECT * FROM ({DEDUPE_PANEL}) SEMI JOIN daily_bars USING (ticker)"

COMMON_TICKERS = f"SELECT DISTINCT portfolio_id, ticker FROM ({_PRICED_WEIGHTS})"


def _all_market_dates_sql(key_table: str, key: str, market: str) -> str:
    return f"""
SELECT {key}, unnest((SELECT list(DISTINCT date) FROM ({market}))) AS date FROM (SELECT DISTINCT {key} FROM {key_table})"""


_PORTFOLIO_DATES = f"""
SELECT portfolio_id, date FROM target_weights
UNION {_all_market_dates_sql("target_weights", "portfolio_id", "FROM daily_bars")}"""

UNION_CALENDAR = f"""
SELECT *
FROM (SELECT *, lead(date) OVER (PARTITION BY portfolio_id ORDER BY date) AS next_date FROM ({_PORTFOLIO_DATES}))
SEMI JOIN target_weights USING (portfolio_id, date)
"""


def _position_changes_sql(weights: str, dates: str, key: str) -> str:
    return f"""
WITH days AS MATERIALIZED (
    SELECT {key}, date, row_number() OVER (PARTITION BY {key} ORDER BY date) AS step FROM ({dates})
),
positions AS MATERIALIZED (SELECT {key}, step, ticker, weight FROM ({weights}) JOIN days USING ({key}, date))
SELECT {key}, date, ticker, coalesce(held, 0) AS held, coalesce(weight, 0) AS weight,
       if(step = 1, 0, abs(coalesce(weight, 0) - coalesce(held, 0))) AS traded
FROM (
    SELECT * FROM positions
    FULL JOIN (SELECT {key}, step + 1 AS step, ticker, weight AS held FROM positions) USING ({key}, step, ticker)
) JOIN days USING ({key}, step)"""


def ledger_sql(weights: str, dates: str, key: str, market: str) -> str:
    return f"""
SELECT *, product(1 + net_ret) OVER (PARTITION BY {key} ORDER BY date ROWS UNBOUNDED PRECEDING) AS equity
FROM (
    SELECT {key}, date, coalesce(sum(held * simple_ret), 0) AS gross_ret, coalesce(sum(traded), 0) AS turnover,
           turnover * 5 / 10000 AS cost, gross_ret - cost AS net_ret,
           coalesce(sum(-held) FILTER (held < 0), 0) AS borrowed
    FROM ({dates}) LEFT JOIN ({_position_changes_sql(weights, dates, key)}) USING ({key}, date)
    LEFT JOIN ({market}) USING (ticker, date)
    GROUP BY {key}, date
)"""


def _average_turnover_sql(weights: str, key: str) -> str:
    return f"""
SELECT {key}, count(DISTINCT date) AS n_dates, sum(traded) / n_dates AS turnover
FROM ({_position_changes_sql(weights, f"SELECT DISTINCT {key}, date FROM ({weights})", key)}) GROUP BY {key}"""


PORTFOLIO_POSITION_CHANGES = _position_changes_sql(
    _PRICED_WEIGHTS, _PORTFOLIO_DATES, "portfolio_id"
)

PORTFOLIO_BACKTEST = f"""
SELECT * EXCLUDE (borrowed) FROM ({ledger_sql(_PRICED_WEIGHTS, _PORTFOLIO_DATES, "portfolio_id", DAILY_RETURNS)})
"""

AVERAGE_TURNOVER = _average_turnover_sql(DEDUPE_PANEL, "portfolio_id")

PORTFOLIO_EXPOSURE = f"""
SELECT portfolio_id, date, count(*) FILTER (weight > 0) AS n_long, count(*) FILTER (weight < 0) AS n_short,
       sum(n_repeats)::BIGINT AS n_repeats,
       coalesce(sum(weight) FILTER (weight > 0), 0) AS long_exposure,
       coalesce(sum(-weight) FILTER (weight < 0), 0) AS short_exposure,
       coalesce(sum(abs(weight)) FILTER (ticker NOT IN (SELECT ticker FROM daily_bars)), 0) AS unpriced_exposure
FROM ({DEDUPE_PANEL}) GROUP BY portfolio_id, date
"""

SECTOR_ATTRIBUTION = f"""
SELECT portfolio_id, sector, coalesce(sum(held * simple_ret), 0) AS gross_ret, sum(traded) AS turnover,
       turnover * 5 / 10000 AS cost
FROM ({PORTFOLIO_POSITION_CHANGES}) LEFT JOIN ({DAILY_RETURNS}) USING (ticker, date) LEFT JOIN ({UNIVERSE_BUILD}) USING (ticker)
GROUP BY portfolio_id, sector HAVING bool_or(weight <> 0)
"""

EQUAL_WEIGHT_BENCHMARK = f"""
SELECT *, product(1 + net_ret) OVER (ORDER BY date ROWS UNBOUNDED PRECEDING) AS equity
FROM (SELECT date, count(simple_ret) AS n_returns, coalesce(avg(simple_ret), 0) AS net_ret
      FROM ({DAILY_RETURNS}) GROUP BY date)
"""


def backtest_ctes(
    momentum: str | None = None,
    reversion: str | None = None,
    features: str = strategy_features_sql(),
) -> str:
    """Build a ``WITH`` clause that materializes every position of the given configurations.

    It defines the CTEs ``configs``, ``weights``, ``moves``, ``ledgers`` and ``results``.
    """
    families = [(momentum, momentum_weights_of), (reversion, reversion_weights_of)]
    configs = " UNION ALL BY NAME ".join(
        f"({config_sql})" for config_sql, _ in families if config_sql
    )
    weights = " UNION ALL ".join(
        f"({weights_fn(config_sql, 'FROM panel')})"
        for config_sql, weights_fn in families
        if config_sql
    )
    return f"""
WITH panel AS MATERIALIZED ({features}),
configs AS MATERIALIZED ({configs}),
weights AS MATERIALIZED ({weights}),
config_dates AS MATERIALIZED ({_all_market_dates_sql("configs", "config_id", "FROM panel")}),
moves AS ({_position_changes_sql("FROM weights", "FROM config_dates", "config_id")}),
ledgers AS ({ledger_sql("FROM weights", "FROM config_dates", "config_id", "FROM panel")}),
results AS (
    SELECT * REPLACE (coalesce(turnover, {NAN}) AS turnover, coalesce(n_position_rows, 0) AS n_position_rows),
           NULL::VARCHAR AS error
    FROM configs
    JOIN ({metrics_sql("SELECT config_id, date, net_ret AS ret FROM ledgers", "config_id")}) USING (config_id)
    LEFT JOIN ({_average_turnover_sql("FROM weights", "config_id")}) USING (config_id)
    LEFT JOIN (SELECT config_id, count(*) AS n_position_rows FROM weights GROUP BY config_id) USING (config_id)
)"""


_LEDGER_ROWS = "SELECT date, gross_ret, turnover, cost, net_ret, equity FROM ledgers"

MOMENTUM_BACKTEST = f"{backtest_ctes(momentum=LONG_SHORT_CONFIG)} {_LEDGER_ROWS}"

MEAN_REVERSION_BACKTEST = f"{backtest_ctes(reversion=BAND_CONFIG)} {_LEDGER_ROWS}"

SINGLE_BACKTEST_REPORT = f"""
{backtest_ctes(LONG_SHORT_CONFIG, BAND_CONFIG)}
SELECT config_id AS strategy, n AS n_days, sharpe, sortino, max_dd, calmar, cagr, turnover, final_equity FROM results
"""

RISK_CONTROLLED_BACKTEST = f"""
WITH signals AS MATERIALIZED (
    SELECT 'mom_126d' AS signal, ticker, date, round(mom_126d, 8) AS x FROM ({strategy_features_sql()}) WHERE NOT isnan(x)
),
schedule AS MATERIALIZED ({rebalance_schedule_sql(LONG_SHORT_CONFIG, "FROM signals")}),
placed AS (
    SELECT book_date, sector, ticker, vol_60d, (count(*) OVER peers - 1) // 10 + 1 AS k,
           rank() OVER (peers ORDER BY x DESC) AS from_top, rank() OVER (peers ORDER BY x) AS from_bottom
    FROM schedule JOIN signals USING (date) JOIN ({ROLLING_VOLATILITY}) USING (ticker, date)
    LEFT JOIN ({UNIVERSE_BUILD}) USING (ticker)
    WHERE date = book_date AND vol_60d > 1e-6 WINDOW peers AS (PARTITION BY book_date, sector)
),
shares AS (
    SELECT *, side / vol_60d / sum(1 / vol_60d) OVER (PARTITION BY book_date, sector, side) AS share
    FROM (SELECT *, (from_top <= k)::INT - (from_bottom <= k)::INT AS side FROM placed) WHERE side <> 0
    QUALIFY count(DISTINCT side) OVER (PARTITION BY book_date, sector) = 2
),
uncapped AS (SELECT *, share / count(DISTINCT [sector]) OVER (PARTITION BY book_date) AS wanted FROM shares),
books AS (
    SELECT book_date, ticker, wanted * least(1, 0.05 / max(abs(wanted)) OVER (PARTITION BY book_date, sector)) AS weight
    FROM uncapped
),
holdings AS MATERIALIZED (SELECT 1 AS fund, date, ticker, weight FROM schedule JOIN books USING (book_date))
SELECT date, coalesce(n_names, 0) AS n_names, coalesce(gross_exposure, 0) AS gross_exposure,
       gross_ret, turnover, cost, net_ret, equity
FROM ({ledger_sql("FROM holdings", "SELECT DISTINCT 1 AS fund, date FROM daily_bars", "fund", DAILY_RETURNS)})
LEFT JOIN (SELECT date, count(*) AS n_names, sum(abs(weight)) AS gross_exposure FROM holdings GROUP BY 1) USING (date)
"""
