"""Reference DuckDB SQL for the signal and weight queries, used by the tests to verify the Spark plans."""

from quantloom.plans.features_sql import percent_rank, strategy_features_sql

VALID_SIGNALS = "SELECT ticker, date, score FROM signal_scores WHERE NOT isnan(score)"

CROSS_SECTIONAL_RANK = (
    f"SELECT ticker, date, {percent_rank('score')} AS score_rank FROM signal_scores"
)

_SCORES = f"SELECT 'score' AS signal, ticker, date, score AS x FROM ({VALID_SIGNALS})"


def _standardize_sql(signals: str, partition_keys: str) -> str:
    return f"""
SELECT signal, ticker, date, (x - avg(x) OVER peers) / stddev_samp(x) OVER peers AS z FROM ({signals})
WINDOW peers AS (PARTITION BY {partition_keys}) QUALIFY min(x) OVER peers < max(x) OVER peers"""


POOLED_ZSCORE = f"SELECT ticker, date, z FROM ({_standardize_sql(_SCORES, 'signal')})"

DAILY_ZSCORE = (
    f"SELECT ticker, date, z FROM ({_standardize_sql(_SCORES, 'signal, date')})"
)


def rebalance_schedule_sql(configs: str, signals: str) -> str:
    return f"""
SELECT *, CASE WHEN n_names >= 10 OR NOT is_rebalance THEN
              max(date) FILTER (is_rebalance AND n_names >= 10) OVER (PARTITION BY config_id ORDER BY date)
          END AS book_date
FROM (
    SELECT *, (row_number() OVER (PARTITION BY config_id ORDER BY date) - 1) % rebalance_days = 0 AS is_rebalance
    FROM ({configs})
    JOIN (SELECT signal, date, count(*) AS n_names FROM ({signals}) GROUP BY ALL) ON signal = lookback_col
)"""


def _holdings_sql(configs: str, signals: str) -> str:
    return f"""
WITH schedule AS MATERIALIZED ({rebalance_schedule_sql(configs, signals)}),
placed AS (
    SELECT *, rank() OVER (PARTITION BY signal, date ORDER BY x DESC) AS from_top,
           rank() OVER (PARTITION BY signal, date ORDER BY x) AS from_bottom
    FROM ({signals})
),
sides AS (
    SELECT config_id, book_date, ticker, floor(try_cast(top_pct AS DECIMAL(18, 12)) * (n_names - 1)) + 1 AS k,
           (from_top <= k)::INT AS is_long, (from_bottom <= k AND side = 'long_short')::INT AS is_short
    FROM schedule JOIN placed USING (signal, date) WHERE date = book_date
),
books AS (
    SELECT config_id, book_date, ticker,
           is_long / sum(is_long) OVER book - is_short / greatest(sum(is_short) OVER book, 1) AS weight
    FROM sides WHERE is_long + is_short > 0 WINDOW book AS (PARTITION BY config_id, book_date)
)
SELECT config_id, date, ticker, weight, book_date FROM schedule JOIN books USING (config_id, book_date)"""


def momentum_config_sql(
    signal: str, top_pct: float, rebalance_days: int, side: str = "long_short"
) -> str:
    return f"""
SELECT 'momentum' AS config_id, '{side}' AS side, '{signal}' AS lookback_col, {top_pct}::DOUBLE AS top_pct,
       {rebalance_days} AS rebalance_days"""


def _unpivot_signals_sql(features: str, columns: str) -> str:
    return f"SELECT signal, ticker, date, x FROM ({features}) UNPIVOT (x FOR signal IN ({columns}))"


def _round_signals_sql(signals: str) -> str:
    return f"SELECT * REPLACE (round(x, 8) AS x) FROM ({signals})"


def momentum_weights_of(configs: str, features: str) -> str:
    signals = _round_signals_sql(
        _unpivot_signals_sql(features, "mom_63d, mom_126d, mom_252d")
    )
    return f"SELECT config_id, date, ticker, weight FROM ({_holdings_sql(configs, signals)})"


LONG_SHORT_CONFIG = momentum_config_sql("mom_126d", 0.1, 63)
LONG_ONLY_CONFIG = momentum_config_sql("mom_126d", 0.05, 63, "long_only")

QUANTILE_BOOK = f"SELECT date, ticker, weight FROM ({_holdings_sql(momentum_config_sql('score', 0.1, 1), _SCORES)})"

REBALANCE_CALENDAR = f"""
SELECT date, n_names, is_rebalance, book_date FROM ({rebalance_schedule_sql(momentum_config_sql("score", 0.1, 5), _SCORES)})
"""

REBALANCED_HOLDINGS = f"SELECT * EXCLUDE (config_id) FROM ({_holdings_sql(momentum_config_sql('score', 0.1, 5), _SCORES)})"

MOMENTUM_WEIGHTS = f"SELECT date, ticker, weight FROM ({momentum_weights_of(LONG_SHORT_CONFIG, strategy_features_sql())})"

LONG_ONLY_WEIGHTS = f"SELECT date, ticker, weight FROM ({momentum_weights_of(LONG_ONLY_CONFIG, strategy_features_sql())})"


def position_steps_sql(configs: str, scores: str) -> str:
    """Build a recursive query giving the position before (``sign_before``) and after (``sign``) each scored row."""
    return f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY signal, scope, ticker ORDER BY date) AS step FROM ({scores})
    WHERE (signal, scope) IN (SELECT (z_col, scope) FROM ({configs}))
),
walk AS (
    SELECT config_id, signal, n.scope, entry_z, exit_z, max_holding_days, ticker, 0::BIGINT AS step,
           date, z, 0 AS sign_before, 0 AS sign, date AS entry_date
    FROM ({configs}) AS c JOIN numbered AS n ON signal = z_col AND n.scope = c.scope AND n.step = 1
    UNION ALL
    SELECT config_id, n.signal, n.scope, entry_z, exit_z, max_holding_days, n.ticker, n.step, n.date, n.z, w.sign,
           CASE WHEN w.sign = 0 THEN CASE WHEN n.z < -entry_z THEN 1 WHEN n.z > entry_z THEN -1 ELSE 0 END
                WHEN n.date - w.entry_date >= max_holding_days THEN 0
                WHEN w.sign = 1 AND n.z > -exit_z OR w.sign = -1 AND n.z < exit_z THEN 0
                ELSE w.sign END,
           if(w.sign = 0, n.date, w.entry_date)
    FROM walk AS w JOIN numbered AS n
      ON n.signal = w.signal AND n.scope = w.scope AND n.ticker = w.ticker AND n.step = w.step + 1
)
SELECT * FROM walk WHERE step > 0"""


def reversion_config_sql(
    signal: str, entry_z: float, exit_z: float, max_holding_days: int
) -> str:
    return f"""
SELECT 'mean_reversion' AS config_id, '{signal}' AS z_col, {entry_z}::DOUBLE AS entry_z, {exit_z}::DOUBLE AS exit_z,
       {max_holding_days} AS max_holding_days, 'pooled' AS scope"""


def _feature_zscores_sql(features: str) -> str:
    signals = _unpivot_signals_sql(features, "bb_pct, rsi_14")
    return f"""
SELECT *, 'pooled' AS scope FROM ({_standardize_sql(signals, "signal")})
UNION ALL
SELECT * REPLACE (round(z, 8) AS z), 'date' FROM ({_standardize_sql(_round_signals_sql(signals), "signal, date")})"""


def _equal_weights_sql(position_steps: str) -> str:
    return f"""
SELECT config_id, date, ticker, sign / count(*) OVER (PARTITION BY config_id, date, sign) AS weight
FROM ({position_steps}) WHERE sign <> 0"""


def reversion_weights_of(configs: str, features: str) -> str:
    return _equal_weights_sql(
        position_steps_sql(configs, _feature_zscores_sql(features))
    )


BAND_CONFIG = reversion_config_sql("bb_pct", 2, 0, 20)

SCORE_STEPS = position_steps_sql(
    reversion_config_sql("score", 1.5, 0.5, 10),
    f"SELECT *, x AS z, 'pooled' AS scope FROM ({_SCORES})",
)

POSITION_STATES = (
    f"SELECT ticker, date, sign, entry_date FROM ({SCORE_STEPS}) WHERE sign <> 0"
)

EQUAL_WEIGHT_SIDES = (
    f"SELECT date, ticker, weight FROM ({_equal_weights_sql(SCORE_STEPS)})"
)

MEAN_REVERSION_WEIGHTS = f"SELECT date, ticker, weight FROM ({reversion_weights_of(BAND_CONFIG, strategy_features_sql())})"

MEAN_REVERSION_TRADES = f"""
WITH changes AS MATERIALIZED (
    SELECT * FROM ({position_steps_sql(BAND_CONFIG, _feature_zscores_sql(strategy_features_sql()))}) JOIN daily_bars USING (ticker, date)
    WHERE sign <> sign_before
)
SELECT ticker, entry_date, opening.sign, closing.date AS exit_date,
       CASE WHEN closing.date IS NULL THEN 'open'
            WHEN if(opening.sign = 1, closing.z > -closing.exit_z, closing.z < closing.exit_z) THEN 'signal'
            ELSE 'time' END AS exit_reason,
       (closing.date - entry_date)::INT AS days_held,
       opening.sign * (closing.close / nullif(opening.close, 0) - 1) + 0 AS trade_ret
FROM (FROM changes WHERE sign <> 0) AS opening
LEFT JOIN (FROM changes WHERE sign = 0) AS closing USING (ticker, entry_date)
"""
