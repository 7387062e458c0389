"""DuckDB reference SQL for the feature queries, used by the tests to verify the Spark plans."""

from quantloom.plans.ingestion_sql import BAR_RELOAD, number

STORED_BARS = "SELECT * FROM daily_bars"
TICKER_WINDOW = "PARTITION BY ticker ORDER BY date"


def _trailing_window(size: int) -> str:
    return f"OVER ({TICKER_WINDOW} ROWS {size - 1} PRECEDING)"


def returns_sql(bars: str = STORED_BARS, price: str = "close") -> str:
    return f"""
SELECT *, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_ret, ratio - 1 AS simple_ret
FROM (
    SELECT *, {number(price)} / nullif(lag({number(price)}) OVER ({TICKER_WINDOW}), 0) AS ratio,
           coalesce(close - lag(close) OVER ({TICKER_WINDOW}), 0) AS change
    FROM ({bars})
)"""


_VOLATILITY_COLUMNS = ", ".join(
    f"stddev_samp(log_ret) {_trailing_window(n)} * sqrt(252) AS vol_{n}d"
    for n in (20, 60, 252)
)
_SMA_COLUMNS = ", ".join(
    f"avg(close) {_trailing_window(n)} AS sma_{n}d, close / nullif(avg(close) {_trailing_window(n)}, 0) AS sma_{n}d_ratio"
    for n in (20, 50, 200)
)
MOMENTUM_COLUMNS = ", ".join(
    f"sum(log_ret) OVER ({TICKER_WINDOW} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) AS mom_{n}d"
    for n in (63, 126, 252)
)
_RSI_COLUMN = f"""
coalesce(100 - 100 / (1 + avg(greatest(change, 0)) {_trailing_window(14)} / nullif(avg(greatest(-change, 0)) {_trailing_window(14)}, 0)), 100)
AS rsi_14"""
_IS_FLAT = f"count(*) {_trailing_window(20)} > 1 AND min(close) {_trailing_window(20)} = max(close) {_trailing_window(20)}"
_BOLLINGER_COLUMNS = f"""
if({_IS_FLAT}, close, avg(close) {_trailing_window(20)} + 2 * stddev_samp(close) {_trailing_window(20)}) AS bb_upper,
if({_IS_FLAT}, close, avg(close) {_trailing_window(20)} - 2 * stddev_samp(close) {_trailing_window(20)}) AS bb_lower,
(close - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_pct"""


def bar_features_sql(
    columns: str, bars: str = STORED_BARS, price: str = "close"
) -> str:
    return f"SELECT ticker, date, {columns} FROM ({returns_sql(bars, price)})"


def strategy_features_sql(bars: str = STORED_BARS, price: str = "close") -> str:
    return bar_features_sql(
        f'"close", simple_ret, {MOMENTUM_COLUMNS}, {_RSI_COLUMN}, {_BOLLINGER_COLUMNS}',
        bars,
        price,
    )


def percent_rank(expr: str) -> str:
    return f"""
CASE WHEN {expr} IS NOT NULL THEN percent_rank() OVER (PARTITION BY date ORDER BY {expr} NULLS FIRST) END"""


def _feature_store_sql(bars: str) -> str:
    rolling_columns = f"log_ret, simple_ret, {_VOLATILITY_COLUMNS}, {_SMA_COLUMNS}, {MOMENTUM_COLUMNS}, {_RSI_COLUMN}, {_BOLLINGER_COLUMNS}"
    return f"""
SELECT *, {percent_rank("round(mom_252d, 8)")} AS mom_252d_rank, {percent_rank("round(bb_pct, 8)")} AS bb_pct_rank,
       year(date)::INT AS year
FROM ({bar_features_sql(f'open, high, low, "close", adj_close, volume, {rolling_columns}', bars)})
"""


DAILY_RETURNS = bar_features_sql("log_ret, simple_ret")
ROLLING_VOLATILITY = bar_features_sql(_VOLATILITY_COLUMNS)
MOVING_AVERAGES = bar_features_sql(_SMA_COLUMNS)
MOMENTUM_SIGNALS = bar_features_sql(MOMENTUM_COLUMNS)
RELATIVE_STRENGTH = bar_features_sql(_RSI_COLUMN)
BOLLINGER_BANDS = bar_features_sql(_BOLLINGER_COLUMNS)
FEATURE_STORE_BUILD = _feature_store_sql(STORED_BARS)
FEATURE_STORE_REFRESH = _feature_store_sql(BAR_RELOAD)

FEATURE_STORE_READ = f"""
SELECT ticker, date, year, simple_ret, vol_20d, mom_252d, mom_252d_rank
FROM ({FEATURE_STORE_BUILD}) WHERE year IN (2025, 2026)
"""

WILDER_RSI = f"""
WITH RECURSIVE changes AS MATERIALIZED (
    {bar_features_sql(f"row_number() OVER ({TICKER_WINDOW}) AS bar, greatest(change, 0) AS up, greatest(-change, 0) AS down")}
),
smoothed AS (
    SELECT ticker, 15::BIGINT AS bar, avg(up) AS gain, avg(down) AS loss
    FROM changes WHERE changes.bar BETWEEN 2 AND 15 GROUP BY ticker
    UNION ALL
    SELECT c.ticker, c.bar, (13 * gain + up) / 14, (13 * loss + down) / 14
    FROM smoothed AS s JOIN changes AS c ON c.ticker = s.ticker AND c.bar = s.bar + 1
)
SELECT ticker, date, if(loss = 0, 100, 100 - 100 / (1 + gain / loss)) AS rsi_wilder
FROM changes LEFT JOIN smoothed USING (ticker, bar)
"""
