"""DuckDB reference SQL for the exploratory queries, used by the tests to verify the Spark plans."""

from quantloom.plans.features_sql import (
    DAILY_RETURNS,
    TICKER_WINDOW,
    MOMENTUM_COLUMNS,
    ROLLING_VOLATILITY,
    bar_features_sql,
)
from quantloom.plans.ingestion_sql import MACRO_INGEST, UNIVERSE_BUILD, number

COVERAGE_BY_YEAR = """
SELECT ticker, year, n_days, calendar_days, n_days / calendar_days AS coverage
FROM (SELECT ticker, year(date)::INT AS year, count(*) AS n_days FROM daily_bars GROUP BY ALL)
JOIN (SELECT year(date)::INT AS year, count(DISTINCT date) AS calendar_days FROM daily_bars GROUP BY ALL) USING (year)
"""

SECTOR_DOLLAR_VOLUME = f"""
SELECT sector, count(DISTINCT ticker) AS n_tickers, count(DISTINCT date) AS n_dates,
       sum(close * volume) / n_dates AS avg_dollar_volume
FROM daily_bars LEFT JOIN ({UNIVERSE_BUILD}) USING (ticker) GROUP BY sector
"""

RETURN_MOMENTS = f"""
SELECT count(log_ret) AS n_returns, avg(log_ret) AS mean_ret, stddev_samp(log_ret) AS sd_ret,
       avg(gap ^ 3) / nullif(avg(gap ^ 2), 0) ^ 1.5 AS skewness,
       avg(gap ^ 4) / nullif(avg(gap ^ 2), 0) ^ 2 - 3 AS excess_kurtosis
FROM (SELECT log_ret, log_ret - avg(log_ret) OVER () AS gap FROM ({DAILY_RETURNS}))
"""

RETURN_HISTOGRAM = f"""
SELECT floor(log_ret / 0.005)::BIGINT AS bin, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ({DAILY_RETURNS}) WHERE log_ret IS NOT NULL GROUP BY bin
"""

VOLATILITY_REGIME = f"""
SELECT date, count(vol_20d) AS n_tickers, median(vol_20d) AS median_vol FROM ({ROLLING_VOLATILITY}) GROUP BY date
"""

MACRO_CORRELATION = f"""
SELECT {number("corr(median_vol, vixcls)")} AS correlation, count(median_vol + vixcls) AS n_pairs
FROM ({VOLATILITY_REGIME}) JOIN ({MACRO_INGEST}) USING (date)
"""

MARKET_EXPLORATION = f"""
WITH peak AS (SELECT * FROM ({VOLATILITY_REGIME}) WHERE median_vol IS NOT NULL ORDER BY median_vol DESC, date LIMIT 1)
SELECT moments.*,
       (SELECT sector FROM ({SECTOR_DOLLAR_VOLUME}) WHERE sector IS NOT NULL
        ORDER BY avg_dollar_volume DESC, sector LIMIT 1) AS top_sector,
       (SELECT median_vol FROM peak) AS peak_vol, (SELECT date FROM peak) AS peak_vol_date,
       correlation AS vix_corr, n_pairs
FROM ({RETURN_MOMENTS}) AS moments POSITIONAL JOIN ({MACRO_CORRELATION})
"""

MOMENTUM_DECILE_RETURNS = f"""
WITH ranked AS (
    SELECT date, mom_252d, lead(simple_ret) OVER ({TICKER_WINDOW}) AS outcome,
           rank() OVER (PARTITION BY date ORDER BY round(mom_252d, 8) NULLS FIRST) - 1 AS n_lower,
           count(*) OVER (PARTITION BY date) - 1 AS n_others
    FROM ({bar_features_sql(f"simple_ret, {MOMENTUM_COLUMNS}")})
)
SELECT year(date)::INT AS year, least(10 * n_lower // greatest(n_others, 1), 9)::INT AS decile,
       count(*) AS n, avg(outcome) AS mean_next_ret, avg((outcome > 0)::INT) AS hit_rate
FROM ranked WHERE mom_252d IS NOT NULL AND outcome IS NOT NULL GROUP BY ALL
"""
