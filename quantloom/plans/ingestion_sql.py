"""DuckDB reference SQL for the ingestion queries, used by the tests to verify the Spark plans."""

from quantloom.sources.schemas import BAR_COLUMNS, MACRO_SERIES, PRICE_COLUMNS

_BAR_COLUMNS_SQL = ", ".join(f'"{name}"' for name in BAR_COLUMNS)
_MACRO_COLUMNS = [name.lower() for name in MACRO_SERIES]


def number(expr: str) -> str:
    """Wrap a SQL expression so that NaN becomes null."""
    return f"CASE WHEN NOT isnan({expr}) THEN {expr} END"


def _strip_whitespace_sql(expr: str) -> str:
    return (
        rf"regexp_replace({expr}, '^[\t-\r\x{{85}}\pZ]+|[\t-\r\x{{85}}\pZ]+$', '', 'g')"
    )


def _distinct_tickers_sql(table: str) -> str:
    return f"SELECT DISTINCT {_strip_whitespace_sql('line')} AS ticker FROM {table} WHERE {_strip_whitespace_sql('line')} <> ''"


_REQUESTED_TICKERS = _distinct_tickers_sql("ticker_lines")

UNIVERSE_BUILD = f"""
SELECT ticker, nullif(sector, '') AS sector
FROM (SELECT {_strip_whitespace_sql("replace(symbol, '.', '-')")} AS ticker, sector, row_no FROM constituents)
WHERE ticker <> ''
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY row_no) = 1
"""

UNIVERSE_PROFILE = f"SELECT count(*) AS n_tickers, count(DISTINCT sector) AS n_sectors FROM ({UNIVERSE_BUILD})"

BATCH_UNPIVOT = """
WITH frames AS (SELECT DISTINCT ON (batch_id, bar_ts) * FROM batch_frames),
wanted AS (SELECT DISTINCT batch_id, bar_ts, len(requested) AS n_requested, unnest(requested) AS ticker FROM frames),
quoted AS (SELECT batch_id, bar_ts, unnest(quotes) AS q, generate_subscripts(quotes, 1) AS place FROM frames)
SELECT batch_id, bar_ts, ticker, q.open, q.high, q.low, q."close", q.adj_close, q.volume
FROM wanted JOIN quoted USING (batch_id, bar_ts)
WHERE ticker IS NOT NULL AND q IS NOT NULL AND (n_requested = 1 OR q.ticker = ticker)
QUALIFY row_number() OVER (PARTITION BY batch_id, bar_ts, ticker ORDER BY place) = 1
"""

_HAS_REQUIRED_COLUMNS = """
list_has_all(string_split(vendor_columns, ','), ['Date', 'Open', 'High', 'Low', 'Close', 'Adj Close', 'Volume'])"""

TIDY_BARS = f"""
SELECT batch_id, ticker, bar_ts::DATE AS date,
       {", ".join(f'{number(name)} AS "{name}"' for name in PRICE_COLUMNS)},
       coalesce(trunc({number("volume")}), 0)::BIGINT AS volume
FROM vendor_bars
WHERE NOT isnan(close) AND {_HAS_REQUIRED_COLUMNS}
QUALIFY row_number() OVER (PARTITION BY batch_id, ticker, bar_ts::DATE ORDER BY row_id) = 1
"""

REJECTED_DELIVERIES = f"""
SELECT batch_id, ticker, if(bool_and({_HAS_REQUIRED_COLUMNS}), 'no_close', 'missing_column') AS reason, count(*) AS n_rows
FROM vendor_bars ANTI JOIN ({TIDY_BARS}) USING (batch_id, ticker)
GROUP BY batch_id, ticker
"""

NEWEST_DELIVERIES = f"SELECT * FROM ({TIDY_BARS}) QUALIFY batch_id = max(batch_id) OVER (PARTITION BY ticker)"

PENDING_TICKERS = f"{_REQUESTED_TICKERS} EXCEPT SELECT ticker FROM daily_bars"

MISSING_TICKERS = f"{_REQUESTED_TICKERS} EXCEPT SELECT ticker FROM ({TIDY_BARS})"

INGEST_STATUS = f"""
WITH loads AS (
    SELECT ticker, batch_id, count(*) AS n FROM ({NEWEST_DELIVERIES}) ANTI JOIN daily_bars USING (ticker) GROUP BY ALL
)
SELECT ticker,
       CASE WHEN is_stored THEN 'skipped' WHEN n > 0 THEN 'succeeded' ELSE 'failed' END AS status,
       CASE WHEN status <> 'failed' THEN NULL
            WHEN ticker IN (SELECT ticker FROM vendor_bars) THEN 'no_usable_row' ELSE 'not_delivered' END AS reason,
       batch_id, coalesce(n, 0) AS rows_written
FROM (SELECT *, ticker IN (SELECT ticker FROM daily_bars) AS is_stored FROM ({_REQUESTED_TICKERS}))
LEFT JOIN loads USING (ticker)
"""

INGEST_SUMMARY = f"""
SELECT count(*) FILTER (status = 'succeeded') AS succeeded, count(*) FILTER (status = 'failed') AS failed,
       count(*) FILTER (status = 'skipped') AS skipped, coalesce(sum(rows_written), 0)::BIGINT AS rows_written
FROM ({INGEST_STATUS})
"""

FAILURE_LEDGER = f"""
SELECT ticker, earlier.ticker IS NOT NULL AS failed_before, latest.ticker IS NOT NULL AS failed_now
FROM ({_distinct_tickers_sql("failed_lines")}) AS earlier
FULL JOIN (SELECT ticker FROM ({INGEST_STATUS}) WHERE status = 'failed') AS latest USING (ticker)
"""


def store_after_ingest_sql(requested: str) -> str:
    return f"""
SELECT {_BAR_COLUMNS_SQL} FROM daily_bars
UNION ALL
SELECT {_BAR_COLUMNS_SQL} FROM ({NEWEST_DELIVERIES}) SEMI JOIN ({requested}) USING (ticker) ANTI JOIN daily_bars USING (ticker)
"""


BAR_INGEST = store_after_ingest_sql(_REQUESTED_TICKERS)

BAR_RELOAD = f"""
WITH fresh AS (SELECT {_BAR_COLUMNS_SQL} FROM ({NEWEST_DELIVERIES}) SEMI JOIN ({_REQUESTED_TICKERS}) USING (ticker))
SELECT * FROM fresh UNION ALL SELECT {_BAR_COLUMNS_SQL} FROM daily_bars ANTI JOIN fresh USING (ticker)
"""

_CHANGE_COUNT_COLUMNS = ", ".join(
    f"count(*) FILTER (n.date = o.date AND {number(f'n.{name}')} IS DISTINCT FROM {number(f'o.{name}')}) "
    f"AS n_{name}_changed"
    for name in ("close", "adj_close", "volume")
)

VENDOR_RESTATEMENTS = f"""
SELECT ticker, max(n.batch_id) AS batch_id,
       count(*) FILTER (o.date IS NULL) AS n_added, count(*) FILTER (n.date IS NULL) AS n_removed,
       count(*) FILTER (n.date = o.date) AS n_common, {_CHANGE_COUNT_COLUMNS}
FROM ({NEWEST_DELIVERIES}) AS n FULL JOIN daily_bars AS o USING (ticker, date)
GROUP BY 1
HAVING count(n.date) > 0 AND count(o.date) > 0
"""

_VALUE_COLUMNS_SQL = ", ".join(f'"{name}"' for name in BAR_COLUMNS[2:])

POINT_IN_TIME_PRICES = f"""
WITH histories AS (
    SELECT *, dense_rank() OVER (PARTITION BY ticker ORDER BY batch_id NULLS FIRST) AS state
    FROM (
        FROM ({TIDY_BARS}) JOIN (SELECT DISTINCT batch_id, fetched_at FROM vendor_bars) USING (batch_id)
        UNION ALL BY NAME
        SELECT * REPLACE ({", ".join(f'{number(name)} AS "{name}"' for name in PRICE_COLUMNS)}) FROM daily_bars
    )
),
states AS (SELECT DISTINCT ticker, state, batch_id, fetched_at FROM histories),
runs AS (
    SELECT {_BAR_COLUMNS_SQL}, min(state) AS first_state, max(state) AS last_state
    FROM (SELECT *, state - row_number() OVER (PARTITION BY {_BAR_COLUMNS_SQL} ORDER BY state) AS run FROM histories)
    GROUP BY {_BAR_COLUMNS_SQL}, run
)
SELECT runs.ticker, date, (row_number() OVER (PARTITION BY runs.ticker, date ORDER BY first_state))::INT AS version,
       {_VALUE_COLUMNS_SQL}, opening.batch_id, opening.fetched_at AS valid_from, closing.fetched_at AS valid_to
FROM runs
JOIN states AS opening ON opening.ticker = runs.ticker AND opening.state = first_state
LEFT JOIN states AS closing ON closing.ticker = runs.ticker AND closing.state = last_state + 1
"""

PRICES_AS_KNOWN = f"""
SELECT known_at, {_BAR_COLUMNS_SQL}, version
FROM ({POINT_IN_TIME_PRICES}) JOIN (SELECT DISTINCT ticker, fetched_at AS known_at FROM vendor_bars) USING (ticker)
WHERE coalesce(valid_from <= known_at, true) AND coalesce(known_at < valid_to, true)
"""

_LATEST_REVISIONS = f"""
SELECT series, date, {number("value")} AS reading FROM macro_obs WHERE series IN {MACRO_SERIES}
QUALIFY row_number() OVER (PARTITION BY series, date ORDER BY obs_id DESC) = 1
"""
_SERIES_PIVOT_COLUMNS = ", ".join(
    f"max(reading) FILTER (series = '{name}') AS {name.lower()}"
    for name in MACRO_SERIES
)

MACRO_INGEST = f"""
WITH calendar AS (
    SELECT unnest(generate_series(DATE '2010-01-01', DATE '2026-04-30', INTERVAL 1 DAY))::DATE AS date
),
wanted AS (SELECT date, unnest({list(MACRO_SERIES)}) AS series FROM calendar),
observed AS (SELECT * FROM ({_LATEST_REVISIONS}) WHERE reading IS NOT NULL AND date >= DATE '2010-01-01')
SELECT date, {_SERIES_PIVOT_COLUMNS} FROM wanted ASOF JOIN observed USING (series, date) GROUP BY date
"""

BARS_WITH_MACRO = f"""
SELECT ticker, date, "close", {", ".join(_MACRO_COLUMNS)} FROM daily_bars LEFT JOIN ({MACRO_INGEST}) USING (date)
"""
