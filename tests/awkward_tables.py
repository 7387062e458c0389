"""Generate a small synthetic data directory whose tables cover the edge cases their schemas allow."""

from __future__ import annotations

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN = float("nan")
PRICE_VOLUME_COLUMNS = ("open", "high", "low", "close", "adj_close", "volume")
FULL_VENDOR_HEADER = "Date,Open,High,Low,Close,Adj Close,Volume"

_FIRST_DAY = datetime.date(2013, 9, 2)
_DAYS = [_FIRST_DAY + datetime.timedelta(offset) for offset in range(540)]
_WEEKDAYS = [day for day in _DAYS if day.weekday() < 5]
_STORED_TICKERS = [
    "007",
    "7",
    "abc",
    "ABC",
    "BF-B",
    "a/b=c%",
    "É",
    "",
    "1e3",
    "2014-01-01",
    *"DEFGHI",
]
_UNSTORED_TICKERS = ["NEW", "0042", "NOCLOSE", "NOCOLUMN"]


def write(data_dir: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    tables = {
        "daily_bars": _make_bars(rng),
        "vendor_bars": _make_vendor_bars(rng),
        "batch_frames": _make_batch_frames(),
        "constituents": _make_constituents(),
        "ticker_lines": _make_text_lines(
            " 007\t",
            "007",
            "\xa0NEW ",
            "",
            " ",
            "abc",
            "É",
            "GONE",
            "a/b=c%",
            *_UNSTORED_TICKERS,
        ),
        "failed_lines": _make_text_lines("OLD ", "", "OLD", "NEW", "GONE"),
        "macro_obs": _make_macro_observations(rng),
        "signal_scores": _make_signal_scores(rng),
        "target_weights": _make_target_weights(rng),
        "trial_returns": _make_trial_returns(rng),
        "sweep_configs": _make_sweep_requests(),
        "cost_regimes": _make_cost_regimes(),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        table = pa.Table.from_pylist(rows)
        target_fields = [
            field.with_type(pa.int32()) if field.name.endswith("_days") else field
            for field in table.schema
        ]
        pq.write_table(
            table.cast(pa.schema(target_fields)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def _to_records(column_names: str, rows: list[tuple]) -> list[dict]:
    return [dict(zip(column_names.split(), row, strict=True)) for row in rows]


def _maybe_missing(
    rng: random.Random, value: float, missing_rate: float = 0.05
) -> float | None:
    return rng.choice([None, NAN]) if rng.random() < missing_rate else value


def _make_bars(rng: random.Random) -> list[dict]:
    """Generate daily bars.

    Covers late listings, gaps, occasional weekend bars, a sparse month, stock splits, constant prices,
    two tickers with identical histories, and zero or negative prices.
    """
    rows = []
    for ticker_idx, ticker in enumerate(_STORED_TICKERS):
        days = (
            _DAYS
            if ticker_idx < 2
            else _WEEKDAYS[3 * ticker_idx : len(_WEEKDAYS) - 5 * (ticker_idx % 4)]
        )
        price = 20.0 + 7 * ticker_idx
        for day_idx, day in enumerate(days):
            if rng.random() < (0.9 if day.weekday() > 4 else 0.03) or (
                day.month == 5 and ticker_idx > 7
            ):
                continue
            if not (ticker_idx % 5 == 0 and 60 <= day_idx < 95):
                price = max(round(price * (1 + rng.gauss(0.0005, 0.025)), 2), 0.05)
            close = 3 * price if ticker_idx == 3 and day_idx < 150 else price
            close = {(4, 100): 0.0, (6, 200): -2.5, (7, 250): price / 400}.get(
                (ticker_idx, day_idx), close
            )
            open_high_low = [_maybe_missing(rng, close) for _ in range(3)]
            volume = (
                0
                if rng.random() < 0.04 or (ticker_idx == 9 and day_idx > 200)
                else rng.randrange(10**6)
            )
            rows.append(
                (ticker, day, *open_high_low, close, _maybe_missing(rng, price), volume)
            )
    rows += [("TWIN", *row[1:]) for row in rows if row[0] == "E"]
    rows += [("FLAT", day, 0.1, 0.1, 0.1, 0.1, 0.1, 5) for day in _WEEKDAYS]
    rows.append(("ONCE", _WEEKDAYS[40], None, None, None, 9.0, None, 0))
    return _to_records(f"ticker date {' '.join(PRICE_VOLUME_COLUMNS)}", rows)


def _make_vendor_bars(rng: random.Random) -> list[dict]:
    """Generate vendor bars with restated, truncated and invalid batches, duplicate dates and duplicate rows."""
    headers = [
        FULL_VENDOR_HEADER,
        f"Payout,{FULL_VENDOR_HEADER}",
        "Volume,Adj Close,Close,Low,High,Open,Date",
    ]
    rows = []
    for batch_id in (1, 2, 3):
        fetched_at = datetime.datetime(2015, 3, batch_id)
        for ticker in [*_STORED_TICKERS[:8], *_UNSTORED_TICKERS, "UNASKED"]:
            is_missing_column = ticker == "NOCOLUMN" or (ticker, batch_id) == ("abc", 3)
            vendor_columns = (
                FULL_VENDOR_HEADER.replace(",Close", ", Close")
                if is_missing_column
                else rng.choice(headers)
            )
            days = _WEEKDAYS[rng.randrange(90, 300) :][: rng.randrange(20, 90)]
            timestamps = [
                datetime.datetime.combine(day, datetime.time()) for day in days
            ]
            for bar_ts in [*timestamps, timestamps[-1].replace(hour=23), timestamps[0]]:
                values = [
                    _maybe_missing(rng, round(rng.uniform(40, 44), 2), 0.1)
                    for _ in PRICE_VOLUME_COLUMNS
                ]
                if ticker == "NOCLOSE" or (ticker, batch_id) == ("NEW", 3):
                    values[3] = NAN
                rows.append(
                    (batch_id, fetched_at, ticker, vendor_columns, bar_ts, *values)
                )
    rng.shuffle(rows)
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(rows)]
    column_names = f"row_id batch_id fetched_at ticker vendor_columns bar_ts {' '.join(PRICE_VOLUME_COLUMNS)}"
    return _to_records(column_names, rows_with_ids + rng.sample(rows_with_ids, 100))


def _make_batch_frames() -> list[dict]:
    def make_quote(ticker: str | None, value: float | None) -> dict:
        return {"ticker": ticker, **dict.fromkeys(PRICE_VOLUME_COLUMNS, value)}

    frames = [
        (["A"], [None, make_quote(None, 1.0), make_quote("A", 2.0)]),
        (["A"], [make_quote("B", NAN)]),
        (
            ["A", "A"],
            [make_quote(None, 1.0), make_quote("A", 2.0), make_quote("A", 3.0)],
        ),
        (
            ["A", None, "B", "b"],
            [make_quote("B", None), make_quote("C", 4.0), None, make_quote(None, 5.0)],
        ),
        ([None], [make_quote("A", 1.0)]),
        (["A"], []),
        (["A", "B"], None),
        ([], [make_quote("A", 1.0)]),
    ]
    rows = [
        (batch_id, datetime.datetime(2014, 1, 2), *frame)
        for batch_id, frame in enumerate(frames)
    ]
    return _to_records("batch_id bar_ts requested quotes", rows + rows[:4])


def _make_constituents() -> list[dict]:
    symbol_sectors = [
        (" BF.B\xa0", 'Food, "Drink"'),
        ("BF-B", "Later"),
        ("007", None),
        ("007", "Later"),
        ("abc", ""),
        ("ABC", " Énergie \\"),
        ("É", "Two\nlines"),
        ("#D", "null"),
        ("NEW", "Ores"),
        ("E", "Ores"),
        ("NOCLOSE", "Ores"),
        (None, "Ores"),
        ("\t　", "Ores"),
    ]
    rows = [
        (row_no, symbol, "Co", sector, "")
        for row_no, (symbol, sector) in enumerate(symbol_sectors)
    ]
    return _to_records("row_no symbol company sector notes", rows)


def _make_text_lines(*lines: str) -> list[dict]:
    return _to_records("line_no line", list(enumerate(lines)))


def _make_macro_observations(rng: random.Random) -> list[dict]:
    days = [datetime.date(2009, 12, 31), datetime.date(2026, 5, 1), *_WEEKDAYS[10::9]]
    series = ["VIXCLS", "DGS10", "FEDFUNDS", "CPIAUCSL", "UNRATE", "vixcls"]
    rows = [
        (
            i,
            rng.choice(series),
            rng.choice(days),
            _maybe_missing(rng, rng.uniform(1, 40), 0.2),
        )
        for i in range(300)
    ]
    return _to_records("obs_id series date value", rows)


def _make_signal_scores(rng: random.Random) -> list[dict]:
    """Generate scores rounded to the nearest 0.5, so that many tie or fall exactly on a threshold.

    Some dates have few tickers, identical scores or only NaN scores.
    """
    rows = []
    for day_idx, day in enumerate(_WEEKDAYS[:90]):
        for ticker in _STORED_TICKERS[: rng.choice([1, 9, 11, 16, 16, 16])]:
            score = _maybe_missing(rng, round(2 * rng.gauss(0, 1.4)) / 2)
            rows.append((ticker, day, {7: 0.1, 8: NAN}.get(day_idx % 13, score)))
    rows += [("STUCK", day, -3.0) for day in _WEEKDAYS[:60:4]]
    return _to_records("ticker date score", rows)


def _make_target_weights(rng: random.Random) -> list[dict]:
    """Generate portfolio target weights.

    Covers dates before, between and after trading days, duplicate keys, tickers without prices,
    and a portfolio whose weights are percentages.
    """
    before_start = _FIRST_DAY - datetime.timedelta(3)
    after_end = _DAYS[-1] + datetime.timedelta(3)
    portfolios = {
        1: (_DAYS[:60], _STORED_TICKERS[:6], 0.3),
        2: (
            [before_start, *_DAYS[200:260], after_end],
            [*_STORED_TICKERS[3:9], "NEW"],
            0.3,
        ),
        3: (_WEEKDAYS[80:330], _STORED_TICKERS[3:8], 40.0),
        4: (_DAYS[5:9], ["GONE"], 1.0),
        5: ([after_end], ["abc"], 1.0),
        6: (_DAYS[-6:], ["007", "FLAT"], 0.5),
    }
    rows = [
        (
            portfolio_id,
            rng.choice(days),
            rng.choice(tickers),
            _maybe_missing(rng, scale * rng.choice([-1, 0, 0.5, 1])),
        )
        for portfolio_id, (days, tickers, scale) in portfolios.items()
        for _ in range(len(days) * len(tickers))
    ]
    return _to_records(
        "row_id portfolio_id date ticker weight",
        [(row_id, *row) for row_id, row in enumerate(rows)],
    )


def _make_trial_returns(rng: random.Random) -> list[dict]:
    returns_by_trial = {
        (1, "constant loss"): [-0.01] * 12,
        (1, "zero"): [0.0] * 12,
        (1, "missing"): [None, NAN],
        (1, "single"): [0.02],
        (1, "no loss"): [0.01, None, 0.03, 0.0],
        (1, "ruined"): [0.1, -1.0, 0.5],
        (1, "ruined at once"): [NAN, -1.0, 0.5],
        (1, "in debt"): [-1.5, 0.1, -3.0, 0.2],
        (1, "odd root"): [0.1, 0.1, 0.1, 0.1, 0.1, -1.5],
        (2, "alone"): [rng.gauss(0, 0.01) for _ in range(30)],
        **{
            (3, f"t{i}"): [
                _maybe_missing(rng, rng.gauss(0.002 * (i - 2), 0.01))
                for _ in range(300)
            ]
            for i in range(6)
        },
    }
    rows = [
        (*trial_key, day, ret)
        for trial_key, returns in returns_by_trial.items()
        for day, ret in zip(_WEEKDAYS, returns)
    ]
    return _to_records("study_id trial date ret", rows + rows[::7])


def _make_cost_regimes() -> list[dict]:
    rows = [
        ("free", None, NAN, None),
        ("usual", 5.0, 0.0, 0.0),
        ("harsh", 80.0, 300.0, 0.4),
        ("seized", 1.0, 1.0, 1.0),
    ]
    return _to_records("regime cost_bps borrow_bps tax_rate", rows)


def _make_sweep_requests() -> list[dict]:
    momentum_params = [
        ("long_short", "mom_63d", 0.0, 1),
        ("long_short", "mom_63d", 1.0, 4),
        ("long_short", "mom_126d", 0.7, 2),
        ("long_only", "mom_252d", 0.5, 2**31 - 1),
        ("long_only", "mom_252d", 0.25, 150),
        ("long_only", "mom_252d", 0.25, 150),
        ("long_only", "mom_252d", NAN, 5),
        (None, "mom_21d", 1.5, 0),
    ]
    reversion_params = [
        ("rsi_14", -0.5, 0.2, 0),
        ("bb_pct", 1.0, -9.0, 2**31 - 1),
        ("bb_pct", 2.2, 3.0, -4),
        ("bb_pct", 50.0, 0.0, 5),
        ("bb_pct", NAN, 0.0, 5),
        ("close", 1.0, 0.0, None),
    ]
    rows = [
        ("momentum", *params, "junk", NAN, None, None) for params in momentum_params
    ]
    rows += [
        ("mean_reversion", "junk", None, 7.0, None, *params)
        for params in reversion_params
    ]
    rows += [
        (strategy, *momentum_params[0], *reversion_params[0])
        for strategy in (None, "Momentum")
    ]
    column_names = "config_id strategy side lookback_col top_pct rebalance_days z_col entry_z exit_z max_holding_days"
    return _to_records(
        column_names, [(f"request {i:02d}", *row) for i, row in enumerate(rows)]
    )
