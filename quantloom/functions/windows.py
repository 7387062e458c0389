"""Window clauses for time series ordered by date.

Spark recomputes a sliding frame for every row, so a 252-bar window costs 252 updates per row. Long windows
are therefore computed as the difference of two cumulative sums, which costs one update per row. That
difference is only as precise as the sums; see :func:`split_for_exact_sum`.
"""

from __future__ import annotations

from collections.abc import Sequence

TICKER_KEYS = ("ticker",)


def over_by_date(keys: Sequence[str] = TICKER_KEYS, frame: str = "") -> str:
    """Build an ``OVER`` clause partitioned by ``keys`` and ordered by date. Dates must be unique per partition."""
    partition = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition} ORDER BY date {frame})"


def so_far(keys: Sequence[str] = TICKER_KEYS) -> str:
    """Build an expanding window from the start of the partition to the current row."""
    return over_by_date(keys, "ROWS UNBOUNDED PRECEDING")


def trailing_frame(window_size: int) -> str:
    """Build a per-ticker window over the current bar and the preceding ``window_size - 1`` bars."""
    return over_by_date(
        TICKER_KEYS, f"ROWS {_require_positive(window_size) - 1} PRECEDING"
    )


def rolling_sum_from_cumsum(cumsum: str, window_size: int) -> str:
    """Compute a per-ticker rolling sum over ``window_size`` bars by differencing a cumulative sum."""
    return f"({cumsum} - lag({cumsum}, {_require_positive(window_size)}, 0) {over_by_date()})"


def split_for_exact_sum(value: str) -> tuple[str, str, str]:
    """Split ``value`` into three doubles that sum to it, each with few enough significant bits to accumulate exactly.

    With a single cumulative sum, years of prices near 10,000 would cost precision in the mean of later prices at 0.01.
    """
    coarse = f"(rint({value} / {2**20}D) * {2**20}D)"
    fine = f"(rint({value} * {2**15}D) / {2**15}D)"
    return coarse, f"({fine} - {coarse})", f"({value} - {fine})"


def _require_positive(window_size: int) -> int:
    if window_size < 1:
        raise ValueError(f"A window needs at least one bar, not {window_size}.")
    return window_size
