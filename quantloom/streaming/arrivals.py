"""Per-ticker sorting and late-data validation shared by the stateful streaming jobs."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd


def sort_and_validate_arrivals(
    ticker: str, pdf_iter: Iterable[pd.DataFrame], column: str, last_day: int | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``day`` and ``column`` arrays of one ticker's micro-batch rows, sorted by day.

    Raises ValueError for a row on or before ``last_day``, since it would change results that are already written.
    """
    pdf = pd.concat(pdf_iter)
    sort_indices = np.argsort(pdf["day"].to_numpy())
    days = pdf["day"].to_numpy()[sort_indices]
    values = pdf[column].to_numpy()[sort_indices]
    if last_day is not None and days[0] <= last_day:
        late_date, last_date = np.array([days[0], last_day]).astype("datetime64[D]")
        raise ValueError(
            f"A row of {ticker!r} for {late_date} arrived after its row for {last_date}."
        )
    return days, values
