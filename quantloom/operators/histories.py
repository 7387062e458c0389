"""Apply array functions to complete ticker histories, for recurrences that window functions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from quantloom.runtime import rows_per_task

_MAX_ROWS_PER_CALL = 100_000


@dataclass
class HistoryBatch:
    """A batch of complete ticker histories, each stored contiguously and sorted by date."""

    rows: pa.Table

    @cached_property
    def owner(self) -> np.ndarray:
        """The zero-based ticker index of each row, in order of first appearance."""
        return pc.dictionary_encode(
            self.rows["ticker"].combine_chunks()
        ).indices.to_numpy()

    @cached_property
    def bounds(self) -> np.ndarray:
        """The start offset of each ticker, followed by the total row count."""
        return np.concatenate([[0], np.bincount(self.owner).cumsum()])

    @cached_property
    def days(self) -> np.ndarray:
        """Each row's date, in days since the Unix epoch."""
        return self.rows["date"].cast(pa.int32()).to_numpy().astype(np.int64)

    def numbers(self, column: str) -> np.ndarray:
        """Return a double column as a NumPy array, with nulls converted to NaN."""
        return self.rows[column].to_numpy()

    def where(self, mask: np.ndarray) -> HistoryBatch:
        return HistoryBatch(self.rows.filter(mask))


def get_rows_per_call(spark: SparkSession) -> int:
    """Return the target batch size for array functions, capped because they copy data heavily and cannot spill."""
    return min(rows_per_task(spark), _MAX_ROWS_PER_CALL)


def map_histories(
    panel: DataFrame,
    func: Callable[[HistoryBatch], Iterable[pa.Table]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Repartition ``panel`` by ticker and apply ``func`` to batches of complete histories.

    Batching avoids the overhead of one call per ticker. Each call receives about :func:`get_rows_per_call` rows, so
    memory use does not depend on partition size.
    """
    return map_history_partitions(
        panel, lambda batches: chain.from_iterable(map(func, batches)), schema, tasks
    )


def map_history_partitions(
    panel: DataFrame,
    func: Callable[[Iterator[HistoryBatch]], Iterable[pa.Table]],
    schema: str,
    tasks: int | None = None,
) -> DataFrame:
    """Like :func:`map_histories`, but ``func`` iterates over a partition's batches, so it can aggregate across them."""
    batch_size = get_rows_per_call(panel.sparkSession)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in func(_iter_history_batches(batches, batch_size)):
            yield from table.to_batches()

    by_ticker = (
        panel.repartition("ticker")
        if tasks is None
        else panel.repartition(tasks, "ticker")
    )
    return by_ticker.sortWithinPartitions("ticker", "date").mapInArrow(
        process_partition, schema
    )


def _iter_history_batches(
    batches: Iterable[pa.RecordBatch], batch_size: int
) -> Iterator[HistoryBatch]:
    buffer: list[pa.RecordBatch] = []
    new_row_count = 0
    for batch in batches:
        buffer.append(batch)
        new_row_count += batch.num_rows
        if new_row_count >= batch_size:
            # The last ticker may continue in the next batch, so keep its rows buffered.
            table = pa.Table.from_batches(buffer)
            last_ticker_start = HistoryBatch(table).bounds[-2]
            if last_ticker_start:
                yield HistoryBatch(table.slice(0, last_ticker_start))
            buffer = table.slice(last_ticker_start).to_batches()
            new_row_count = 0
    if buffer:
        yield HistoryBatch(pa.Table.from_batches(buffer))
