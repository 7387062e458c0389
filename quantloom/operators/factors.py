"""Extract the leading common factors (principal components) of a panel's returns by randomized SVD.

The returns form a date-by-ticker matrix X. The number of dates is bounded and the number of tickers is not, so the
solver works on date-indexed vectors. It only needs to multiply a block of them by X X', which is a sum over tickers and
takes one pass. No ticker-by-ticker matrix is materialized, and the driver holds a few hundred numbers per date.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import element_at, lit

from quantloom.functions.scalars import double, to_columns, nan_to_null
from quantloom.operators.metrics import MOMENT_EXPRS
from quantloom.operators.packed import pack, unpack
from quantloom.runtime import checkpointed, rows_per_task
from quantloom.sources.schemas import double_columns_ddl
from quantloom.sources.tables import empty_table

LOADINGS_SCHEMA = "factor int, ticker string, loading double, explained_share double"

# Reading the data dominates the cost of a pass, so extra vectors per block are nearly free and save passes.
_OVERSAMPLING = 27
# Factors with less than this fraction of the first factor's variance are treated as floating-point noise.
_ZERO_TOLERANCE = 1e-10


def market_factors(
    returns: DataFrame,
    column: str = "log_ret",
    n_factors: int = 5,
    min_returns: int = 60,
    min_deviation: float = 1e-6,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Return the ``loading`` per ``factor`` and ticker, and each factor's ``explained_share`` of total variance.

    A ticker needs at least ``min_returns`` returns with a standard deviation above ``min_deviation``. Returns are
    standardized, then missing values are filled with 0. The loading vectors are orthonormal, with signs chosen so that
    each has a non-negative sum. Factors are numbered by descending explained variance, and fewer than ``n_factors``
    are returned if the panel's rank is lower. Shares are accurate to the relative ``tolerance``.
    """
    if n_factors < 1:
        raise ValueError(f"At least one factor is needed, not {n_factors}.")
    cleaned = returns.selectExpr("ticker", "date", f"{nan_to_null(column)} AS ret")
    standardized = "struct(series.day AS day, transform(series.ret, ret -> (ret - mean) / deviation) AS score)"
    tickers = checkpointed(
        pack(cleaned, ["ticker"], ["ret"], "series", *MOMENT_EXPRS)
        .where(f"n >= {min_returns:d} AND deviation > {double(min_deviation)}")
        .selectExpr("ticker", f"{standardized} AS series")
    )
    by_day = tickers.selectExpr("inline(arrays_zip(series.day, series.score))").groupBy(
        "day"
    )
    daily_totals = (
        by_day.agg(*to_columns("sum(score)", "sum(score * score)"))
        .toArrow()
        .sort_by("day")
    )
    if not len(daily_totals):
        return empty_table(returns.sparkSession, LOADINGS_SCHEMA)
    days, sums, sum_squares = (col.to_numpy() for col in daily_totals.columns)

    initial_block = np.random.default_rng(seed).standard_normal(
        (len(days), n_factors + _OVERSAMPLING)
    )
    variances, vectors, images = leading_eigenpairs(
        partial(_multiply_by_gram, tickers, days), initial_block, n_factors, tolerance
    )
    shares = np.square(images).sum(axis=0) / variances / sum_squares.sum()
    scaled_vectors = vectors * np.where(sums @ vectors < 0, -1, 1) / np.sqrt(variances)
    order = np.argsort(-shares, kind="stable")
    share_col = element_at(lit(shares[order].tolist()), F.col("factor"))
    return _compute_loadings(tickers, days, scaled_vectors[:, order]).withColumn(
        "explained_share", share_col
    )


def leading_eigenpairs(
    matmul: Callable[[np.ndarray], np.ndarray],
    initial_block: np.ndarray,
    k: int,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return up to ``k`` largest eigenvalues of a positive semi-definite matrix A, their eigenvectors V, and A V.

    Uses block Krylov iteration (Musco and Musco, 2015): each ``matmul`` call extends the basis, and the Ritz vectors
    are taken from the whole basis. Their residuals bound the error and need no extra multiplication.
    """
    basis = products = np.empty((len(initial_block), 0))
    block = _orthonormalize_block(initial_block, basis)
    while True:
        product = matmul(block)
        basis = np.hstack([basis, block])
        products = np.hstack([products, product])
        values, coefficients = np.linalg.eigh(basis.T @ products)
        top_k = np.flatnonzero(values > _ZERO_TOLERANCE * values[-1])[::-1][:k]
        values = values[top_k]
        vectors = basis @ coefficients[:, top_k]
        images = products @ coefficients[:, top_k]
        block = _orthonormalize_block(product, basis)
        if (
            not block.size
            or (
                np.linalg.norm(images - vectors * values, axis=0) <= tolerance * values
            ).all()
        ):
            return values, vectors, images


def _orthonormalize_block(block: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalize ``block`` against ``basis``. A second projection removes the rounding error of the first."""
    directions, singular_values, _ = np.linalg.svd(
        block - basis @ (basis.T @ block), full_matrices=False
    )
    directions = directions[:, singular_values > 1e-13 * np.linalg.norm(block)]
    return np.linalg.qr(directions - basis @ (basis.T @ directions)).Q


def _multiply_by_gram(
    tickers: DataFrame, days: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Multiply X X' by ``block``. Each task computes a partial sum over its tickers, and Spark aggregates the sums."""
    vector_cols = [f"vector_{i}" for i in range(block.shape[1])]
    max_cells = rows_per_task(tickers.sparkSession)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(block)
        for _, scores in _iter_column_blocks(batches, days, max_cells):
            total += scores @ (scores.T @ block)
        yield pa.record_batch([days, *total.T], ["day", *vector_cols])

    sums = (
        tickers.mapInArrow(
            multiply_partition, f"day int, {double_columns_ddl(*vector_cols)}"
        )
        .groupBy("day")
        .sum(*vector_cols)
    )
    return np.column_stack(sums.toArrow().sort_by("day").columns[1:])


def _compute_loadings(
    tickers: DataFrame, days: np.ndarray, vectors: np.ndarray
) -> DataFrame:
    max_cells = rows_per_task(tickers.sparkSession)

    def project_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for symbols, scores in _iter_column_blocks(batches, days, max_cells):
            for factor_id, loadings in enumerate(vectors.T @ scores, 1):
                factor_ids = np.full(len(symbols), factor_id, np.int32)
                yield pa.record_batch(
                    [factor_ids, symbols, loadings], ["factor", "ticker", "loading"]
                )

    return tickers.mapInArrow(
        project_partition, "factor int, ticker string, loading double"
    )


def _iter_column_blocks(
    batches: Iterable[pa.RecordBatch], days: np.ndarray, max_cells: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield tickers and their columns of X, in chunks of up to ``max_cells`` entries but at least one column."""
    chunk_size = max(max_cells // len(days), 1)
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            chunk = batch.slice(offset, chunk_size)
            yield chunk["ticker"], unpack(chunk["series"], "score", days)
