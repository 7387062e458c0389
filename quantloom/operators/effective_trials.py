"""Estimate the effective number of independent trials in a study from its correlated return series.

The estimate is the effective rank (Roy and Vetterli, 2007) of the trials' cosine similarity matrix. The trial-by-trial
and date-by-date Gram matrices have the same positive eigenvalues, so each study uses the smaller one. Its size is then
bounded by the number of dates squared, regardless of the trial count, and it is aggregated from per-block products.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quantloom.functions import ratios
from quantloom.functions.ratios import TRADING_DAYS
from quantloom.functions.scalars import denoised, to_columns, nan_to_null
from quantloom.operators.joins import lookup_join
from quantloom.operators.metrics import MOMENT_EXPRS, with_deflated_sharpe
from quantloom.operators.packed import pack
from quantloom.runtime import checkpointed, rows_per_task


def evaluate_studies(
    returns: DataFrame, min_returns: int = 10, periods: int = TRADING_DAYS
) -> DataFrame:
    """Return ``n_trials``, ``n_usable``, ``n_effective``, ``best_trial`` and its ``dsr_prob`` per ``study_id``.

    ``returns`` has one ``ret`` per ``study_id``, ``trial`` and ``date``. Duplicate rows are dropped, and null and NaN
    returns are ignored. A trial is usable if it has at least ``min_returns`` returns and is not constant. Each usable
    trial is mean-centered, with missing dates treated as 0.

    ``n_effective`` is 1 for identical trials and ``n_usable`` for uncorrelated ones. It is rounded to the nearest
    integer to deflate the best trial's Sharpe ratio. ``n_effective``, ``best_trial`` and ``dsr_prob`` are null for a
    study with no usable trials.
    """
    deduplicated = returns.selectExpr(
        "study_id", "trial", "date", f"{nan_to_null('ret')} AS ret"
    ).distinct()
    trials = checkpointed(
        pack(
            deduplicated, ["study_id", "trial"], ["ret"], "series", *MOMENT_EXPRS
        ).selectExpr("*", f"n >= {min_returns:d} AND deviation >= 1e-12D AS is_usable")
    )
    sharpe = denoised(ratios.sharpe("mean", "deviation", periods))
    ranking_struct = (
        f"struct(-{sharpe} AS lag, trial, n, mean, deviation, skewness, kurtosis)"
    )
    studies = checkpointed(
        trials.groupBy("study_id").agg(
            *to_columns(
                "count(*) AS n_trials",
                "count_if(is_usable) AS n_usable",
                "least(sum(n), max(array_max(series.day)) - min(array_min(series.day)) + 1) AS most_dates",
                f"min({ranking_struct}) FILTER (WHERE is_usable) AS best",
            )
        )
    )
    ranks = _compute_effective_ranks(
        _compute_gram_entries(_normalized_matrix_entries(trials, studies))
    )
    best = studies.join(ranks, "study_id", "left").selectExpr(
        "*", "best.*", "bigint(round(n_effective)) AS rounded"
    )
    return with_deflated_sharpe(best, "rounded", periods).selectExpr(
        "study_id",
        "n_trials",
        "n_usable",
        "n_effective",
        "trial AS best_trial",
        "IF(n_usable > 0, dsr_prob, NULL) AS dsr_prob",
    )


def _normalized_matrix_entries(trials: DataFrame, studies: DataFrame) -> DataFrame:
    """Center each usable trial, scale it to unit norm and return the result as sparse matrix entries.

    ``label`` indexes the shorter axis and ``along`` the longer one. The longer axis is hash-partitioned into blocks
    sized for one task, or larger where needed so that a block's input outweighs its partial Gram matrix.
    """
    short_dim = "least(n_usable, most_dates)"
    long_dim = "greatest(n_usable, most_dates)"
    layouts = studies.where("n_usable > 0").selectExpr(
        "study_id",
        "n_usable > most_dates AS is_by_date",
        f"ceil({long_dim} / greatest({rows_per_task(trials.sparkSession)} / {short_dim}, {short_dim} / 4)) AS blocks",
    )
    return (
        lookup_join(trials.where("is_usable"), layouts, ["study_id"], "trial")
        .selectExpr(
            "*",
            "xxhash64(trial) AS number",
            "inline(arrays_zip(series.day, series.ret))",
        )
        .selectExpr(
            "study_id",
            "blocks",
            "IF(is_by_date, day, number) AS label",
            "IF(is_by_date, number, day) AS along",
            "(ret - mean) / deviation / sqrt(n - 1) AS value",
        )
        .selectExpr(
            "study_id",
            "pmod(xxhash64(along), blocks) AS block",
            "label",
            "along",
            "value",
        )
    )


def _compute_gram_entries(entries: DataFrame) -> DataFrame:
    """Compute the lower triangle (``a >= b``) of each study's Gram matrix by summing ``product`` over its blocks."""

    def block_gram(block: pa.Table) -> pa.Table:
        labels, row_indices = np.unique(block["label"].to_numpy(), return_inverse=True)
        column_labels, column_indices = np.unique(
            block["along"].to_numpy(), return_inverse=True
        )
        matrix = np.zeros((len(labels), len(column_labels)))
        matrix[row_indices, column_indices] = block["value"].to_numpy()
        gram = np.tril(matrix @ matrix.T)
        a, b = gram.nonzero()
        study_ids = pa.repeat(block["study_id"][0], len(a))
        return pa.table(
            {
                "study_id": study_ids,
                "a": labels[a],
                "b": labels[b],
                "product": gram[a, b],
            }
        )

    partials = entries.groupBy("study_id", "block").applyInArrow(
        block_gram, "study_id long, a long, b long, product double"
    )
    return partials.groupBy("study_id", "a", "b").agg(F.sum("product").alias("product"))


def _compute_effective_ranks(gram_entries: DataFrame) -> DataFrame:
    def effective_rank(study: pa.Table) -> pa.Table:
        a = study["a"].to_numpy()
        b = study["b"].to_numpy()
        labels = np.union1d(np.unique(a), np.unique(b))
        lower_triangle = np.zeros((len(labels), len(labels)))
        lower_triangle[labels.searchsorted(a), labels.searchsorted(b)] = study[
            "product"
        ].to_numpy()
        spectrum = np.linalg.eigvalsh(lower_triangle) / lower_triangle.trace()
        spectrum = spectrum[spectrum > 0]
        return pa.table(
            {
                "study_id": study["study_id"][:1],
                "n_effective": [np.exp(-spectrum @ np.log(spectrum))],
            }
        )

    return gram_entries.groupBy("study_id").applyInArrow(
        effective_rank, "study_id long, n_effective double"
    )
