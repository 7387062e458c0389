"""Probability of backtest overfitting via combinatorially symmetric cross-validation (Bailey et al., 2017).

The calendar is divided into blocks, and each combination of half the blocks defines a train/test *split*. If the best
configuration in training tends to rank in the bottom half on the test blocks, the selection is fitting noise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quantloom.functions import ratios
from quantloom.functions.scalars import denoised, to_columns, is_finite
from quantloom.operators.reporting import attach_summaries
from quantloom.runtime import checkpointed, estimate_task_count


def overfitting_probability(curves: DataFrame, blocks: int = 16) -> DataFrame:
    """Return each split's in-sample ``winner_id``, its ``test_rank`` from 0 to 1, and the overall ``overfit_prob``.

    ``curves`` holds the daily ``net_ret`` of each ``config_id`` as an array. Bit ``b`` of ``split_id`` is set if block
    ``b`` is in the training set. Only configurations with a finite Sharpe ratio on both halves are candidates, and
    splits with no candidates are omitted. ``overfit_prob`` is the fraction of rows with ``test_rank`` at most 0.5.
    """
    if blocks % 2 or not 2 <= blocks <= 20:
        raise ValueError(
            f"The number of blocks must be even and from 2 to 20, not {blocks}."
        )
    sort_key = (
        f"struct(-{denoised('train_sharpe')}, config_id, train_sharpe, test_sharpe)"
    )
    diff_sign = f"signum({denoised('winner.test_sharpe')} - {denoised('test_sharpe')})"
    splits = checkpointed(
        _compute_split_sharpes(curves, blocks)
        .selectExpr(
            "*",
            f"min(IF(is_candidate, {sort_key}, NULL)) OVER (PARTITION BY split_id) AS winner",
        )
        .where("is_candidate")
        .groupBy("split_id", "winner")
        .agg(
            *to_columns(
                "count(*) AS n_candidates",
                f"0.5D + sum({diff_sign}) / 2 / (count(*) + 1) AS test_rank",
            )
        )
        .selectExpr(
            "split_id",
            "n_candidates",
            "winner.config_id AS winner_id",
            "winner.train_sharpe",
            "winner.test_sharpe",
            "test_rank",
        )
    )
    return attach_summaries(
        splits, splits.selectExpr("avg(double(test_rank <= 0.5D)) AS overfit_prob")
    )


def _compute_split_sharpes(curves: DataFrame, blocks: int) -> DataFrame:
    """Compute the train and test Sharpe ratios for every configuration and split.

    Moments are pre-aggregated for every subset of the early blocks and of the late blocks, so the train and test
    sets of a split each need only one more merge.
    """
    half = blocks // 2
    empty_moments = "named_struct('n', 0D, 'mean', 0D, 'squares', 0D)"

    def subset_moments_expr(first_block: int) -> str:
        selected_moments = f"filter(parts, part -> getbit(shiftleft(subset, {first_block}), part.block) = 1).moments"
        pooled_moments = f"aggregate({selected_moments}, {empty_moments}, (a, b) -> {_merge_moments_expr('a', 'b')})"
        return f"transform(sequence(0, {2**half - 1}), subset -> {pooled_moments})"

    def moments_expr(block_mask: str) -> str:
        return _merge_moments_expr(
            f"early[{block_mask} % {2**half}]",
            f"late[shiftright({block_mask}, {half})]",
        )

    def sharpe_expr(sample: str) -> str:
        return f"{ratios.sharpe(f'{sample}.mean', f'sqrt(try_divide({sample}.squares, {sample}.n - 1))')} AS {sample}_sharpe"

    block_moments = "struct(double(count(*)) AS n, avg(net_ret) AS mean, var_pop(net_ret) * count(*) AS squares)"
    return (
        curves.selectExpr(
            "config_id",
            "size(net_ret) AS days",
            "posexplode(net_ret) AS (day, net_ret)",
        )
        .groupBy("config_id", *to_columns(f"int({blocks}L * day div days) AS block"))
        .agg(*to_columns(f"{block_moments} AS moments"))
        .groupBy("config_id")
        .agg(*to_columns("sort_array(collect_list(struct(block, moments))) AS parts"))
        .selectExpr(
            "config_id",
            f"{subset_moments_expr(0)} AS early",
            f"{subset_moments_expr(half)} AS late",
        )
        .repartition(estimate_task_count(curves.sparkSession), "config_id")
        .selectExpr("*", f"explode(sequence(0, {2**blocks - 1})) AS split_id")
        .where(f"bit_count(split_id) = {half}")
        .selectExpr(
            "*",
            f"{moments_expr('split_id')} AS train",
            f"{moments_expr(f'({2**blocks - 1} - split_id)')} AS test",
        )
        .selectExpr("split_id", "config_id", sharpe_expr("train"), sharpe_expr("test"))
        .selectExpr(
            "*",
            f"{is_finite('train_sharpe')} AND {is_finite('test_sharpe')} AS is_candidate",
        )
    )


def _merge_moments_expr(a: str, b: str) -> str:
    """Build a SQL expression that merges the count, mean and sum of squared deviations of two samples."""
    delta = f"({b}.mean - {a}.mean)"
    b_weight = f"({b}.n / greatest({a}.n + {b}.n, 1D))"
    sum_squares = f"{a}.squares + {b}.squares + {delta} * {delta} * {a}.n * {b_weight}"
    return f"named_struct('n', {a}.n + {b}.n, 'mean', {a}.mean + {delta} * {b_weight}, 'squares', {sum_squares})"
