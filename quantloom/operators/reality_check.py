"""White's Reality Check (2000): test whether the best of many related strategies significantly beats a benchmark.

The stationary bootstrap (Politis and Romano, 1994) resamples blocks of random length, preserving volatility clustering.
All strategies use the same resamples, preserving their correlations. Near-duplicate strategies therefore do not raise
the significance threshold, whereas a deflated Sharpe ratio would count each as a separate trial.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quantloom.functions.scalars import to_columns
from quantloom.operators.reporting import attach_summaries
from quantloom.runtime import checkpointed, rows_per_task

_RESAMPLE_BATCH_SIZE = 250
# When sizing tasks, each configuration's return series counts as this many rows.
_ROWS_PER_CURVE = 1000


@dataclass(frozen=True)
class BootstrapConfig:
    """Stationary bootstrap settings. At each step, a new block starts with probability ``restart_chance``."""

    resamples: int = 10_000
    restart_chance: float = 0.1
    seed: int = 0

    def __post_init__(self) -> None:
        if self.resamples < 1 or not 0 < self.restart_chance <= 1:
            raise ValueError(
                "A bootstrap needs at least one resample, and a restart chance in (0, 1]."
            )

    def places(self, resample_id: int, n_dates: int) -> np.ndarray:
        """Return the date indices of one resample, wrapping around at the end of the calendar.

        The RNG is counter-based, so any task can generate any resample and task retries are deterministic.
        """
        draws = np.random.Generator(
            np.random.Philox(key=self.seed, counter=[0, resample_id, 0, 0])
        ).random(n_dates)
        # A scaled draw below 1 starts a new block. It is then uniform on [0, 1), so it also picks the start index.
        draws[1:] /= self.restart_chance
        steps = np.arange(n_dates)
        block_starts = np.maximum.accumulate(np.where(draws < 1, steps, 0))
        return (
            (draws[block_starts] * n_dates).astype(np.int64) + steps - block_starts
        ) % n_dates


DEFAULT_BOOTSTRAP = BootstrapConfig()


def reality_check(
    curves: DataFrame,
    benchmark: DataFrame,
    bootstrap: BootstrapConfig = DEFAULT_BOOTSTRAP,
) -> DataFrame:
    """Compute the ``mean_excess`` return over the benchmark and its bootstrap p-values for each ``config_id``.

    ``curves`` has ``dates`` and ``net_ret`` arrays, and ``benchmark`` has a ``net_ret`` row for each of the same dates.
    The bootstrap statistic is a configuration's resampled mean excess minus its observed one. ``p_alone`` is the
    fraction of resamples in which its own statistic is at least its ``mean_excess``, and ``p_adjusted`` is the
    fraction in which the maximum statistic across all configurations is.

    Each task evaluates one bucket of configurations on one shard of the resamples. It emits only an exceedance count
    per configuration and the maximum statistic per resample, so the full matrix of statistics is never materialized.
    """
    spark = curves.sparkSession
    excess_df = checkpointed(_compute_excess_returns(curves, benchmark))
    n_buckets = max(
        math.ceil(excess_df.count() * _ROWS_PER_CURVE / rows_per_task(spark)), 1
    )
    n_batches = math.ceil(bootstrap.resamples / _RESAMPLE_BATCH_SIZE)
    n_shards = min(
        math.ceil(2 * spark.sparkContext.defaultParallelism / n_buckets), n_batches
    )

    def run_bootstrap(bucket: pa.Table) -> pa.Table:
        batch_ids = range(bucket["share"][0].as_py(), n_batches, n_shards)
        return pa.concat_tables(
            _count_exceedances(bucket.sort_by("config_id"), bootstrap, batch_ids),
            promote_options="default",
        )

    stats_df = checkpointed(
        excess_df.selectExpr("*", f"pmod(xxhash64(config_id), {n_buckets}) AS bundle")
        .selectExpr("*", f"explode(sequence(0, {n_shards - 1})) AS share")
        .repartition(n_buckets * n_shards, "bundle", "share")
        .groupBy("bundle", "share")
        .applyInArrow(
            run_bootstrap,
            "resample long, best_luck double, config_id string, n_lucky long",
        )
        .groupBy("resample", "config_id")
        .agg(*to_columns("max(best_luck) AS best_luck", "sum(n_lucky) AS n_lucky"))
    )
    counts_df = excess_df.drop("excess").join(
        stats_df.select("config_id", "n_lucky"), "config_id"
    )
    return attach_summaries(
        counts_df, stats_df.selectExpr("collect_list(best_luck) AS best_lucks")
    ).selectExpr(
        "config_id",
        "mean_excess",
        f"n_lucky / {bootstrap.resamples} AS p_alone",
        f"size(filter(best_lucks, luck -> luck >= hurdle)) / {bootstrap.resamples} AS p_adjusted",
    )


def _compute_excess_returns(curves: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Compute the daily ``excess`` returns, their mean and the ``hurdle`` threshold for counting exceedances.

    The threshold is slightly below the mean so that floating-point noise does not break ties.
    """
    benchmark_series = benchmark.selectExpr(
        "sort_array(collect_list(struct(date, net_ret))) AS market"
    )
    mismatch_error = (
        "raise_error('The benchmark must have the same dates as the curves.')"
    )
    excess_expr = f"IF(dates = market.date, zip_with(net_ret, market.net_ret, (own, other) -> own - other), {mismatch_error})"
    return (
        attach_summaries(
            curves.select("config_id", "dates", "net_ret"), benchmark_series
        )
        .selectExpr("config_id", f"{excess_expr} AS excess")
        .selectExpr(
            "*",
            "aggregate(excess, 0D, (total, one) -> total + one) / size(excess) AS mean_excess",
        )
        .selectExpr("*", "mean_excess - 1e-12D * abs(mean_excess) - 1e-16D AS hurdle")
    )


def _count_exceedances(
    bucket: pa.Table, bootstrap: BootstrapConfig, batch_ids: range
) -> Iterator[pa.Table]:
    excess = pc.list_flatten(bucket["excess"]).to_numpy().reshape(len(bucket), -1).T
    n_dates = len(excess)
    thresholds = bucket["hurdle"].to_numpy()
    centered = (excess - bucket["mean_excess"].to_numpy()) / n_dates
    n_exceedances = np.zeros(len(bucket), np.int64)
    for batch_id in batch_ids:
        resample_ids = np.arange(
            batch_id * _RESAMPLE_BATCH_SIZE,
            min((batch_id + 1) * _RESAMPLE_BATCH_SIZE, bootstrap.resamples),
        )
        draw_counts = [
            np.bincount(bootstrap.places(i, n_dates), minlength=n_dates)
            for i in resample_ids
        ]
        bootstrap_stats = np.array(draw_counts, float) @ centered
        n_exceedances += (bootstrap_stats >= thresholds).sum(axis=0)
        yield pa.table(
            {"resample": resample_ids, "best_luck": bootstrap_stats.max(axis=1)}
        )
    yield pa.table({"config_id": bucket["config_id"], "n_lucky": n_exceedances})
