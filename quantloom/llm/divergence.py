"""Measure how term distributions diverge between the sources of each language, and find their distinctive terms.

Each source and each language assigns every vocabulary term a smoothed relative frequency, its *share*, as an integer
in parts per billion. Most terms have the source's *floor*, the share for a count of 0. The L1 distance between two
sources is therefore the difference of their floors times the vocabulary size, plus a correction for each term that
either one uses. This avoids materializing the full term-by-source matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count_distinct,
    desc,
    floor,
    greatest,
    lit,
    row_number,
)

from quantloom.llm.batches import sanitize_text
from quantloom.llm.term_index import BLOCK_BYTES, term_frequencies
from quantloom.operators.joins import broadcast_or_salted_join
from quantloom.runtime import checkpointed, rows_per_task, stored, estimate_task_count

SHARE_SCALE = 1_000_000_000

_TILE_KEYS = ["lang", "low", "high", "shard"]
# Estimated number of entries each document adds to the term index's runs. Used to size the index shards.
_ENTRIES_PER_DOCUMENT = 50


@dataclass(frozen=True)
class DivergenceSettings:
    """Settings for the divergence audit. ``block_bytes`` and ``band_sources`` affect performance only."""

    min_documents: int = 30
    smoothing: int = 5
    top_terms: int = 50
    block_bytes: int = BLOCK_BYTES
    band_sources: int = 128

    def __post_init__(self) -> None:
        if (
            min(
                self.min_documents,
                self.smoothing,
                self.top_terms,
                self.block_bytes,
                self.band_sources,
            )
            < 1
        ):
            raise ValueError("All settings of an audit must be positive.")


def compute_source_divergence(
    docs: DataFrame,
    settings: DivergenceSettings = DivergenceSettings(),
    lang_col: str = "lang",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return ``lang, source, part, item, value, rank`` rows for each language and source, in one pass over the texts.

    A language's vocabulary is the V terms that occur in at least ``min_documents`` of its texts. Given N occurrences of
    these terms in total, a term's share is ``1 + floor(1e9 * (count + smoothing) / (N + smoothing * V))``, computed
    exactly.

    * Part 'pair' lists every other source of the language, with the L1 distance between the two sources' shares.
    * Part 'term' lists the source's ``top_terms`` terms whose share most exceeds the language's, with that excess.

    Ranks start at 1 in descending order of value, with ties broken by item in ascending UTF-8 order. A null text,
    language or source is treated as an empty string. Sources without terms are still compared, and all distances are 0
    if the vocabulary is empty. Texts are never truncated and duplicate rows are all counted. Other columns are ignored,
    and an empty input gives an empty result.
    """
    column_mapping = {"lang": lang_col, "source": source_col, "text": text_col}
    texts = docs.select(
        *(
            sanitize_text(docs[column]).alias(name)
            for name, column in column_mapping.items()
        )
    )
    source_idx = row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = checkpointed(
        texts.groupBy("lang", "source").count().withColumn("place", source_idx)
    )

    spark = docs.sparkSession
    n_documents = sources.agg(F.sum("count")).first()[0] or 0
    n_shards = max(
        estimate_task_count(spark),
        estimate_task_count(spark, n_documents * _ENTRIES_PER_DOCUMENT),
    )
    indexed_texts = broadcast_or_salted_join(
        texts, sources.drop("count"), ["lang", "source"], "text"
    ).drop("source")
    term_counts = stored(
        term_frequencies(
            indexed_texts, settings.min_documents, n_shards, settings.block_bytes
        ),
        "term-frequencies",
    )

    source_stats = checkpointed(
        _with_totals(sources.drop("count"), term_counts, settings)
    )
    shares = broadcast_or_salted_join(
        term_counts, source_stats, ["lang", "place"], "term"
    )
    shares = shares.withColumn(
        "share", _scaled_share(col("count"), col("total"), settings)
    )
    pairs = _rank_items(
        _compute_pairwise_distances(shares, source_stats, settings), "pair"
    )
    return pairs.union(
        _rank_items(_compute_excess_shares(shares, settings), "term").where(
            col("rank") <= settings.top_terms
        )
    )


def _with_totals(
    sources: DataFrame, term_counts: DataFrame, settings: DivergenceSettings
) -> DataFrame:
    """Add each source's ``total`` and ``floor``, and its language's totals and ``bands`` and ``shards`` counts."""
    source_totals = term_counts.groupBy("lang", "place").agg(
        F.sum("count").alias("total"), F.count("*").alias("used")
    )
    vocab_sizes = term_counts.groupBy("lang").agg(
        count_distinct("term").alias("n_terms")
    )
    lang_window = Window.partitionBy("lang")
    n_bands = ceil(F.count("*").over(lang_window) / settings.band_sources)
    # Size tiles to keep all tasks busy regardless of language skew, without making a tile smaller than its output.
    spark = sources.sparkSession
    rows_per_tile = min(
        max(term_counts.count() / estimate_task_count(spark), settings.band_sources**2),
        rows_per_task(spark) / 4,
    )
    return (
        sources.join(source_totals, ["lang", "place"], "left")
        .join(vocab_sizes, "lang", "left")
        .fillna(0)
        .withColumns(
            {
                "floor": _scaled_share(lit(0), col("total"), settings),
                "lang_total": F.sum("total").over(lang_window),
                "bands": n_bands,
                "shards": floor(
                    F.sum("used").over(lang_window) / n_bands / rows_per_tile
                )
                + 1,
            }
        )
    )


def _scaled_share(count: Column, total: Column, settings: DivergenceSettings) -> Column:
    """Compute the smoothed share using decimals, since a count of ten billion would overflow a long once scaled."""
    scaled = (count + settings.smoothing).cast("decimal(20, 0)") * SHARE_SCALE
    return 1 + call_function(
        "div", scaled, greatest(total + settings.smoothing * col("n_terms"), lit(1))
    )


def _compute_excess_shares(
    shares: DataFrame, settings: DivergenceSettings
) -> DataFrame:
    # Each term has at most one row per source, so frequent terms do not skew the window partitions.
    lang_share = _scaled_share(
        F.sum("count").over(Window.partitionBy("lang", "term")),
        col("lang_total"),
        settings,
    )
    excess = (col("share") - lang_share).alias("value")
    return shares.select("lang", "source", col("term").alias("item"), excess).where(
        "value > 0"
    )


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("lang", "source").orderBy(desc("value"), "item")
    )
    return items.select(
        "lang", "source", lit(part).alias("part"), "item", "value", rank.alias("rank")
    )


def _compute_pairwise_distances(
    shares: DataFrame, source_stats: DataFrame, settings: DivergenceSettings
) -> DataFrame:
    """Compute the L1 distance between every two sources of a language, tile by tile.

    Sources are grouped into bands, and a tile covers two bands and one shard of the terms. Within a tile, the sources'
    floor rows sort before the term rows.
    """
    band_expr = f"place div {settings.band_sources}"
    common_cols = ("lang", "bands", "place")
    floor_rows = source_stats.selectExpr(
        *common_cols,
        "explode(sequence(0, shards - 1)) AS shard",
        "floor AS share",
        "source",
        "n_terms",
    )
    term_rows = shares.selectExpr(
        *common_cols, "pmod(xxhash64(term), shards) AS shard", "share", "term"
    )
    partial_distances = (
        floor_rows.unionByName(term_rows, allowMissingColumns=True)
        .selectExpr("*", "explode(sequence(0, bands - 1)) AS other")
        .selectExpr(
            "* EXCEPT (bands, other)",
            f"least({band_expr}, other) AS low",
            f"greatest({band_expr}, other) AS high",
        )
        .repartition(estimate_task_count(shares.sparkSession), *_TILE_KEYS)
        .sortWithinPartitions(*_TILE_KEYS, "term", "place")
        .mapInArrow(
            lambda batches: _compute_tile_distances(batches, settings),
            "lang string, source string, item string, value long",
        )
    )
    return partial_distances.groupBy("lang", "source", "item").agg(
        F.sum("value").alias("value")
    )


def _compute_tile_distances(
    batches: Iterator[pa.RecordBatch], settings: DivergenceSettings
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's partial distances between the sources of its two bands."""
    for (lang, low, high, shard), chunks in groupby(
        _rechunk_by_tile(batches),
        lambda chunk: [chunk[key][0].as_py() for key in _TILE_KEYS],
    ):
        sources = next(chunks)
        source_ids = sources["place"].to_numpy()
        floors = sources["share"].to_numpy()
        distances = np.abs(floors - floors[:, None]) * (
            sources["n_terms"][0].as_py() if shard == 0 else 0
        )
        for chunk in chunks:
            term_indices = chunk["term"].dictionary_encode().indices.to_numpy()
            distances += _distance_corrections(
                term_indices,
                np.searchsorted(source_ids, chunk["place"]),
                chunk["share"].to_numpy(),
                floors,
            )

        group_ids = source_ids if low == high else source_ids // settings.band_sources
        left, right = np.nonzero(group_ids != group_ids[:, None])
        columns = [
            pa.repeat(lang, len(left)),
            *map(sources["source"].take, (left, right)),
            distances[left, right],
        ]
        yield pa.record_batch(columns, ["lang", "source", "item", "value"])


def _distance_corrections(
    term_indices: np.ndarray,
    source_indices: np.ndarray,
    shares: np.ndarray,
    floors: np.ndarray,
) -> np.ndarray:
    """Return, for each pair of sources, the L1 distance over the given terms minus the floor-only baseline."""
    share_matrix = np.tile(floors, (term_indices[-1] + 1, 1))
    share_matrix[term_indices, source_indices] = shares
    # A term used by both sources is visited once from each side, so it gets half the weight each time.
    weights = np.full(share_matrix.shape, 2, np.int8)
    weights[term_indices, source_indices] = 1
    doubled_corrections = np.zeros((len(floors), len(floors)), np.int64)
    for source in np.unique(source_indices):
        source_terms = term_indices[source_indices == source]
        deltas = np.abs(
            share_matrix[source_terms] - share_matrix[source_terms, source, None]
        ) - np.abs(floors - floors[source])
        doubled_corrections[source] = (deltas * weights[source_terms]).sum(axis=0)
    return (doubled_corrections + doubled_corrections.T) // 2


def _rechunk_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rechunk sorted batches so that each chunk holds either all floor rows of a tile or all rows of some of its terms."""

    def differs_from_next(values: pa.Array) -> np.ndarray:
        return np.asarray(pc.not_equal(values[1:], values[:-1]).fill_null(False))

    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        is_boundary = np.any(
            [
                differs_from_next(batch["term"].is_null()),
                *(differs_from_next(batch[key]) for key in _TILE_KEYS),
            ],
            axis=0,
        )
        last_term_boundary = np.flatnonzero(
            is_boundary | differs_from_next(batch["term"])
        )[-1:]
        split_points = [
            0,
            *np.union1d(np.flatnonzero(is_boundary), last_term_boundary) + 1,
        ]
        yield from (batch[start:end] for start, end in pairwise(split_points))
        pending = [batch[split_points[-1] :]]
    yield from pending
