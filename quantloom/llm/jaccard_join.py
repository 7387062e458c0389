"""Exact self-join of documents on the Jaccard similarity of their word shingle sets.

1. Deduplicate identical shingle sets, so each group of exact duplicates is searched once as a single *set*.
2. Prune sets with too many unique shingles to match any other set, before their text is read again.
3. Apply prefix filtering: with shingles ordered rarest first, two similar sets share several prefix shingles. Use the
   prefixes to partition the sets into tiles of bounded size and to determine which other tiles each set must probe.
4. Build an inverted index per tile and run a T-occurrence search for the members that reach the required overlap.
5. Emit match counts and a spanning forest per tile, never all pairs. Merge the forests into connected components.

Steps 2 and 3 prune only pairs that cannot match. Shingles are identified by a 64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import batched, chain, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
)
from pyspark.sql.pandas.types import from_arrow_type

from quantloom.llm.batches import map_texts, mix_hashes
from quantloom.llm.components import connected_components
from quantloom.llm.frames import document_key
from quantloom.llm.inverted_lists import InvertedIndex
from quantloom.operators.joins import broadcast_or_salted_join, lookup_join
from quantloom.runtime import checkpointed, stored, estimate_task_count

_SET_SUMMARY_TYPE = pa.struct(
    {
        "size": pa.int64(),
        "digest": pa.binary(),
        "head": pa.list_(pa.int64()),
        "needed": pa.int32(),
        "spare": pa.int32(),
    }
)
_TILE_RESULT_TYPE = pa.struct(
    {"set": pa.int64(), "links": pa.int64(), "joins": pa.list_(pa.int64())}
)
# Extra prefix length, as a fraction of the set size, beyond the number of shingles a matching set may be missing.
_HEAD_MARGIN = Fraction(1, 20)
# Shingles that occur in at most this many sets are treated as equally rare, which keeps the frequency table small.
_RARE_SHINGLE_THRESHOLD = 16


@dataclass(frozen=True)
class JaccardSettings:
    """Jaccard matching settings. The tile limits, in sets and in shingles, affect performance but never the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    tile_sets: int = 2048
    tile_shingles: int = 1 << 21

    def __post_init__(self) -> None:
        if (
            not 0 < self.ratio <= 1
            or min(self.shingle_words, self.tile_sets, self.tile_shingles) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and all sizes must be positive."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class _TileEntry(NamedTuple):
    anchor: int
    part: int
    is_visitor: bool
    set: int
    copies: int
    shingles: np.ndarray


def find_similarity_groups(
    docs: DataFrame,
    settings: JaccardSettings = JaccardSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``n_links`` of each row.

    ``n_links`` is the number of other rows that meet the similarity threshold, and ``component_id`` is the smallest id
    in the row's connected component. Words are split on ASCII whitespace, A-Z is lowercased, and texts are never
    truncated. A text with fewer words than the shingle size forms one shingle. Null and blank texts match nothing.

    Duplicate rows are preserved and match each other. Rows with a null id are matched normally, and ``component_id``
    is null only if every id in the component is null. Other columns are ignored, and empty input gives an empty
    result. ``docs`` is scanned twice.
    """
    keyed_docs = docs.select(
        document_key(docs[id_col], docs[text_col]).alias("key"),
        docs[text_col].alias("text"),
    )
    summarized = keyed_docs.select(
        "key", _summarize_set(col("text"), settings).alias("outline")
    )
    summaries = stored(
        summarized.select(
            "key", "outline.*", monotonically_increasing_id().alias("set")
        ),
        "shingle-heads",
    )
    sets = checkpointed(
        summaries.where("size > 0")
        .groupBy("digest")
        .agg(
            F.min("set").alias("set"),
            F.min("key.id").alias("first"),
            count("*").alias("copies"),
        )
    )
    matches = checkpointed(
        _search_tiles(
            _filter_candidate_sets(keyed_docs, summaries, sets, settings), settings
        )
    )

    components = connected_components(
        matches.select(col("set").alias("a"), explode("joins").alias("b"))
    )
    with_roots = checkpointed(
        sets.join(components.withColumnRenamed("node", "set"), "set", "left")
        .join(matches.groupBy("set").agg(F.sum("links").alias("links")), "set", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(root, set) AS root",
            "coalesce(links, 0) + copies - 1 AS n_links",
        )
    )
    labeled = lookup_join(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first").alias("leader")),
        ["root"],
        "digest",
    )
    return lookup_join(
        summaries,
        labeled.select("digest", "leader", "n_links"),
        ["digest"],
        "set",
        "left",
    ).select(
        col("key.id").alias(id_col),
        col("size").alias("n_shingles"),
        coalesce("leader", "key.id").alias("component_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def _shingle_sets(texts: pa.Array, shingle_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""
    for content in texts.cast(pa.large_binary()).to_pylist():
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, content.lower().split()), np.uint64
        )
        hashes = word_hashes
        for offset in range(1, min(shingle_words, len(word_hashes))):
            hashes = mix_hashes(hashes[:-1]) + word_hashes[offset:]
        hashes = np.sort(hashes.view(np.int64))
        yield np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def _summarize_set(text: Column, settings: JaccardSettings) -> Column:
    """Return a struct with the ``size``, ``digest`` and hash-ordered prefix (``head``) of a text's shingle set.

    ``needed`` is the number of prefix shingles a match must share, and ``spare`` is the rest of the prefix length.
    The prefix exceeds the number of shingles a matching set may be missing by a margin. The first k shingles shared
    by two matching sets therefore lie in both prefixes, where k is the smaller margin. This holds for any global
    ordering of the shingles.
    """
    threshold = settings.ratio

    def summarize_shingles(shingles: np.ndarray) -> tuple:
        min_overlap = math.ceil(threshold * len(shingles))
        prefix = shingles[
            : len(shingles) - min_overlap + math.ceil(_HEAD_MARGIN * len(shingles))
        ]
        min_prefix_overlap = math.ceil(_HEAD_MARGIN * min_overlap)
        return (
            len(shingles),
            xxhash.xxh3_128_digest(shingles),
            prefix,
            min_prefix_overlap,
            len(prefix) - min_prefix_overlap,
        )

    def summarize_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(summarize_shingles, _shingle_sets(texts, settings.shingle_words)),
            _SET_SUMMARY_TYPE,
        )

    return map_texts(
        summarize_batch, from_arrow_type(_SET_SUMMARY_TYPE).simpleString(), text
    )


def _filter_candidate_sets(
    keyed_docs: DataFrame,
    summaries: DataFrame,
    sets: DataFrame,
    settings: JaccardSettings,
) -> DataFrame:
    """Keep the sets with at most ``spare`` shingles unique to their ``head``, and store their full ``shingles``."""
    distinct_sets = broadcast_or_salted_join(
        summaries, sets.select("set", "copies"), ["set"], "set"
    )
    unique_counts = (
        distinct_sets.select("set", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set").alias("set"), count("*").alias("holders"))
        .where("holders = 1")
        .groupBy("set")
        .count()
    )
    candidates = (
        distinct_sets.drop("head")
        .join(unique_counts, "set", "left")
        .where("coalesce(count, 0) <= spare")
    )
    summary_cols = ("set", "copies", "size", "needed", "spare")
    candidate_docs = lookup_join(
        keyed_docs, candidates.select("key", *summary_cols), ["key"], "key"
    ).dropDuplicates(["set"])

    def shingle_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            _shingle_sets(texts, settings.shingle_words), pa.list_(pa.int64())
        )

    shingles = map_texts(shingle_batch, "array<long>", col("text"))
    return stored(
        candidate_docs.select(*summary_cols, shingles.alias("shingles")), "shingle-sets"
    )


def _count_prefix_hubs(sets: DataFrame) -> DataFrame:
    """Count the shingles of each set's rarest-first prefix per hub, returning ``set, hub, count``.

    The *hub* of a shingle that occurs in several prefixes is the smallest set id among those prefixes.
    """
    occurrences = sets.select("set", explode("shingles").alias("shingle"))
    with_counts = lookup_join(
        occurrences,
        occurrences.groupBy("shingle")
        .count()
        .where(col("count") > _RARE_SHINGLE_THRESHOLD),
        ["shingle"],
        "set",
    )
    frequent = with_counts.groupBy("set").agg(
        expr("sort_array(collect_list(struct(count, shingle))).shingle AS common")
    )
    rarest_first_expr = (
        "IF(common IS NULL, shingles, concat(array_except(shingles, common), common))"
    )
    prefix_expr = f"slice({rarest_first_expr}, 1, needed + spare)"
    prefixes = stored(
        sets.join(frequent, "set", "left").selectExpr(
            "set", f"explode({prefix_expr}) AS shingle"
        ),
        "prefixes",
    )
    shingle_hubs = (
        prefixes.groupBy("shingle")
        .agg(F.min("set").alias("hub"), count("*").alias("count"))
        .where("count > 1")
    )
    return checkpointed(
        lookup_join(prefixes, shingle_hubs.drop("count"), ["shingle"], "set")
        .groupBy("set", "hub")
        .count()
    )


def _assign_tiles(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Assign each ``set`` to tiles keyed by ``anchor, part``, so that each matching pair is compared in exactly one.

    A set's anchor is the most frequent hub in its prefix, which near duplicates tend to share. The sets of an anchor
    are hash-partitioned into parts. A set is indexed as a member of its own tile. As a *visitor*, it also probes the
    earlier tiles of every anchor whose sets could reach the required prefix overlap, based on a per-hub upper bound.
    A phrase shared by chance is therefore not enough to trigger a probe.
    """
    hub_counts = _count_prefix_hubs(sets)
    anchors = hub_counts.groupBy("set").agg(
        expr("min(struct(-count, hub)).hub AS anchor")
    )
    anchored_sets = checkpointed(
        anchors.join(sets.select("set", "size", "needed"), "set")
    )
    anchored_counts = hub_counts.join(
        anchored_sets.withColumnRenamed("anchor", "home"), "set"
    )
    max_counts = anchored_counts.groupBy("hub", col("home").alias("anchor")).agg(
        F.max("count").alias("offered")
    )
    candidates = lookup_join(anchored_counts, max_counts, ["hub"], "set").where(
        "anchor <= home"
    )
    overlap_bounds = candidates.groupBy("set", "needed", "home", "anchor").agg(
        F.sum(least("count", "offered")).alias("common")
    )
    assignments = checkpointed(overlap_bounds.where("common >= needed"))

    load_factor = greatest(
        count("*") / settings.tile_sets, F.sum("size") / settings.tile_shingles
    )
    part_counts = anchored_sets.groupBy("anchor").agg(
        least(ceil(load_factor), count("*")).alias("parts")
    )
    return (
        lookup_join(assignments, part_counts, ["anchor"], "set")
        .selectExpr(
            "*", "IF(anchor = home, pmod(xxhash64(set), parts), NULL) AS own_part"
        )
        .selectExpr("*", "explode(sequence(0, coalesce(own_part, parts - 1))) AS part")
        .selectExpr("set", "anchor", "part", "NOT (part <=> own_part) AS is_visitor")
    )


def _search_tiles(sets: DataFrame, settings: JaccardSettings) -> DataFrame:
    """Return matching row counts (``links``) and spanning forest edges (``joins``) per tile and matched ``set``."""

    def iter_entries(batch: pa.RecordBatch) -> Iterator[_TileEntry]:
        scalar_columns = (batch[name].to_pylist() for name in _TileEntry._fields[:-1])
        return map(
            _TileEntry,
            *scalar_columns,
            (shingles.values.to_numpy() for shingles in batch["shingles"]),
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = groupby(
            chain.from_iterable(map(iter_entries, batches)),
            lambda entry: (entry.anchor, entry.part),
        )
        results = chain.from_iterable(
            _search_tile(tile, settings.ratio) for _, tile in tiles
        )
        return map(
            pa.RecordBatch.from_struct_array,
            map(partial(pa.array, type=_TILE_RESULT_TYPE), batched(results, 4096)),
        )

    return (
        sets.join(_assign_tiles(sets, settings), "set")
        .repartition(estimate_task_count(sets.sparkSession), "anchor", "part")
        .sortWithinPartitions("anchor", "part", "is_visitor")
        .select(*_TileEntry._fields)
        .mapInArrow(search_partition, from_arrow_type(_TILE_RESULT_TYPE))
    )


def _search_tile(
    entries: Iterable[_TileEntry], threshold: Fraction
) -> Iterator[tuple[int, int, list[int]]]:
    """Index a tile's members, then query each member against earlier members and each visitor against all members.

    Members must precede visitors in ``entries``.
    """
    groups = groupby(entries, lambda entry: entry.is_visitor)
    has_no_members, members = next(groups)
    if has_no_members:
        return
    members = list(members)
    index = InvertedIndex([member.shingles for member in members], threshold)
    set_ids, row_counts = np.array(
        [(member.set, member.copies) for member in members]
    ).T
    roots = np.arange(len(members))
    match_counts = np.zeros(len(members), np.int64)

    for i, query in enumerate(chain(members, next(groups, (True, ()))[1])):
        matches = index.similar(query.shingles, among=min(i, len(members))) if i else ()
        if len(matches):
            match_counts[matches] += query.copies
            matched_roots = np.flatnonzero(np.bincount(roots[matches]))
            if len(matched_roots) > 1:
                roots[np.isin(roots, matched_roots)] = matched_roots[0]
            roots[i : i + 1] = matched_roots[0]
            yield query.set, row_counts[matches].sum(), set_ids[matched_roots].tolist()
    yield from ((set_ids[i], match_counts[i], []) for i in np.flatnonzero(match_counts))
