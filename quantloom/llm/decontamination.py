"""Detect benchmark contamination in documents using only Spark SQL functions.

1. Slide an item-length window over each document, one word at a time, and compute the SimHash of its shingles.
2. Split the fingerprints into blocks. Two fingerprints within Hamming distance ``radius`` differ by at most
   ``radius // blocks`` bits in some block, so an equi-join against an index of the items' blocks and their bit-flipped
   variants finds every such pair.
3. Keep the pairs whose frequency-weighted Jaccard similarity reaches the threshold. Similarity is computed on the
   shingles themselves, not on their hashes.

A window can only pass the last step if most of its shingles occur in items of the same size. Bounded-size bit filters
test whether a shingle may occur in any item, in a *band* of similar item sizes, and in one exact size. Short
overlapping *passages* are extracted wherever a band's hits are dense, and only these are searched for each item size.
Each distinct passage is searched once, with its windows represented as offsets. False positives from the filters add
work but never change the result.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, groupby, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    arrays_zip,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)

from quantloom.llm.bit_filter import MAX_BITS, bit_filter
from quantloom.llm.expressions import let, long_array, numbers
from quantloom.llm.frames import document_key
from quantloom.operators.joins import unique_column_name, lookup_join, salted_join
from quantloom.runtime import checkpointed, run_concurrently, estimate_task_count

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"

_BITS_PER_HASH = 16
_MIN_STRIDE = 32

_Filter = Callable[[Column], Column]


@dataclass(frozen=True)
class Matching:
    """Criteria for matching a window to an item. ``blocks`` and ``max_filter_bits`` affect performance only.

    Changing one word alters two bigrams, so a threshold of 0.75 tolerates one change in a 15-word item and two in a
    29-word item. At that similarity, fingerprints differ by 11 bits on average and by at most 17 bits in 98% of cases.
    """

    shingle_words: int = 2
    threshold: float = 0.75
    radius: int = 17
    blocks: int = 6
    max_filter_bits: int = MAX_BITS

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or self.radius < 0
            or not 2 <= self.blocks <= 64
        ):
            raise ValueError(
                "Matching needs a threshold in (0, 1], a radius of 0 or more, and 2 to 64 blocks."
            )

    def width(self, n_words: int) -> int:
        """Return the number of words per shingle for an item of ``n_words`` words."""
        return min(n_words, self.shingle_words)

    def shingles(self, n_words: int) -> int:
        return n_words - self.width(n_words) + 1

    def shared_needed(self, n_words: int) -> int:
        """Return the minimum number of shingles two texts of ``n_words`` words must share to reach the threshold."""
        return max(
            1,
            math.ceil(
                2 * self.shingles(n_words) * self.threshold / (1 + self.threshold)
                - 1e-9
            ),
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document and ``benchmark`` item (``item_id, text``) that the document contains.

    Each row has the document id, ``item_id``, and the ``similarity``, ``first_word`` (0-based), ``n_words`` and
    ``differing_bits`` of the best window. Ties go to the earliest window. Clean documents produce no rows.

    Case and punctuation are ignored. An item shorter than a shingle must occur in full. Null texts and texts without
    words never match. A document shorter than an item is treated as a single window whose missing words do not match.
    Memory use is linear in document length, even for repetitive text. Duplicate rows count once, null ids are
    preserved, and other columns are ignored. The result is empty if either input is empty.
    """
    matches = _find_matches(docs, benchmark, matching, id_col, text_col).withColumn(
        "document", col("document.id")
    )
    return _select_best_windows(matches, "document", "item_id").withColumnRenamed(
        "document", id_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching = Matching(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` whose own text has no :func:`find_contamination` match, regardless of their ids."""
    key_col = unique_column_name("document", docs)
    contaminated = (
        _find_matches(docs, benchmark, matching, id_col, text_col)
        .select(col("document").alias(key_col))
        .distinct()
    )
    keyed_docs = docs.withColumn(key_col, document_key(docs[id_col], docs[text_col]))
    return lookup_join(keyed_docs, contaminated, [key_col], key_col, "left_anti").drop(
        key_col
    )


def simhash(shingles: Column, max_shingles: int) -> Column:
    """Compute the SimHash of up to ``max_shingles`` shingles: the bits set in more than half of their XXH64 hashes.

    Several vote counters are packed into each 64-bit word. Each is initialized so that a majority sets its
    second-highest bit.
    """
    counter_bits = next(bits for bits in (8, 16, 32) if max_shingles < 1 << (bits - 1))
    lsb_mask = sum(1 << shift for shift in range(0, 64, counter_bits))

    def majority_bits(hashes: Column, lane: int) -> Column:
        initial = ((1 << (counter_bits - 2)) - 1 - shiftright(F.size(hashes), 1)).cast(
            "long"
        ) * lsb_mask
        votes = aggregate(
            hashes,
            initial,
            lambda acc, x: acc + shiftright(x, lane).bitwiseAND(lsb_mask),
        )
        return shiftleft(shiftright(votes, counter_bits - 2).bitwiseAND(lsb_mask), lane)

    def combine_lanes(hashes: Column) -> Column:
        return functools.reduce(
            lambda a, b: a.bitwiseOR(b),
            (majority_bits(hashes, lane) for lane in range(counter_bits)),
        )

    return let(transform(shingles, lambda shingle: xxhash64(shingle)), combine_lanes)


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    matching: Matching,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return the best window for each distinct passage of a ``document`` and each item that the passage contains."""
    items = benchmark.select(
        "item_id", _extract_words(col("text")).alias("words")
    ).distinct()
    items = checkpointed(
        items.withColumns(
            {"n_words": F.size("words"), "wording": md5(array_join("words", " "))}
        )
    )
    sizes = sorted(
        row.n_words
        for row in items.where("n_words > 0").select("n_words").distinct().collect()
    ) or [1]
    bands = [
        list(band)
        for _, band in groupby(
            sizes, lambda size: (matching.width(size), size.bit_length())
        )
    ]

    deduplicated = items.where("n_words > 0").dropDuplicates(["wording"])
    shingled = deduplicated.withColumn(
        "shingles", _build_shingles(col("words"), matching.shingle_words)
    ).drop("words")
    unique_items = checkpointed(
        shingled.withColumn("fingerprint", simhash(col("shingles"), sizes[-1]))
    )
    global_filter, band_filter, size_filter = _build_shingle_filters(
        unique_items, bands, matching
    )

    candidates = let(
        _extract_words(docs[text_col]),
        lambda words: _candidate_passages(
            words, bands, global_filter, band_filter, matching
        ),
    )
    doc_passages = docs.select(
        document_key(docs[id_col], docs[text_col]).alias("document"), inline(candidates)
    )
    doc_passages = checkpointed(
        doc_passages.withColumn("passage", unhex(md5(to_json("content"))))
    )
    passages = doc_passages.dropDuplicates(["passage"]).select("passage", "content.*")
    passages = checkpointed(
        passages.repartition(estimate_task_count(docs.sparkSession), "passage")
    )

    windows = checkpointed(
        _fingerprint_windows(
            passages, bands, size_filter, _max_repeats_by_size(unique_items), matching
        )
    )
    verified = _verify_candidates(
        _join_within_radius(windows, unique_items, matching),
        passages,
        unique_items,
        matching,
    )
    item_matches = lookup_join(
        checkpointed(verified),
        items.select("wording", "item_id"),
        ["wording"],
        "passage",
    )
    offsets = doc_passages.groupBy("document", "passage").agg(
        F.min("offset").alias("offset")
    )
    return lookup_join(offsets, item_matches, ["passage"], "document").withColumn(
        "first_word", expr("offset + first_word")
    )


def _build_shingle_filters(
    unique_items: DataFrame, bands: list[list[int]], matching: Matching
) -> list[_Filter]:
    """Build three membership filters over item shingles, keyed by shingle, (shingle, band) and (shingle, item size)."""
    band = F.size(
        F.filter(
            lit([sizes[-1] for sizes in bands]),
            lambda max_size: max_size < col("n_words"),
        )
    )
    item_shingles = unique_items.withColumn("band", band).select(
        "n_words", "band", explode("shingles").alias("shingle")
    )
    keys = (
        xxhash64("shingle"),
        xxhash64(xxhash64("shingle"), "band"),
        xxhash64("shingle", "n_words"),
    )
    builders = (
        functools.partial(
            bit_filter,
            item_shingles.select(key),
            _BITS_PER_HASH,
            matching.max_filter_bits,
        )
        for key in keys
    )
    return run_concurrently(unique_items.sparkSession, *builders)


def _candidate_passages(
    words: Column,
    bands: list[list[int]],
    global_filter: _Filter,
    band_filter: _Filter,
    matching: Matching,
) -> Column:
    """Return the ``offset`` and ``content`` of each passage in which a match may start, per band of item sizes.

    A matching window must contain a run of ``run_length`` filter hits with at most ``max_gaps`` misses between them,
    so a single density check covers every size in a band.
    """

    def passages_for_band(hits: Column, band_idx: int) -> Column:
        sizes = bands[band_idx]
        width = matching.width(sizes[0])
        max_size = sizes[-1]
        stride = _band_stride(sizes)
        run_length = matching.shared_needed(sizes[0])
        min_overlaps = map(matching.shared_needed, sizes)
        max_gaps = max(
            (matching.shingles(size) - overlap) // (overlap // run_length)
            for size, overlap in zip(sizes, min_overlaps)
        )

        def passage_offsets(hit: Column) -> Column:
            return array(
                *(
                    start - start % stride
                    for start in (greatest(hit - max_size + 1, lit(0)), hit)
                )
            )

        def build_passage(offset: Column) -> Column:
            length = least(F.size(words) - offset, lit(stride + max_size - 1))
            # Avoid `slice`: inside a lambda it would copy the whole document for every passage.
            positions = sequence(
                offset, offset + greatest(length, lit(max_size)) - width
            )
            shingles = transform(positions, lambda pos: _shingle_at(words, pos, width))
            content = {
                "band": lit(band_idx),
                "is_first": offset == 0,
                "length": length,
                "shingles": shingles,
            }
            fields = (value.alias(name) for name, value in content.items())
            return struct(offset.alias("offset"), struct(*fields).alias("content"))

        dense_hits = F.filter(
            hits,
            lambda hit, i: get(hits, i + run_length - 1) - hit < run_length + max_gaps,
        )
        return transform(
            array_distinct(flatten(transform(dense_hits, passage_offsets))),
            build_passage,
        )

    def passages_for_width(width: int, band_indices: list[int]) -> Column:
        positions = numbers(lit(0), F.size(words) - width)
        keys = transform(
            positions, lambda pos: xxhash64(_shingle_at(words, pos, width))
        )
        hits_by_band = let(
            keys,
            lambda hashes: _hit_positions_by_band(
                hashes, band_indices, global_filter, band_filter
            ),
        )
        return let(
            hits_by_band,
            lambda hits: concat(
                *(
                    passages_for_band(hits[i], band_idx)
                    for i, band_idx in enumerate(band_indices)
                )
            ),
        )

    bands_by_width = groupby(
        range(len(bands)), lambda band_idx: matching.width(bands[band_idx][0])
    )
    return concat(
        *(
            passages_for_width(width, list(band_indices))
            for width, band_indices in bands_by_width
        )
    )


def _max_repeats_by_size(unique_items: DataFrame) -> dict[int, int]:
    """Map each item size to the maximum number of duplicate shingles in any item of that size."""
    repeats = F.size("shingles") - F.size(array_distinct("shingles"))
    return dict(unique_items.groupBy("n_words").agg(F.max(repeats)).collect())


def _fingerprint_windows(
    passages: DataFrame,
    bands: list[list[int]],
    size_filter: _Filter,
    max_repeats: dict[int, int],
    matching: Matching,
) -> DataFrame:
    """Fingerprint the windows that have enough shingles from items of the same size to reach the threshold.

    A window's overlap with an item is at most its distinct shingle count plus ``max_repeats`` for that size. This
    bound prunes windows that just repeat one phrase.
    """

    def map_band_sizes(func: Callable[[int], int]) -> Column:
        return array(
            *(long_array(map(func, sizes)).cast("array<int>") for sizes in bands)
        )[col("band")]

    def min_distinct_shingles(size: int) -> int:
        return matching.shared_needed(size) - max_repeats.get(size, 0)

    size_metrics = {
        "n_words": int,
        "n_shingles": matching.shingles,
        "needed": matching.shared_needed,
        "variety": min_distinct_shingles,
    }
    passage_sizes = passages.select(
        "*",
        inline(
            arrays_zip(
                *(
                    map_band_sizes(func).alias(name)
                    for name, func in size_metrics.items()
                )
            )
        ),
    )
    last_valid_start = expr(
        "IF(is_first, greatest(length - n_words, 0), length - n_words)"
    )
    max_start = least(
        last_valid_start, lit(list(map(_band_stride, bands)))[col("band")] - 1
    )
    keys = transform("shingles", lambda shingle: xxhash64(shingle, "n_words"))
    starts = let(
        _hit_positions(keys, size_filter),
        lambda hits: _candidate_starts(
            hits, col("needed"), col("n_shingles") - 1, max_start
        ),
    )
    window = expr("slice(shingles, first_word + 1, n_shingles)")
    has_enough_distinct = F.size(array_distinct(window)) >= col("variety")
    windows = passage_sizes.withColumn("first_word", explode(starts)).where(
        has_enough_distinct
    )
    return windows.select(
        "passage",
        "first_word",
        "n_words",
        simhash(window, bands[-1][-1]).alias("fingerprint"),
    )


def _verify_candidates(
    candidates: DataFrame,
    passages: DataFrame,
    unique_items: DataFrame,
    matching: Matching,
) -> DataFrame:
    """Return the best candidate reaching the threshold per (passage, item) pair, joining shingles once per pair."""
    windows = collect_list(struct("first_word", "differing_bits")).alias("windows")
    pairs = checkpointed(candidates.groupBy("passage", "wording").agg(windows))
    item_shingles = unique_items.select(
        "wording",
        "n_words",
        _number_repeated_shingles(col("shingles")).alias("original"),
    )
    overlap = F.size(
        array_intersect(
            _number_repeated_shingles(
                expr("slice(shingles, first_word + 1, size(original))")
            ),
            "original",
        )
    )
    scored = (
        salted_join(pairs, checkpointed(item_shingles), ["wording"], "passage")
        .join(passages, "passage")
        .select("*", inline("windows"))
        .withColumn(
            "similarity",
            let(overlap, lambda count: count / (2 * F.size("original") - count)),
        )
    )
    return _select_best_windows(scored, "passage", "wording").where(
        col("similarity") >= matching.threshold
    )


def _select_best_windows(windows: DataFrame, *keys: str) -> DataFrame:
    metric_cols = ("similarity", "first_word", "n_words", "differing_bits")
    best = F.min(struct(-col("similarity"), *metric_cols)).alias("best")
    return (
        windows.groupBy(*keys)
        .agg(best)
        .select(*keys, *(f"best.{name}" for name in metric_cols))
    )


def _join_within_radius(
    windows: DataFrame, unique_items: DataFrame, matching: Matching
) -> DataFrame:
    """Join windows to same-size items whose fingerprints are within the Hamming radius, emitting each pair once."""
    block_bounds = list(
        pairwise(64 * block // matching.blocks for block in range(matching.blocks + 1))
    )
    block_radius = matching.radius // matching.blocks

    def split_blocks(bits: Column) -> Column:
        return array(
            *(
                shiftright(bits, low).bitwiseAND((1 << (high - low)) - 1)
                for low, high in block_bounds
            )
        )

    def flip_masks(width: int) -> Column:
        bit_subsets = (
            bits
            for count in range(block_radius + 1)
            for bits in combinations(range(width), count)
        )
        return long_array(sum(1 << bit for bit in bits) for bits in bit_subsets)

    def explode_blocks(df: DataFrame) -> DataFrame:
        return df.select(
            "*", posexplode(split_blocks(col("fingerprint"))).alias("block", "value")
        )

    def bucket_key(value: Column) -> Column:
        return struct("n_words", "block", value.alias("value")).alias("bucket")

    index = (
        explode_blocks(unique_items)
        .withColumn(
            "flip",
            explode(
                array(*(flip_masks(high - low) for low, high in block_bounds))[
                    col("block")
                ]
            ),
        )
        .select(
            bucket_key(expr("value ^ flip")),
            "wording",
            col("fingerprint").alias("target"),
        )
    )
    probes = explode_blocks(windows).select("*", bucket_key(col("value")))
    diff_mask = expr("fingerprint ^ target")
    block_matches = transform(
        split_blocks(diff_mask), lambda block: bit_count(block) <= block_radius
    )
    return (
        lookup_join(probes, index, ["bucket"], "passage")
        .withColumn("differing_bits", bit_count(diff_mask))
        .where(col("differing_bits") <= matching.radius)
        .where(array_position(block_matches, True) == col("block") + 1)
        .select("passage", "first_word", "wording", "differing_bits")
    )


def _band_stride(sizes: list[int]) -> int:
    """Return the number of window start positions covered by each passage of a band."""
    return max(sizes[-1], _MIN_STRIDE)


def _hit_positions(keys: Column, might_contain: _Filter) -> Column:
    return array_compact(
        transform(keys, lambda key, pos: when(might_contain(key), pos))
    )


def _hit_positions_by_band(
    keys: Column, band_indices: list[int], global_filter: _Filter, band_filter: _Filter
) -> Column:
    """Return the hit positions for each band. Most keys fail the global filter, so they are tested only once."""

    def split_by_band(hits: Column) -> Column:
        return transform(
            lit(band_indices),
            lambda band: F.filter(
                hits, lambda hit: band_filter(xxhash64(keys[hit], band))
            ),
        )

    return let(_hit_positions(keys, global_filter), split_by_band)


def _candidate_starts(
    hits: Column, min_hits: Column, span: Column, max_start: Column
) -> Column:
    """Return each start up to ``max_start`` with at least ``min_hits`` sorted ``hits`` in ``[start, start + span]``."""

    def starts_for_first_hit(hit: Column, i: Column) -> Column:
        after_previous_hit = coalesce(get(hits, i - 1) + 1, lit(0))
        last_required_hit = get(hits, (i + min_hits - 1).cast("int"))
        starts = numbers(
            greatest(after_previous_hit, last_required_hit - span),
            least(hit, max_start),
        )
        return when(last_required_hit.isNotNull(), starts)

    return flatten(array_compact(transform(hits, starts_for_first_hit)))


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(lower(coalesce(text, lit(""))), lit(WORD_PATTERN), 0)


def _shingle_at(words: Column, pos: Column, width: int) -> Column:
    return concat_ws(
        " ", get(words, pos), *(get(words, pos + offset) for offset in range(1, width))
    )


def _build_shingles(words: Column, width: int) -> Column:
    positions = sequence(lit(0), greatest(F.size(words) - width, lit(0)))
    return transform(positions, lambda pos: _shingle_at(words, pos, width))


def _number_repeated_shingles(shingles: Column) -> Column:
    """Suffix duplicate shingles with an occurrence index, so that set intersection acts as multiset intersection."""

    def number_duplicates(sorted_shingles: Column) -> Column:
        def add_suffix(shingle: Column, pos: Column) -> Column:
            suffixed = concat_ws(
                "#", shingle, pos - array_position(sorted_shingles, shingle)
            )
            return when(get(sorted_shingles, pos - 1) == shingle, suffixed).otherwise(
                shingle
            )

        return transform(sorted_shingles, add_suffix)

    return let(sort_array(shingles), number_duplicates)
