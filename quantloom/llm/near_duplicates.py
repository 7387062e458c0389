"""SimHash near-duplicate detection: documents match if their fingerprints are within a given Hamming radius.

Fingerprints are deduplicated first, so each group of exact duplicates is compared once. The distinct fingerprints are
partitioned into tiles by popcount. The popcount difference is a lower bound on the Hamming distance, so only tiles
whose popcounts are within the radius are joined. Their fingerprints are then compared exactly with XOR and popcount.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from quantloom.llm.batches import map_texts
from quantloom.llm.components import connected_components, spanning_forest_edges
from quantloom.llm.frames import document_key
from quantloom.operators.joins import (
    broadcast_or_salted_join,
    unique_column_name,
    salted_join,
)
from quantloom.runtime import checkpointed, estimate_task_count

_TILE = ["shard", "ones", "part"]
_ROWS_IN_CACHE = 32
_HASHES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash matching settings. ``tile_size`` and ``shard_size`` affect performance but never the result."""

    shingle_words: int = 3
    radius: int = 3
    seed: int = 42
    tile_size: int = 4096
    shard_size: int = 32768

    def __post_init__(self) -> None:
        if (
            not 0 <= self.radius < 64
            or min(self.shingle_words, self.tile_size, self.shard_size) < 1
        ):
            raise ValueError(
                "The radius must lie in 0..63, and all sizes must be positive."
            )


def fingerprint(text: Column, settings: SimHashSettings = SimHashSettings()) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is set if it is set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer words than the shingle size forms one
    shingle. Null and blank texts have fingerprint 0.
    """

    def hash_text(content: bytes) -> int:
        words = content.lower().split()
        shingles = zip(
            *(
                words[offset:]
                for offset in range(min(settings.shingle_words, len(words)))
            )
        )
        hashes = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(settings.seed)
            ),
            "<u8",
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASHES_AT_ONCE):
            bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
        return np.packbits(2 * bit_counts > len(hashes)).view("<i8").item()

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(hash_text, texts.cast(pa.large_binary()).to_pylist()), pa.int64()
        )

    return map_texts(hash_batch, "long", text)


def find_near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Duplicate rows are preserved. Rows with a null id are matched normally, and ``component_id`` is null only if
    every id in the component is null. Empty input gives an empty result.
    """
    return _with_representatives(docs, settings, id_col, text_col).select(
        col("key.id").alias(id_col),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns."""
    key_col = unique_column_name("key", docs)
    key_stats = _with_representatives(docs, settings, id_col, text_col).groupBy(
        col("key").alias(key_col)
    )
    key_stats = key_stats.agg(
        count("*").alias("copies"), bool_or(col("key") == col("leader")).alias("leads")
    )
    duplicate_keys = checkpointed(key_stats.where(~col("leads") | (col("copies") > 1)))

    keyed_docs = docs.withColumn(key_col, document_key(docs[id_col], docs[text_col]))
    unique_docs = broadcast_or_salted_join(
        keyed_docs, duplicate_keys.select(key_col), [key_col], key_col, "left_anti"
    ).drop(key_col)
    repeated_representatives = duplicate_keys.where("leads").select(key_col)
    if repeated_representatives.isEmpty():
        return unique_docs

    repeated_docs = broadcast_or_salted_join(
        keyed_docs, repeated_representatives, [key_col], key_col, "left_semi"
    )
    deduplicated = repeated_docs.groupBy(key_col).agg(
        min_by(struct("*"), to_json(struct("*"))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*").drop(key_col))


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges ``a, b`` that connect the distinct ``fingerprint`` values within the Hamming radius.

    Each pair of tiles emits a spanning forest instead of all matching pairs. This gives the same connected
    components while keeping the edge count linear for dense groups.
    """
    fingerprint_col = col("fingerprint")
    masks = shard_masks(fingerprints.count(), settings)
    shard_keys = array(
        *(xxhash64(lit(mask), fingerprint_col.bitwiseAND(mask)) for mask in masks)
    )
    sharded = fingerprints.select(
        fingerprint_col,
        explode(shard_keys).alias("shard"),
        bit_count(fingerprint_col).alias("ones"),
    )

    buckets = sharded.groupBy("shard", "ones").agg(
        ceil(count("*") / settings.tile_size).alias("parts")
    )
    oversized_buckets = checkpointed(buckets.where("parts > 1"))
    n_parts = coalesce("parts", lit(1))
    tiles = checkpointed(
        broadcast_or_salted_join(
            sharded, oversized_buckets, ["shard", "ones"], fingerprint_col, "left"
        )
        .groupBy(
            "shard", "ones", pmod(xxhash64(fingerprint_col), n_parts).alias("part")
        )
        .agg(collect_list(fingerprint_col).alias("tile"))
    )

    # Each tile probes itself, the later parts of its own bucket, and tiles with a popcount up to `radius` higher.
    popcount_gaps = explode(sequence(lit(0), lit(settings.radius)))
    probe_tiles = tiles.withColumn("gap", popcount_gaps).withColumn(
        "ones", col("ones") + col("gap")
    )
    target_parts = explode(sequence(expr("if(gap = 0, part, 0)"), n_parts - 1))
    probes = broadcast_or_salted_join(
        probe_tiles, oversized_buckets, ["shard", "ones"], "part", "left"
    ).select("shard", "ones", target_parts.alias("part"), col("tile").alias("visitor"))
    n_partitions = estimate_task_count(fingerprints.sparkSession)
    tile_pairs = tiles.repartition(n_partitions, *_TILE).join(
        probes.repartition(n_partitions, *_TILE).hint("merge"), _TILE
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            forests = [
                spanning_forest_edges(
                    *_find_pairs_within_radius(
                        tile.values.to_numpy(), probe.values.to_numpy(), settings.radius
                    )
                )
                for tile, probe in zip(batch["tile"], batch["visitor"])
            ]
            yield pa.record_batch(
                list(spanning_forest_edges(*map(np.concatenate, zip(*forests)))),
                names=["a", "b"],
            )

    return tile_pairs.select("tile", "visitor").mapInArrow(
        compare_tiles, "a long, b long"
    )


def shard_masks(
    n_fingerprints: int, settings: SimHashSettings = SimHashSettings()
) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius are equal under at least one mask.

    Popcount filtering alone prunes only half of all pairs. By the pigeonhole principle, ``radius`` differing bits
    leave at least ``k`` of any ``radius + k`` disjoint bit fields unchanged. Each combination of ``k`` fields
    therefore forms a mask, and tiles only need to be compared within a shard of equal masked bits. The fields widen
    as ``n_fingerprints`` grows, and once they cover all 64 bits, each mask uses more fields. At radius 3, four masks
    keep shards at the target size for two billion fingerprints, and ten masks do so for five hundred billion.
    """
    target_bits = math.log2(max(1, n_fingerprints / settings.shard_size))

    def field_width(fields_per_mask: int) -> int:
        return min(
            64 // (settings.radius + fields_per_mask),
            math.ceil(target_bits / fields_per_mask),
        )

    def estimate_comparisons(fields_per_mask: int) -> int:
        return math.comb(settings.radius + fields_per_mask, fields_per_mask) * max(
            n_fingerprints >> fields_per_mask * field_width(fields_per_mask),
            settings.shard_size,
        )

    fields_per_mask = min(range(1, 65 - settings.radius), key=estimate_comparisons)
    stride = 64 // (settings.radius + fields_per_mask)
    field_masks = [
        ((1 << field_width(fields_per_mask)) - 1) << stride * i
        for i in range(settings.radius + fields_per_mask)
    ]
    masks = set(map(sum, combinations(field_masks, fields_per_mask)))
    return np.array(sorted(masks), np.uint64).view(np.int64).tolist()


def _find_pairs_within_radius(
    left: np.ndarray, right: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    flat_indices = []
    for start in range(0, len(left), _ROWS_IN_CACHE):
        differing_bits = (left[start : start + _ROWS_IN_CACHE, None] ^ right).view(
            np.uint64
        )
        flat_indices.append(
            np.flatnonzero(np.bitwise_count(differing_bits) <= radius)
            + start * len(right)
        )
    left_indices, right_indices = np.divmod(np.concatenate(flat_indices), len(right))
    return left[left_indices], right[right_indices]


def _with_representatives(
    docs: DataFrame, settings: SimHashSettings, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's document ``key``, ``fingerprint`` and representative (``leader``), its group's smallest key."""
    text = docs[text_col]
    doc_fingerprints = checkpointed(
        docs.select(
            document_key(docs[id_col], text).alias("key"),
            fingerprint(text, settings).alias("fingerprint"),
        )
    )
    distinct_fingerprints = checkpointed(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("key").alias("first"))
    )
    components = connected_components(
        build_fingerprint_edges(distinct_fingerprints, settings)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = checkpointed(
        distinct_fingerprints.join(components, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    labeled = salted_join(
        with_roots, checkpointed(representatives), ["root"], "fingerprint"
    ).select("fingerprint", "leader")
    return salted_join(doc_fingerprints, labeled, ["fingerprint"], "key")
