"""Split conversations into size-bounded parts and aggregate per-part results by conversation."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    lit,
    octet_length,
    sha2,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema

from quantloom.llm.batches import sanitize_text
from quantloom.operators.joins import broadcast_or_salted_join
from quantloom.runtime import checkpointed

MAX_COUNT = 2**63 - 1

_ROWS_PER_BATCH = 64


@dataclass(frozen=True)
class PartLimits:
    """Size limits for a part. ``turns`` is a hard limit; ``text_bytes`` may be exceeded only by the last turn."""

    turns: int = 256
    text_bytes: int = 1 << 20

    def __post_init__(self) -> None:
        if min(self.turns, self.text_bytes) < 1:
            raise ValueError("A part must have room for a turn.")


def split_conversations(
    turns: DataFrame, size: PartLimits = PartLimits(), nulls_first: bool = False
) -> DataFrame:
    """Group ``conv_id, turn, role, text`` rows into ``conv_id, part, is_whole`` and each part's sorted ``turns``.

    ``is_whole`` is true for a conversation that fits in one part. Longer ones are sorted globally and split by rank,
    so their turns are distributed across tasks even if all turn numbers are null or equal. Filtering on ``is_whole``
    lets Spark prune the other branch of the plan.

    A null role or text is treated as empty, ties are broken by role and then text, and duplicate rows are kept as
    separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are ignored.
    """
    role, text = (sanitize_text(col(name)).alias(name) for name in ("role", "text"))
    rows_df = turns.select(
        struct("conv_id").alias("conversation"),
        struct(
            (col("turn").isNull() != nulls_first).alias("is_late"), "turn", role, text
        ).alias("turn"),
        (octet_length(role).cast("long") + octet_length(text)).alias("bytes"),
    )

    def collect_parts(df: DataFrame, is_whole: bool) -> DataFrame:
        parts_df = df.groupBy("conversation", "block", "piece").agg(
            sort_array(collect_list("turn")).alias("turns")
        )
        return parts_df.selectExpr(
            "conversation.*",
            "struct(block, piece) AS part",
            f"{is_whole} AS is_whole",
            "turns",
        )

    is_long = (F.count("*") > size.turns) | (F.sum("bytes") > size.text_bytes)
    long_keys_df = checkpointed(
        rows_df.groupBy("conversation").agg(is_long.alias("is_long")).where("is_long")
    )
    if long_keys_df.isEmpty():
        return collect_parts(
            rows_df.selectExpr("*", "0L AS block", "0L AS piece"), True
        )

    short_df, long_df = (
        broadcast_or_salted_join(rows_df, long_keys_df, ["conversation"], "turn", how)
        for how in ("left_anti", "left_semi")
    )
    # Use the source partition id as a tiebreaker so that identical rows can also be distributed across tasks.
    sorted_df = long_df.withColumn("origin", spark_partition_id()).orderBy(
        "conversation", "turn", "origin"
    )
    blocks_df = sorted_df.withColumn(
        "block", expr(f"monotonically_increasing_id() div {size.turns:d}")
    )
    running_window = (
        Window.partitionBy("conversation", "block")
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    pieces_df = blocks_df.withColumn(
        "piece",
        floor((F.sum("bytes").over(running_window) - col("bytes")) / size.text_bytes),
    )
    return collect_parts(
        short_df.selectExpr("*", "0L AS block", "0L AS piece"), True
    ).union(collect_parts(pieces_df, False))


def aggregate_conversation_parts(
    parts_df: DataFrame,
    sum_cols: Sequence[str],
    digest_cols: Sequence[str],
    concat_cols: Sequence[str] = (),
    separator: str = "",
) -> DataFrame:
    """Aggregate parts into one row per ``conv_id``.

    ``sum_cols`` are summed, while ``concat_cols`` are concatenated and ``digest_cols`` hashed in ``part`` order. A
    digest is the hexadecimal SHA-256 of the non-null texts joined by ``separator``. Single-part conversations need no
    shuffle. SHA-256 digests cannot be merged, so multi-part conversations are hashed incrementally in small batches.
    """
    whole_df = parts_df.where("is_whole").select(
        "conv_id",
        *(col(name).cast("long") for name in sum_cols),
        *concat_cols,
        *(sha2(coalesce(name, lit("")), 256).alias(name) for name in digest_cols),
    )
    schema = to_arrow_schema(whole_df.schema)

    def aggregate_conversation(conv_id: object, parts: Iterator[dict]) -> dict:
        counts, texts = dict.fromkeys(sum_cols, 0), {name: [] for name in concat_cols}
        hashers = {name: hashlib.sha256() for name in digest_cols}
        separators = dict.fromkeys(digest_cols, "")
        for part in parts:
            counts = {
                name: min(count + part[name], MAX_COUNT)
                for name, count in counts.items()
            }
            for name in concat_cols:
                texts[name].append(part[name])
            for name in (name for name in digest_cols if part[name] is not None):
                hashers[name].update((separators[name] + part[name]).encode())
                separators[name] = separator
        digests = {name: hasher.hexdigest() for name, hasher in hashers.items()}
        return (
            {"conv_id": conv_id}
            | counts
            | {name: "".join(values) for name, values in texts.items()}
            | digests
        )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            aggregate_conversation(*conversation)
            for conversation in iter_conversations(batches)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), schema)
            for chunk in batched(results, _ROWS_PER_BATCH)
        )

    split_df = parts_df.where("NOT is_whole").select("part", *whole_df.columns)
    return whole_df.union(
        repartition_and_sort_parts(split_df).mapInArrow(
            aggregate_partition, whole_df.schema
        )
    )


def repartition_and_sort_parts(parts_df: DataFrame) -> DataFrame:
    return parts_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")


def iter_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[object, Iterator[dict]]]:
    """Yield each ``conv_id`` with an iterator over its rows, for a partition of :func:`repartition_and_sort_parts`."""
    slices = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    return groupby(
        (row for chunk in slices for row in chunk.to_pylist()), itemgetter("conv_id")
    )
