"""A distributed table of counts per word and hidden state, and the data exchange between it and the corpus.

Texts are packed once into *blocks*, each dictionary-encoded with its own vocabulary. The table is hash-partitioned into
*shards*, each of which stores the indices of the words that each block uses. A pass over the corpus therefore shuffles
one count vector per block and distinct word in each direction, regardless of word frequency, and no process holds the
full vocabulary.

Counts are fixed-point integers in units of ``1 / COUNT_SCALE`` occurrences. Their sums are exact in any order, and a
word's counts over all states always add up to its number of occurrences in the training set.
"""

from __future__ import annotations

import itertools
import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, expr, inline, lit

from quantloom.llm import batches
from quantloom.runtime import stored

COUNT_SCALE = 1 << 16
# One row per shard and block, holding each word's index in the shard and its counts (see encode_counts).
BLOCK_COUNTS_SCHEMA = "shard int, block int, places binary, counts binary"

_SHARD_SCHEMA = (
    "shard int, counts binary, users array<struct<block: int, places: binary>>"
)
_DIGIT_BITS, _HIGHER_DIGITS = 16, (1, 2, 3)
_WORDS_PER_BATCH = 1 << 13


class PackedBlocks(NamedTuple):
    """Materialized blocks, with the number of ``tasks`` (about one per block) and of vocabulary ``shards``."""

    rows: DataFrame
    tasks: int
    shards: int


def pack_blocks(
    docs: DataFrame,
    id_col: Column,
    text_col: Column,
    training_col: Column,
    shards: int,
    block_bytes: int,
) -> PackedBlocks:
    """Materialize one row per ``block`` with its ``ids``, ``training`` flags, ``sizes``, ``symbols`` and ``pieces``.

    Each text is ASCII-lowercased, split on ASCII whitespace and terminated with an empty end-of-text token. Each entry
    of ``pieces`` lists the block's ``words`` in one ``shard`` with their training frequencies (``uses``). Symbols are
    indices into those word lists, concatenated in order.
    """

    def pack_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_batches = []
        token_chunks = []
        buffered_bytes = 0
        for batch in record_batches:
            lengths = pc.binary_length(batch["text"]).to_numpy() + 1
            for row_slice in batches.runs(
                lengths, min(batches.SLICE_BYTES, block_bytes)
            ):
                tokens = _tokenize(batch["text"][row_slice])
                doc_batches.append(
                    batch.drop_columns("text")
                    .take(np.r_[row_slice])
                    .append_column("size", tokens.value_lengths())
                )
                token_chunks.append(tokens.flatten().dictionary_encode())
                buffered_bytes += lengths[row_slice].sum()
                if buffered_bytes >= block_bytes:
                    yield _build_block(
                        pa.concat_batches(doc_batches), token_chunks, shards
                    )
                    doc_batches = []
                    token_chunks = []
                    buffered_bytes = 0
        if doc_batches:
            yield _build_block(pa.concat_batches(doc_batches), token_chunks, shards)

    is_training = coalesce(training_col, lit(False)).alias("training")
    texts = docs.select(
        id_col.alias("id"), is_training, batches.sanitize_text(text_col).alias("text")
    )
    schema = (
        f"ids array<{texts.dtypes[0][1]}>, training array<boolean>, sizes array<int>, symbols binary, "
        "pieces array<struct<shard: int, words: string, uses: binary>>"
    )
    position_exprs = (
        "spark_partition_id() AS origin",
        "monotonically_increasing_id() % shiftleft(1L, 33) AS place",
    )
    blocks_df = stored(
        texts.mapInArrow(pack_partition, schema).selectExpr("*", *position_exprs),
        "blocks",
    )
    n_blocks, n_partitions = blocks_df.selectExpr(
        "count(*)", "coalesce(max(origin), 0) + 1"
    ).first()
    # Keep the task and partition counts coprime so that the blocks of one large input partition go to different tasks.
    n_tasks = next(
        n
        for n in itertools.count(max(n_blocks, n_partitions))
        if math.gcd(n, n_partitions) == 1
    )
    numbered_df = blocks_df.withColumn(
        "block", expr(f"int(place * {n_partitions} + origin)")
    ).drop("origin", "place")
    return PackedBlocks(numbered_df, n_tasks, shards)


def unpack_sequences(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated symbols of a block's texts and the length of each text."""
    sizes = block["sizes"][0].values.to_numpy().astype(np.int64)
    byte_planes = pa.input_stream(block["symbols"][0].as_buffer(), "zstd").read()
    values = (
        np.column_stack(np.frombuffer(byte_planes, np.uint8).reshape(4, -1))
        .view(np.int32)
        .ravel()
    )
    token_codes, code_to_symbol = np.split(values, [sizes.sum()])
    return code_to_symbol[token_codes], sizes


def init_word_table(
    blocks: PackedBlocks, state_probs_fn: Callable[[pa.Array], np.ndarray]
) -> DataFrame:
    """Build each ``shard``'s ``counts``, ``users`` and ``words``, splitting word frequencies by ``state_probs_fn``."""

    def init_shard(pieces: pa.Table) -> pa.Table:
        words = split_words(pieces["words"].combine_chunks())
        encoded = words.flatten().dictionary_encode()
        word_indices = encoded.indices.to_numpy()
        frequencies = _sum_counts_by_index(
            word_indices, numbers(pieces["uses"])[:, None]
        )
        counts = to_fixed_point(frequencies * state_probs_fn(encoded.dictionary))
        block_refs = pieces.append_column(
            "places",
            pack_rows(word_indices, batches.offsets(batches.list_sizes(words))),
        )
        return _build_shard(block_refs, counts).append_column(
            "words", _join_words(encoded.dictionary, [0, len(counts)])
        )

    pieces_by_shard = _group_round_robin(
        blocks.rows.select("block", inline("pieces")), "shard", blocks.shards
    )
    return stored(
        pieces_by_shard.applyInArrow(init_shard, f"{_SHARD_SCHEMA}, words string"),
        "words",
    )


def aggregate_word_table(
    block_counts: DataFrame, shards: int, n_states: int
) -> DataFrame:
    """Sum :data:`BLOCK_COUNTS_SCHEMA` rows into a word table, preserving each word's index in its shard."""

    def sum_shard(group: pa.Table) -> pa.Table:
        return _build_shard(
            group,
            _sum_counts_by_index(
                numbers(group["places"], np.int32),
                decode_counts(group["counts"], n_states),
            ),
        )

    return _group_round_robin(block_counts, "shard", shards).applyInArrow(
        sum_shard, _SHARD_SCHEMA
    )


def with_counts_from(
    table: DataFrame, lookup_table: DataFrame, shards: int, n_states: int
) -> DataFrame:
    """Return ``table`` with counts from the identically sharded ``lookup_table``, or zeros for unmatched words."""

    def lookup_counts(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left):
            return left.drop_columns("words")
        words, known_words = (
            split_words(side["words"].combine_chunks()).flatten()
            for side in (left, right)
        )
        counts = np.append(
            numbers(right["counts"]), np.zeros(n_states, np.int64)
        ).reshape(-1, n_states)
        matched_counts = counts[
            pc.index_in(words, known_words).fill_null(-1).to_numpy()
        ]
        return pa.table(
            {
                "shard": left["shard"],
                "counts": [matched_counts.tobytes()],
                "users": left["users"],
            }
        )

    return (
        _group_round_robin(table, "shard", shards)
        .cogroup(_group_round_robin(lookup_table, "shard", shards))
        .applyInArrow(lookup_counts, _SHARD_SCHEMA)
    )


def map_blocks(
    blocks: PackedBlocks,
    table: DataFrame,
    n_states: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its :data:`BLOCK_COUNTS_SCHEMA` rows from ``table``, in symbol order."""

    def scatter_counts(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            row for batch in record_batches for row in batch.to_struct_array()
        ):
            block_ids, word_indices = shard["users"].values.flatten()
            counts = np.frombuffer(shard["counts"].as_buffer(), np.int64).reshape(
                -1, n_states
            )
            offsets = batches.offsets(
                pc.binary_length(word_indices).to_numpy() // np.int32().nbytes
            )
            encoded_counts = encode_counts(
                counts.take(numbers(word_indices, np.int32), axis=0), offsets
            )
            columns = [
                pa.repeat(shard["shard"], len(block_ids)),
                block_ids,
                word_indices,
                encoded_counts,
            ]
            yield pa.record_batch(columns, ["shard", "block", "places", "counts"])

    block_counts = table.select("shard", "counts", "users").mapInArrow(
        scatter_counts, BLOCK_COUNTS_SCHEMA
    )
    cogrouped = _group_round_robin(
        blocks.rows.drop("pieces"), "block", blocks.tasks
    ).cogroup(_group_round_robin(block_counts, "block", blocks.tasks))
    return cogrouped.applyInArrow(
        lambda block, counts: func(block, counts.sort_by("shard")), schema
    )


def to_fixed_point(counts: np.ndarray) -> np.ndarray:
    """Convert rows of counts with whole-number totals to fixed point, rounding so that each total is preserved."""
    fixed_counts = np.empty(counts.shape, np.int64)
    for start in range(0, len(counts), _WORDS_PER_BATCH):
        cumulative = np.cumsum(counts[start : start + _WORDS_PER_BATCH], axis=1)
        cumulative[:, -1] = np.rint(cumulative[:, -1])
        fixed_counts[start : start + _WORDS_PER_BATCH] = np.diff(
            np.rint(cumulative * COUNT_SCALE), prepend=0
        )
    return fixed_counts


def encode_counts(counts: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack rows of counts like :func:`pack_rows`, using a lossless variable-length encoding of about half the size.

    Most words are rare, so a row is written as its lowest 16-bit digits, followed by only as many rows of higher digits
    as it needs. Each row of digits is prefixed with its digit position.
    """
    bits = np.bitwise_or.reduce(counts, axis=1)
    lengths = 1 + sum(
        bits >> _DIGIT_BITS * position != 0 for position in _HIGHER_DIGITS
    )
    starts = batches.offsets(lengths)
    digits = np.zeros((starts[-1], 1 + counts.shape[1]), np.uint16)
    digits[starts[:-1], 1:] = counts.astype(np.uint16)
    for position in _HIGHER_DIGITS:
        rows = np.flatnonzero(lengths > position)
        digits[starts[rows] + position] = np.insert(
            counts[rows] >> _DIGIT_BITS * position, 0, position, axis=1
        )
    return pack_rows(digits, starts[offsets])


def decode_counts(column: pa.ChunkedArray, n_states: int) -> np.ndarray:
    digits = numbers(column, np.uint16).reshape(-1, 1 + n_states)
    is_lowest = digits[:, 0] == 0
    counts = digits[is_lowest, 1:].astype(np.int64)
    rows = is_lowest.cumsum() - 1
    for position in _HIGHER_DIGITS:
        digit_rows = np.flatnonzero(digits[:, 0] == position)
        counts[rows[digit_rows]] += (
            digits[digit_rows, 1:].astype(np.int64) << _DIGIT_BITS * position
        )
    return counts


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the rows of ``values`` between each pair of consecutive ``offsets`` into one binary value."""
    row_bytes = values.nbytes // len(values)
    buffers = [
        None,
        pa.py_buffer((offsets * row_bytes).astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def numbers(column: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Unpack a column of :func:`pack_rows` values into one flat array."""
    return np.frombuffer(b"".join(value.as_buffer() for value in column), dtype)


def split_words(joined: pa.Array) -> pa.Array:
    return pc.split_pattern(joined, " ")


def word_hashes(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(zlib.crc32, words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
        np.int64,
        len(words),
    )


def _tokenize(texts: pa.Array) -> pa.Array:
    """Lowercase and split on whitespace. A trailing space is appended to produce the empty end-of-text token."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), "", " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _build_block(
    docs: pa.RecordBatch, token_chunks: list[pa.DictionaryArray], shards: int
) -> pa.RecordBatch:
    encoded = pa.chunked_array(token_chunks).unify_dictionaries().combine_chunks()
    shard_ids = (word_hashes(encoded.dictionary) % shards).astype(np.int32)
    order = np.argsort(shard_ids, kind="stable")
    token_codes = encoded.indices.to_numpy()
    frequencies = np.zeros(len(order), np.int64)
    np.add.at(frequencies, token_codes[np.repeat(docs["training"], docs["size"])], 1)
    frequencies = frequencies[order]

    unique_shards, starts = np.unique(shard_ids[order], return_index=True)
    offsets = np.append(starts, len(order))
    pieces = {
        "shard": unique_shards,
        "words": _join_words(encoded.dictionary.take(order), offsets),
        "uses": pack_rows(frequencies, offsets),
    }
    ids, training, sizes, pieces = map(
        _as_single_list, (*docs.columns, pa.record_batch(pieces).to_struct_array())
    )
    # Codes are assigned by first occurrence, so frequent words get small codes whose high bytes compress well.
    values = np.concatenate([token_codes, np.argsort(order)], dtype=np.int32)
    compressed = [
        pa.compress(values.view(np.uint8).reshape(-1, 4).T.copy(), "zstd", asbytes=True)
    ]
    return pa.record_batch(
        {
            "ids": ids,
            "training": training,
            "sizes": sizes,
            "symbols": compressed,
            "pieces": pieces,
        }
    )


def _build_shard(shard_rows: pa.Table, counts: np.ndarray) -> pa.Table:
    block_refs = _as_single_list(
        shard_rows.select(["block", "places"]).to_struct_array().combine_chunks()
    )
    return pa.table(
        {
            "shard": shard_rows["shard"][:1],
            "counts": pack_rows(counts, np.array([0, len(counts)])),
            "users": block_refs,
        }
    )


def _sum_counts_by_index(indices: np.ndarray, counts: np.ndarray) -> np.ndarray:
    totals = np.zeros((counts.shape[1], indices.max() + 1), np.int64)
    for total, column in zip(totals, counts.T):
        np.add.at(total, indices, column)
    return totals.T


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")


def _as_single_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


def _group_round_robin(df: DataFrame, key: str, n_partitions: int) -> GroupedData:
    """Assign groups to partitions round-robin. They are few and large, so hash partitioning would cause skew."""
    return df.repartitionById(n_partitions, key).groupBy(key)
