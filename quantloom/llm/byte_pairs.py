"""Byte-level BPE tokenization using dynamic programming over prefixes.

Dropping the last token of an encoding yields the encoding of the shorter text, so it is enough to store the last
token of each byte prefix. The full encoding is recovered by backtracking, an append only adds entries, and an edit
preserves the entries before it. The resulting ids match those of standard rank-based pair merging.
"""

from __future__ import annotations

import base64
import functools
import os
import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import filterfalse, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from quantloom.llm.batches import (
    SLICE_BYTES,
    list_sizes,
    map_arrays,
    map_texts,
    offsets,
    sanitize_text,
    runs,
    string_bytes,
)
from quantloom.llm.splitting import ExpandedPattern, pinned
from quantloom.operators.joins import unique_column_name

# Pre-tokenizes text into contractions, words, numbers, punctuation and whitespace. No rank file token spans two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Safe boundaries, where SPLIT_PATTERN splits regardless of the wider context: before whitespace and after a word.
SEAM_PATTERN = r"(?<=\S)(?=\s)|(?<=\p{L})(?=\P{L})"
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
ID_BYTES = 4

_NO_TOKEN = -1
_REMEMBERED_PIECES = 400_000
_LONGEST_REMEMBERED = 64
# Pieces with more characters than this are too rare to benefit from vectorized encoding.
_LONGEST_ABREAST = 20
_LONGEST_CHARACTER = 4


class Vocabulary:
    """BPE tokens in rank order, with the pair of lower-ranked tokens that each is merged from."""

    def __init__(self, tokens: Sequence[bytes], pattern: str = SPLIT_PATTERN):
        self.tokens, self.pattern = list(tokens), pattern
        self.lengths = [len(token_bytes) for token_bytes in tokens]
        byte_to_id = {
            token_bytes[0]: token_id
            for token_id, token_bytes in enumerate(tokens)
            if len(token_bytes) == 1
        }
        if len(byte_to_id) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        self.byte_tokens = [byte_to_id[byte] for byte in range(256)]
        self.right_parts = [_NO_TOKEN] * len(tokens)
        self.merges_by_right: dict[int, dict[int, int]] = {}

        for token_id, token_bytes in enumerate(tokens):
            if len(token_bytes) > 1:
                parts = PrefixTable(self, token_bytes).tokens()
                if len(parts) != 2:
                    raise ValueError(
                        f"Token {token_id} is not the merge of two tokens of lower rank."
                    )
                left, right = parts
                self.right_parts[token_id] = right
                self.merges_by_right.setdefault(right, {})[left] = token_id


@functools.cache
def load_vocabulary(
    path: str | None = None, pattern: str = SPLIT_PATTERN
) -> Vocabulary:
    """Load a file of base64 tokens and their ranks. Defaults to the 50k rank file in ``$TOKENIZER_DIR``."""
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE), "rb"
    ) as rank_file:
        by_rank = {
            int(rank): base64.b64decode(token_b64)
            for token_b64, rank in map(bytes.split, rank_file)
        }
    if by_rank.keys() != set(range(len(by_rank))):
        raise ValueError("The ranks must count from 0 without gaps.")
    return Vocabulary([by_rank[rank] for rank in range(len(by_rank))], pattern)


class PrefixTable:
    """Stores the last token in the encoding of every byte prefix of a single piece."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.last = [_NO_TOKEN]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add one entry per byte, leaving existing entries unchanged.

        The last token starts as the new byte. Its merge candidates are the successive right parts of the preceding
        prefix's last token, which grow longer as rank increases. It merges with the lowest-ranked candidate that is
        not consumed by an earlier merge, then repeats from its new start offset. If no candidate qualifies, the
        last two tokens form a valid pair.
        """
        vocabulary, last = self.vocabulary, self.last
        lengths = vocabulary.lengths
        right_parts = vocabulary.right_parts
        merges = vocabulary.merges_by_right
        byte_tokens = vocabulary.byte_tokens
        vocab_size = len(lengths)
        for byte in data:
            token, merged = _NO_TOKEN, byte_tokens[byte]
            while merged != token and merged in merges:
                token = merged
                merges_by_left = merges[token]
                left = last[-lengths[token]]
                rank_limit = vocab_size
                while left >= 0:
                    if left in merges_by_left and merges_by_left[left] < rank_limit:
                        merged = merges_by_left[left]
                    rank_limit, left = left, right_parts[left]
            last.append(merged)

    def truncate(self, size: int) -> None:
        """Keep the first ``size`` bytes. To apply an edit, truncate to its start offset and then append."""
        del self.last[size + 1 :]

    def tokens(self, size: int | None = None) -> list[int]:
        """Return the token ids of the first ``size`` bytes, or of the whole piece by default."""
        last = self.last
        lengths = self.vocabulary.lengths
        reversed_ids = []
        end = len(last) - 1 if size is None else size
        while end:
            reversed_ids.append(last[end])
            end -= lengths[last[end]]
        return reversed_ids[::-1]


class BatchedPrefixTables:
    """Vectorized :class:`PrefixTable` that encodes many short pieces at once, one byte position at a time."""

    def __init__(self, vocabulary: Vocabulary):
        self.lengths = np.array(vocabulary.lengths)
        self.right_parts = np.array(vocabulary.right_parts)
        self.byte_tokens = np.array(vocabulary.byte_tokens)
        self.never = len(vocabulary.tokens)
        merges = {
            left * self.never + right: merged
            for right, merges_by_left in vocabulary.merges_by_right.items()
            for left, merged in merges_by_left.items()
        }
        # A missing pair has index -1, which selects the trailing sentinel.
        self.pairs, self.merged = pd.Index(list(merges), dtype=np.int64), np.array(
            [*merges.values(), self.never]
        )

    def encode(self, pieces: Sequence[str]) -> list[bytes]:
        """Return the packed ids of each piece. Tables are concatenated, each with an entry for its empty prefix."""
        data, bounds = string_bytes(pa.array(pieces, pa.string()))
        sizes = np.diff(bounds)
        last = np.full(len(data) + len(pieces), _NO_TOKEN)
        for position in range(sizes.max(initial=0)):
            active = np.flatnonzero(sizes > position)
            entries = bounds[active] + active + position + 1
            tokens = self.byte_tokens[data[bounds[active] + position]]
            while len(entries):
                last[entries] = tokens
                merged = self._grown(last[entries - self.lengths[tokens]], tokens)
                entries = entries[merged != tokens]
                tokens = merged[merged != tokens]

        piece_ends = bounds[1:] + np.arange(len(pieces))
        is_end = np.zeros(len(last), bool)
        ends = piece_ends
        while len(ends := ends[last[ends] != _NO_TOKEN]):
            is_end[ends] = True
            ends = ends - self.lengths[last[ends]]
        ids = last[is_end].astype("<i4").tobytes()
        end_offsets = is_end.cumsum()[piece_ends] * ID_BYTES
        return [ids[start:end] for start, end in pairwise([0, *end_offsets.tolist()])]

    def _grown(self, left_tokens: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Merge each token with the lowest-ranked unconsumed right part of its left neighbour, if one qualifies."""
        result = tokens.copy()
        indices = np.arange(len(tokens))
        rank_limits = np.full(len(tokens), self.never)
        while len(active := np.flatnonzero(left_tokens != _NO_TOKEN)):
            indices = indices[active]
            left_tokens = left_tokens[active]
            merged = self.merged[
                self.pairs.get_indexer(left_tokens * self.never + tokens[indices])
            ]
            can_merge = merged < rank_limits[active]
            result[indices[can_merge]] = merged[can_merge]
            rank_limits = left_tokens
            left_tokens = self.right_parts[left_tokens]
        return result


class Encoder(dict):
    """BPE encoder with a bounded cache from text pieces to their ids, packed as little-endian 32-bit integers."""

    def __init__(
        self,
        vocabulary: Vocabulary,
        splitter: ExpandedPattern,
        boundary_pattern: ExpandedPattern,
    ):
        self.vocabulary = vocabulary
        self.splitter = splitter
        self.seams = boundary_pattern
        self.spellings = pa.array(vocabulary.tokens, pa.binary())
        self.open_piece = b""
        self.open_table = PrefixTable(vocabulary)
        self.abreast = BatchedPrefixTables(vocabulary)

    def __missing__(self, piece: str) -> bytes:
        return self._remembered(piece, PrefixTable(self.vocabulary, piece.encode()))

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, self._pieces(text)))

    def encode_all(self, texts: Iterable[str]) -> list[bytes]:
        """Encode a batch of texts, looking up each distinct piece once and vectorizing short cache misses."""
        piece_lists = pa.array(map(self._pieces, texts), pa.list_(pa.string()))
        dict_encoded = piece_lists.flatten().dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self) + len(distinct) > _REMEMBERED_PIECES:
            self.clear()
        uncached = [
            piece
            for piece in filterfalse(self.__contains__, distinct)
            if len(piece) <= _LONGEST_ABREAST
        ]
        self.update(zip(uncached, self.abreast.encode(uncached)))
        ids = pa.array(map(self.__getitem__, distinct), pa.binary()).take(
            dict_encoded.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(piece_lists.offsets, ids), b""
        ).to_pylist()

    def append(self, ids: Sequence[int], suffix: str) -> bytes:
        """Return the packed ids of the text of ``ids`` plus ``suffix``, decoding only from the last safe boundary."""
        ids = np.asarray(ids, "<i4")

        def is_boundary(index: int) -> bool:
            before = self._spelled(ids[max(index - _LONGEST_CHARACTER, 0) : index])
            return self._is_seam(
                before + self._spelled(ids[index : index + _LONGEST_CHARACTER]),
                len(before),
            )

        boundary = next(filter(is_boundary, range(len(ids) - 1, 0, -1)), 0)
        return ids[:boundary].tobytes() + self._continued(
            self._spelled(ids[boundary:]).decode() + suffix
        )

    def reencode(self, old_ids: Sequence[int], text: str) -> bytes:
        """Return the packed ids of ``text``, re-encoding only the span between the safe boundaries around its edits."""
        ids = np.asarray(old_ids, "<i4")
        new = np.frombuffer(text.encode(), np.uint8)
        old, starts = string_bytes(self.spellings.take(ids))
        prefix_len = _common_prefix_length(old, new)
        size_delta = len(new) - len(old)
        suffix_len = _common_prefix_length(
            old[prefix_len:][::-1], new[prefix_len:][::-1]
        )

        def find_boundary(indices: range, shift: int, default: int) -> int:
            old_boundaries = (
                index for index in indices if self._is_seam(old, starts[index])
            )
            return next(
                (
                    index
                    for index in old_boundaries
                    if self._is_seam(new, starts[index] + shift)
                ),
                default,
            )

        first = find_boundary(
            range(np.searchsorted(starts, prefix_len, "right") - 1, 0, -1), 0, 0
        )
        last = find_boundary(
            range(np.searchsorted(starts, len(old) - suffix_len), len(ids)),
            size_delta,
            len(ids),
        )
        changed_text = bytes(new[starts[first] : starts[last] + size_delta]).decode()
        return (
            ids[:first].tobytes() + self._continued(changed_text) + ids[last:].tobytes()
        )

    def _continued(self, text: str) -> bytes:
        """Encode ``text`` incrementally, reusing table entries for the prefix each piece shares with the previous one.

        A piece that is appended to, or edited near its end, only requires its new bytes to be encoded.
        """

        def encode_piece(piece: str) -> bytes:
            data = piece.encode()
            prefix_len = _common_prefix_length(
                np.frombuffer(self.open_piece, np.uint8), np.frombuffer(data, np.uint8)
            )
            self.open_piece = data
            self.open_table.truncate(prefix_len)
            self.open_table.append(data[prefix_len:])
            return self._remembered(piece, self.open_table)

        return b"".join(
            self.get(piece) or encode_piece(piece) for piece in self._pieces(text)
        )

    def _pieces(self, text: str) -> list[str]:
        return self.splitter.for_text(text).findall(text)

    def _remembered(self, piece: str, table: PrefixTable) -> bytes:
        ids = _pack_token_ids(table)
        if len(self) >= _REMEMBERED_PIECES:
            self.clear()
        if len(piece) <= _LONGEST_REMEMBERED:
            self[piece] = ids
        return ids

    def _spelled(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.vocabulary.tokens.__getitem__, ids.tolist()))

    def _is_seam(self, data: bytes | np.ndarray, offset: int) -> bool:
        if not 0 < offset < len(data) or data[offset] & 0xC0 == 0x80:
            return False
        sides = (
            data[max(offset - _LONGEST_CHARACTER, 0) : offset],
            data[offset : offset + _LONGEST_CHARACTER],
        )
        before, after = (bytes(side).decode(errors="ignore") for side in sides)
        return bool(self.seams.full.match(before + after, len(before)))


def create_encoder(vocabulary: Vocabulary) -> Encoder:
    """Create an encoder that can be serialized to executors.

    Safe boundaries are only known for the default split pattern. With any other, an edit re-splits the whole text.
    """
    boundary_pattern = SEAM_PATTERN if vocabulary.pattern == SPLIT_PATTERN else "(?!)"
    return Encoder(vocabulary, pinned(vocabulary.pattern), pinned(boundary_pattern))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add a column with the token ids of each full text.

    A null or empty text yields no ids, and no string is treated as a special token. Rows are encoded independently,
    so duplicates are preserved and an empty input gives an empty result. An existing ``output`` column is replaced;
    all other columns are kept.
    """
    encoder = create_encoder(vocabulary)

    def encode_batch(texts: pa.Array) -> pa.Array:
        return _unpack_token_ids(encoder.encode_all(texts.to_pylist()))

    return docs.withColumn(
        output, map_texts(encode_batch, "array<int>", docs[text_col])
    )


def reencode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Update token ids after their texts were edited or extended, re-encoding only around the changes.

    ``ids_col`` holds the output of :func:`encode` for the previous text, or null. The result equals a full encoding.
    """
    return docs.withColumn(
        ids_col,
        _apply_token_update(
            create_encoder(vocabulary).reencode, docs[ids_col], docs[text_col]
        ),
    )


def append(
    docs: DataFrame, vocabulary: Vocabulary, suffix_col: str, ids_col: str = "token_ids"
) -> DataFrame:
    """Append a suffix to stored token ids, giving the same result as encoding the concatenated text.

    The original text is not required. Null ids and null suffixes are treated as empty.
    """
    return docs.withColumn(
        ids_col,
        _apply_token_update(
            create_encoder(vocabulary).append, docs[ids_col], docs[suffix_col]
        ),
    )


def decode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add a column with the decoded bytes of each id list, or null if the list is null or has a null or unknown id."""
    token_bytes = pa.array(vocabulary.tokens, pa.binary())

    def decode_batch(lists: pa.Array) -> Iterator[pa.Array]:
        return (
            _spelled(lists[chunk], token_bytes)
            for chunk in runs(list_sizes(lists.fill_null([])), SLICE_BYTES)
        )

    return docs.withColumn(output, map_arrays(decode_batch, "binary", docs[ids_col]))


def round_trip(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    packed: bool = False,
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one Python worker, using half the memory of running them separately.

    If ``packed`` is true, ``token_ids`` is a single binary value of little-endian 32-bit integers.
    """
    encoder = create_encoder(vocabulary)
    result_col = unique_column_name("both", docs)

    def round_trip_batch(texts: pa.Array) -> pa.Array:
        encodings = encoder.encode_all(texts.to_pylist())
        id_lists = _unpack_token_ids(encodings)
        ids = pa.array(encodings, pa.binary()) if packed else id_lists
        return pa.StructArray.from_arrays(
            [ids, _spelled(id_lists, encoder.spellings)], ["token_ids", "decoded"]
        )

    result_ddl = (
        f"struct<token_ids: {'binary' if packed else 'array<int>'}, decoded: binary>"
    )
    result_df = docs.withColumn(
        result_col, map_texts(round_trip_batch, result_ddl, docs[text_col])
    )
    return result_df.withColumns(
        {name: col(result_col)[name] for name in ("token_ids", "decoded")}
    ).drop(result_col)


def _apply_token_update(
    update_fn: Callable[[np.ndarray, str], bytes], ids: Column, text: Column
) -> Column:
    def update_batch(rows: pa.Array) -> Iterator[pa.Array]:
        id_lists = rows.field("ids").fill_null([])
        texts = rows.field("text")
        for chunk in runs(
            pc.binary_length(texts).to_numpy() + list_sizes(id_lists), SLICE_BYTES
        ):
            old_ids = (row_ids.values.to_numpy() for row_ids in id_lists[chunk])
            yield _unpack_token_ids(
                list(map(update_fn, old_ids, texts[chunk].to_pylist()))
            )

    return map_arrays(
        update_batch,
        "array<int>",
        F.struct(ids.alias("ids"), sanitize_text(text).alias("text")),
    )


def _spelled(lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    ids = lists.flatten()
    bounds = offsets(list_sizes(lists.fill_null([])))
    in_vocabulary = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(token_bytes)))
    tokens = token_bytes.take(pc.if_else(in_vocabulary, ids, None))
    return pc.binary_join(
        pa.ListArray.from_arrays(bounds, tokens, mask=lists.is_null()), b""
    )


def _pack_token_ids(table: PrefixTable) -> bytes:
    tokens = table.tokens()
    return struct.pack(f"<{len(tokens)}i", *tokens)


def _unpack_token_ids(packed: list[bytes]) -> pa.Array:
    bounds = offsets([len(ids) // ID_BYTES for ids in packed])
    return pa.ListArray.from_arrays(bounds, np.frombuffer(b"".join(packed), "<i4"))


def _common_prefix_length(old: np.ndarray, new: np.ndarray) -> int:
    min_len = min(len(old), len(new))
    return int(np.append(old[:min_len] != new[:min_len], True).argmax())
