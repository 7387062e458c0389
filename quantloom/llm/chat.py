"""Format conversations as token ids with a loss mask.

Each turn is rendered as ``<|im_start|>role\\ntext<|im_end|>\\n``. Roles and texts are encoded separately and the two
markers are inserted as reserved ids, so no token crosses a boundary and content cannot inject a turn. Control strings
in content are also escaped, so the decoded text is as unambiguous as the ids.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Collection, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat, length, lit, transform
from pyspark.sql.pandas.types import from_arrow_type

from quantloom.llm.batches import (
    SLICE_BYTES,
    list_sizes,
    list_sums,
    map_arrays,
    offsets,
    runs,
    string_bytes,
)
from quantloom.llm.byte_pairs import ID_BYTES, Encoder, Vocabulary, create_encoder
from quantloom.llm.conversations import (
    PartLimits,
    split_conversations,
    aggregate_conversation_parts,
)
from quantloom.operators.joins import unique_column_name

# Special tokens, assigned the ids immediately after the vocabulary in this order.
CONTROL_STRINGS = ("<|endoftext|>", "<|im_start|>", "<|im_end|>")
TRAINED_ROLES = ("assistant",)

_CONTROL_SUFFIX_PATTERN = r"(\\*(?:{}))".format(
    "|".join(re.escape(control[1:]) for control in CONTROL_STRINGS)
)
_TO_ESCAPE = re.compile(f"<{_CONTROL_SUFFIX_PATTERN}")
_ESCAPED = re.compile(rf"<\\{_CONTROL_SUFFIX_PATTERN}")
_SEGMENTS_PER_TURN, _TEXT_SEGMENT = 6, 3
_TURN_TYPE = pa.struct({"role": pa.string(), "text": pa.string()})
_DECODED_TYPE = pa.struct(
    {
        "formatted_text": pa.string(),
        "turns": pa.list_(_TURN_TYPE),
        "loss_text": pa.string(),
    }
)
_DECODED_DDL = from_arrow_type(_DECODED_TYPE).simpleString()


def escape(text: str) -> str:
    """Insert a backslash after the ``<`` of each control string, including those that already look escaped."""
    return _TO_ESCAPE.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def format_conversations(
    turns: DataFrame,
    vocabulary: Vocabulary,
    trained_roles: Collection[str] = TRAINED_ROLES,
    train_on_end: bool = False,
    size: PartLimits = PartLimits(),
) -> DataFrame:
    """Tokenize ``conv_id, turn, role, text`` rows into ``conv_id, part, is_whole, token_ids, loss_mask``.

    The loss mask covers the texts of ``trained_roles``, plus their end markers if ``train_on_end`` is true. ``size``
    limits the turns and bytes per output row, but a single text is never split. A conversation that exceeds the limits
    is formatted across multiple tasks; concatenate its rows in ``part`` order to reassemble it.

    A null role or text is treated as empty. Null turn numbers sort last, ties are broken by role and then text, and
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other columns are
    ignored, and an empty input gives an empty result.
    """
    encode_fn = partial(
        _encode_batch, create_encoder(vocabulary), trained_roles, train_on_end
    )
    encoded = map_arrays(
        encode_fn,
        "struct<token_ids: array<int>, loss_mask: array<boolean>>",
        col("turns"),
    )
    parts_df = split_conversations(turns, size).withColumn("turns", encoded)
    return parts_df.select("conv_id", "part", "is_whole", "turns.*")


def decode_conversations(formatted_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace the ids and masks produced by :func:`format_conversations` with their decoded text, for auditing.

    ``formatted_text`` is the full decoded sequence. ``turns`` (roles and texts) and ``loss_text`` (the text covered
    by the loss mask) are unescaped.
    """
    content_col = unique_column_name("content", formatted_df)
    decoded = map_arrays(
        partial(_decode_batch, vocabulary),
        _DECODED_DDL,
        F.struct("token_ids", "loss_mask"),
    )
    fields = {name: col(content_col)[name] for name in _DECODED_TYPE.names}
    return (
        formatted_df.withColumn(content_col, decoded)
        .withColumns(fields)
        .drop(content_col, "token_ids", "loss_mask")
    )


def compute_transcript_digests(
    turns: DataFrame, vocabulary: Vocabulary, size: PartLimits = PartLimits()
) -> DataFrame:
    """Round-trip each conversation and return counts and digests for verifying that nothing was lost or injected.

    ``n_turns`` and ``turns_sha256`` cover each turn's role and text on separate lines, ``loss_chars`` and
    ``loss_sha256`` the text covered by the loss mask, and ``formatted_chars`` the full decoded sequence. Encoding and
    decoding run in one Python worker. Nulls, ties and duplicates are handled as in :func:`format_conversations`.
    """
    encoder = create_encoder(vocabulary)

    def round_trip_batch(parts: pa.Array) -> Iterator[pa.Array]:
        for encoded in _encode_batch(encoder, TRAINED_ROLES, False, parts):
            yield from _decode_batch(vocabulary, encoded)

    decoded = map_arrays(round_trip_batch, _DECODED_DDL, col("turns"))
    parts_df = split_conversations(turns, size).withColumn("read", decoded)
    lines = transform(
        "read.turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    metrics = {
        "n_turns": F.size("read.turns"),
        "turns_sha256": array_join(lines, ""),
        "loss_chars": length("read.loss_text"),
        "loss_sha256": col("read.loss_text"),
        "formatted_chars": length("read.formatted_text"),
    }
    sum_cols = ("n_turns", "loss_chars", "formatted_chars")
    digest_cols = ("turns_sha256", "loss_sha256")
    return aggregate_conversation_parts(
        parts_df.withColumns(metrics), sum_cols, digest_cols
    ).select("conv_id", *metrics)


def _decode_batch(vocabulary: Vocabulary, encoded: pa.Array) -> Iterator[pa.Array]:
    token_bytes = pa.array(
        [*vocabulary.tokens, *(control.encode() for control in CONTROL_STRINGS)],
        pa.binary(),
    )
    start_id, end_id = _marker_ids(vocabulary)

    def decode_parts(parts: pa.Array) -> pa.Array:
        ids, mask = (
            lists.flatten().to_numpy(zero_copy_only=False) for lists in parts.flatten()
        )
        tokens = token_bytes.take(ids)
        row_offsets = offsets(list_sizes(parts.field("token_ids")))

        def decode_spans(bounds: np.ndarray) -> pa.Array:
            """Decode the tokens between each pair of consecutive offsets in ``bounds``."""
            return pc.binary_join(
                pa.ListArray.from_arrays(bounds if len(bounds) else [0], tokens), b""
            ).cast(pa.string())

        def group_by_row(spans: np.ndarray, values: pa.Array) -> pa.Array:
            return pa.ListArray.from_arrays(
                np.searchsorted(spans[::2], row_offsets), values
            )

        turn_spans = np.column_stack(
            [np.flatnonzero(ids == start_id) + 1, np.flatnonzero(ids == end_id)]
        ).ravel()
        loss_spans = np.flatnonzero(np.diff(mask, prepend=False, append=False))
        turn_fields = pc.split_pattern(
            _unescape_texts(decode_spans(turn_spans)[::2]), "\n", max_splits=1
        ).flatten()
        turns = pa.StructArray.from_arrays(
            [_unescape_roles(turn_fields[::2]), turn_fields[1::2]], type=_TURN_TYPE
        )
        loss_text = pc.binary_join(
            group_by_row(loss_spans, _unescape_texts(decode_spans(loss_spans)[::2])), ""
        )
        return pa.StructArray.from_arrays(
            [decode_spans(row_offsets), group_by_row(turn_spans, turns), loss_text],
            type=_DECODED_TYPE,
        )

    return (
        decode_parts(encoded[chunk])
        for chunk in runs(list_sizes(encoded.field("token_ids")), SLICE_BYTES)
    )


def _encode_batch(
    encoder: Encoder,
    trained_roles: Collection[str],
    train_on_end: bool,
    parts: pa.Array,
) -> Iterator[pa.Array]:
    text_sizes = pc.binary_length(parts.flatten().field("text")).to_numpy()
    for chunk in runs(list_sums(text_sizes, list_sizes(parts)), SLICE_BYTES):
        columns = _encode_parts(parts[chunk], encoder, trained_roles, train_on_end)
        yield pa.StructArray.from_arrays(columns, ["token_ids", "loss_mask"])


def _encode_parts(
    parts: pa.Array,
    encoder: Encoder,
    trained_roles: Collection[str],
    train_on_end: bool,
) -> list[pa.Array]:
    """Return the token ids and loss mask of each list of turns.

    The mask is the cumulative sum of +1 at the start of each trained span and -1 at its end.
    """
    roles, texts = (
        parts.flatten().field(name).to_pylist() for name in ("role", "text")
    )
    start_marker, end_marker = (
        struct.pack("<i", marker_id) for marker_id in _marker_ids(encoder.vocabulary)
    )
    newline, segments = encoder.encode("\n"), []
    role_ids = {role: encoder.encode(_escape_role(role)) for role in set(roles)}
    for role, text_ids in zip(roles, encoder.encode_all(map(escape, texts))):
        segments += start_marker, role_ids[role], newline, text_ids, end_marker, newline

    bounds = offsets([len(segment) // ID_BYTES for segment in segments])
    trained_segments = (
        np.flatnonzero([role in trained_roles for role in roles]) * _SEGMENTS_PER_TURN
        + _TEXT_SEGMENT
    )
    mask_deltas = np.zeros(bounds[-1], np.int8)
    mask_deltas[bounds[trained_segments]] += 1
    mask_deltas[bounds[trained_segments + 1 + train_on_end]] -= 1

    row_offsets = bounds[offsets(list_sizes(parts)) * _SEGMENTS_PER_TURN]
    columns = (
        np.frombuffer(b"".join(segments), "<i4"),
        np.cumsum(mask_deltas, dtype=np.int8) > 0,
    )
    return [pa.ListArray.from_arrays(row_offsets, values) for values in columns]


def _marker_ids(vocabulary: Vocabulary) -> list[int]:
    return [
        len(vocabulary.tokens) + CONTROL_STRINGS.index(marker)
        for marker in ("<|im_start|>", "<|im_end|>")
    ]


def _escape_role(role: str) -> str:
    """Escape control strings in a role, and percent-encode newlines because a newline terminates the role."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def _unescape_roles(roles: pa.Array) -> pa.Array:
    return pc.replace_substring(pc.replace_substring(roles, "%0A", "\n"), "%25", "%")


def _unescape_texts(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts, _ESCAPED.pattern, r"<\1")
