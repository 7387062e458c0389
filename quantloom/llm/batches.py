"""Arrow and NumPy helpers for executor-side batch processing."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

SLICE_BYTES = 1 << 20

_ODD_MULTIPLIER = 0x9E3779B97F4A7C15


def map_arrays(
    kernel: Callable[[pa.Array], Iterator[pa.Array]], return_type: str, values: Column
) -> Column:
    """Apply ``kernel`` to a column as an Arrow UDF. It may yield several output chunks per input batch."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from kernel(batch)

    return arrow_udf(run, return_type)(values)


def map_texts(
    kernel: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``kernel`` to a text column in chunks of about 1 MB, without splitting any text."""
    return map_arrays(
        lambda texts: map(kernel, iter_text_slices(texts)),
        return_type,
        sanitize_text(text),
    )


def sanitize_text(text: Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def runs(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield contiguous slices whose total size exceeds ``target_size`` by less than the size of their last item."""
    if len(sizes):
        split_points = np.flatnonzero(np.diff(offsets(sizes)[:-1] // target_size)) + 1
        yield from (
            slice(start, stop)
            for start, stop in pairwise([0, *split_points.tolist(), len(sizes)])
        )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    return (
        texts[chunk] for chunk in runs(pc.binary_length(texts).to_numpy(), target_bytes)
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent list index of each element in a flattened array of lists with the given sizes."""
    return np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)


def list_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum each list, given the flattened ``values`` and the list ``sizes``. Empty lists sum to 0."""
    sums = np.zeros(len(sizes), values.dtype)
    non_empty = sizes > 0
    sums[non_empty] = np.add.reduceat(values, offsets(sizes)[:-1][non_empty])
    return sums


def list_sizes(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy()


def to_matrix(lists: pa.Array) -> np.ndarray:
    """Convert one or more equal-length numeric lists to a matrix with one row per list."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def string_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``strings`` and the :func:`offsets` of the strings within them."""
    byte_offsets = offsets(pc.binary_length(strings).to_numpy())
    data_buffer = pa.concat_arrays([strings]).buffers()[2]
    return np.frombuffer(data_buffer or b"", np.uint8, byte_offsets[-1]), byte_offsets


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit hashes so that every input bit affects both the low and high output bits."""
    hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(_ODD_MULTIPLIER)
    return hashes ^ (hashes >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a position-independent hash of each ``data[start:end]``. Suitable for feature hashing, not for keys."""
    powers = np.cumprod(np.full(len(data), _ODD_MULTIPLIER, np.uint64))
    prefix = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(powers * data + powers, out=prefix[1:])
    mod_inverse = np.uint64(pow(_ODD_MULTIPLIER, -len(data), 1 << 64))
    return mix_hashes(
        (prefix[ends] - prefix[starts]) * powers[len(data) - 1 - starts] * mod_inverse
    )
