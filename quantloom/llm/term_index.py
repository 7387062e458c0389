"""Term frequencies by language and source, computed with single-pass in-memory indexing (SPIMI).

Each task buffers postings in a block until it reaches its memory limit, then spills the block as one term-sorted
run per hash shard. Runs are split into pages for the shuffle. Each shard reads its pages ordered by first term and
combines them in a heap-based k-way merge, holding about one page per run in memory. A term has a single entry per
run, regardless of its frequency.
"""

from __future__ import annotations

import string
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from heapq import heappop, heappush, heapreplace
from itertools import chain, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quantloom.llm import batches

BLOCK_BYTES = 32 << 20

_TERMS_PER_PAGE = 1024
_POSTINGS_PER_BATCH = 1 << 18
_PAGE_SCHEMA = (
    "lang string, shard long, first binary, terms binary, documents array<int>, sizes array<int>, "
    "places array<int>, counts array<long>"
)
# Maps A-Z to lower case and all ASCII characters other than letters to a space.
_CASE_FOLD_TABLE = np.array(
    [
        byte if byte > 127 else byte | 32 if chr(byte) in string.ascii_letters else 32
        for byte in range(256)
    ],
    np.uint8,
)


class _Postings(NamedTuple):
    """One posting per (term, text) pair: the index into ``terms`` (``numbers``), source ID (``places``) and count."""

    terms: pa.Array
    numbers: np.ndarray
    places: np.ndarray
    counts: np.ndarray


def term_frequencies(
    texts: DataFrame,
    min_documents: int,
    num_shards: int,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Aggregate non-null ``lang, place, text`` rows into ``lang, term, place, count``, where ``place`` is a source ID.

    A term is a sequence of ASCII letters and non-ASCII characters, with A-Z lowercased. Terms that occur in fewer
    than ``min_documents`` texts of a language are dropped.
    """

    def index_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            _build_sorted_runs(lang, parts, num_shards)
            for block in _iter_posting_blocks(record_batches, block_bytes)
            for lang, parts in block.items()
        )

    def merge_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pages = chain.from_iterable(batch.to_struct_array() for batch in record_batches)
        for (lang, _), shard_pages in groupby(
            pages, lambda page: (page["lang"].as_py(), page["shard"].as_py())
        ):
            yield from _aggregate_term_frequencies(
                lang, merge_pages(map(_iter_page_entries, shard_pages)), min_documents
            )

    pages_df = texts.mapInArrow(index_partition, _PAGE_SCHEMA).repartition(
        num_shards, "lang", "shard"
    )
    sorted_df = pages_df.sortWithinPartitions("lang", "shard", "first")
    return sorted_df.mapInArrow(
        merge_partition, "lang string, term string, place int, count long"
    )


def merge_pages(pages: Iterable[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge page entries in term order. Pages must be non-empty, sorted, and ordered by their first term."""
    heap: list[tuple] = []

    def drain_heap(upper_bound: bytes | None) -> Iterator[tuple]:
        while heap and (upper_bound is None or heap[0][0] < upper_bound):
            _, page_index, entry, page = heap[0]
            yield entry
            if next_entry := next(page, None):
                heapreplace(heap, (next_entry[0], page_index, next_entry, page))
            else:
                heappop(heap)

    for page_index, page in enumerate(pages):
        first_entry = next(page)
        yield from drain_heap(first_entry[0])
        heappush(heap, (first_entry[0], page_index, first_entry, page))
    yield from drain_heap(None)


def _iter_posting_blocks(
    record_batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[dict[str, list[_Postings]]]:
    block, used_bytes = defaultdict(list), 0
    for batch in record_batches:
        for lang in batch["lang"].unique():
            lang_batch = batch.filter(pc.equal(batch["lang"], lang))
            for row_slice in batches.runs(
                pc.binary_length(lang_batch["text"]).to_numpy(),
                min(batches.SLICE_BYTES, block_bytes),
            ):
                postings = _build_postings(
                    lang_batch["text"][row_slice],
                    lang_batch["place"][row_slice].to_numpy(),
                )
                if len(postings.counts):
                    block[lang.as_py()].append(postings)
                    used_bytes += sum(array.nbytes for array in postings)
                if used_bytes >= block_bytes:
                    yield block
                    block, used_bytes = defaultdict(list), 0
    yield block


def _build_postings(texts: pa.Array, source_ids: np.ndarray) -> _Postings:
    data, offsets = batches.string_bytes(texts)
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets), pa.py_buffer(_CASE_FOLD_TABLE[data])
    )
    tokens = pc.ascii_split_whitespace(normalized)
    encoded = tokens.flatten().dictionary_encode()
    pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(
        texts
    ) + batches.parent_indices(batches.list_sizes(tokens))
    pair_keys, counts = np.unique(
        pair_keys[pc.binary_length(tokens.flatten()).to_numpy() > 0], return_counts=True
    )
    term_ids, text_indices = np.divmod(pair_keys, len(texts))
    return _Postings(
        encoded.dictionary,
        term_ids.astype(np.int32),
        source_ids[text_indices],
        counts.astype(np.int32),
    )


def _build_sorted_runs(
    lang: str, parts: list[_Postings], num_shards: int
) -> pa.RecordBatch:
    """Build the paged, sorted runs for one language in a block, summing each term's counts by source."""
    encoded = (
        pa.concat_arrays([part.terms for part in parts])
        .cast(pa.binary())
        .dictionary_encode()
    )
    shard_ids = (
        np.fromiter(
            map(zlib.crc32, encoded.dictionary.to_numpy(zero_copy_only=False)), np.int64
        )
        % num_shards
    )
    term_order = pc.sort_indices(encoded.dictionary).to_numpy()
    order = term_order[np.argsort(shard_ids[term_order], kind="stable")]
    part_offsets = batches.offsets([len(part.terms) for part in parts])
    term_ids = np.concatenate(
        [part.numbers + offset for part, offset in zip(parts, part_offsets)]
    )
    ranks = np.argsort(order)[encoded.indices.to_numpy()][term_ids]

    doc_freqs = np.bincount(ranks).astype(np.int32)
    _, _, source_ids, counts = zip(*parts)
    ranks, source_ids, counts = _sum_postings(
        ranks, np.concatenate(source_ids), np.concatenate(counts)
    )
    unique_ranks, sizes = np.unique(ranks, return_counts=True)
    terms = encoded.dictionary.take(order[unique_ranks])
    shard_ids = shard_ids[order[unique_ranks]]

    page_starts = np.flatnonzero(
        (np.arange(len(unique_ranks)) - np.searchsorted(shard_ids, shard_ids))
        % _TERMS_PER_PAGE
        == 0
    )
    term_offsets = np.append(page_starts, len(unique_ranks))
    posting_offsets = batches.offsets(sizes)[term_offsets]
    return pa.record_batch(
        {
            "lang": pa.repeat(lang, len(page_starts)),
            "shard": shard_ids[page_starts],
            "first": terms.take(page_starts),
            "terms": pc.binary_join(
                pa.ListArray.from_arrays(term_offsets, terms), b" "
            ),
            "documents": pa.ListArray.from_arrays(
                term_offsets, doc_freqs[unique_ranks]
            ),
            "sizes": pa.ListArray.from_arrays(term_offsets, sizes.astype(np.int32)),
            "places": pa.ListArray.from_arrays(posting_offsets, source_ids),
            "counts": pa.ListArray.from_arrays(posting_offsets, counts),
        }
    )


def _iter_page_entries(
    page: pa.StructScalar,
) -> Iterator[tuple[bytes, int, memoryview]]:
    """Iterate over a page's (term, document frequency, postings) entries. Postings interleave source IDs and counts."""
    doc_freqs, sizes, source_ids, counts = (
        page[name].values.to_numpy()
        for name in ("documents", "sizes", "places", "counts")
    )
    postings = memoryview(np.column_stack([source_ids, counts]).ravel())
    offsets = (2 * batches.offsets(sizes)).tolist()
    term_postings = map(postings.__getitem__, map(slice, offsets, offsets[1:]))
    return zip(page["terms"].as_py().split(b" "), doc_freqs.tolist(), term_postings)


def _aggregate_term_frequencies(
    lang: str, entries: Iterator[tuple], min_documents: int
) -> Iterator[pa.RecordBatch]:
    def build_batch() -> pa.RecordBatch:
        source_ids, counts = (
            np.frombuffer(b"".join(postings), np.int64).reshape(-1, 2).T
        )
        term_ids, source_ids, counts = _sum_postings(
            batches.parent_indices(np.array(sizes)), source_ids, counts
        )
        columns = [
            pa.repeat(lang, len(counts)),
            pa.array(terms, pa.string()).take(term_ids),
            source_ids,
            counts,
        ]
        return pa.record_batch(columns, ["lang", "term", "place", "count"])

    terms, postings, sizes, num_buffered = [], [], [], 0
    for term, term_entries in groupby(entries, itemgetter(0)):
        _, doc_freqs, term_postings = zip(*term_entries)
        if sum(doc_freqs) >= min_documents:
            terms.append(term)
            postings += term_postings
            sizes.append(sum(map(len, term_postings)) // 2)
            num_buffered += sizes[-1]
            if num_buffered >= _POSTINGS_PER_BATCH:
                yield build_batch()
                terms, postings, sizes, num_buffered = [], [], [], 0
    if terms:
        yield build_batch()


def _sum_postings(
    term_ids: np.ndarray, source_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group by (term ID, source ID) and return the sorted pairs with their summed counts."""
    keys = term_ids.astype(np.int64) << 32 | source_ids
    order = np.argsort(keys)
    group_starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
    unique_keys = keys[order[group_starts]]
    return (
        unique_keys >> 32,
        unique_keys.astype(np.int32),
        np.add.reduceat(counts[order], group_starts, dtype=np.int64),
    )
