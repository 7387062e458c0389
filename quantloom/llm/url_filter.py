"""Allows or blocks URLs using a list of host and path rules that can scale to many millions of entries.

Spark sorts the rules by the XXH64 hash of their text and writes them to a few flat files, which each executor
memory-maps once for all its tasks. Filtering is map-only and needs no shuffle: every candidate rule for a URL is
looked up by binary search, and each hit is verified against the stored text to rule out hash collisions.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    flatten,
    left,
    lit,
    octet_length,
    regexp_extract,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from quantloom.llm import batches
from quantloom.llm.expressions import let, long_array
from quantloom.operators.joins import unique_column_name
from quantloom.runtime import checkpointed, create_scratch_dir, estimate_task_count
from quantloom.sources import files

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_SECTIONS = {
    "digests": np.int64,
    "bounds": np.int64,
    "texts": np.uint8,
    "blocks": np.bool_,
}


@dataclass(frozen=True)
class RuleIndex:
    """A handle to the index files: their base name, plus the rules' distinct host label counts and path lengths."""

    name: str
    host_depths: list[int]
    path_lengths: list[int]

    def judge(
        self, pages: DataFrame, url_col: str = "url", default: str = "allow"
    ) -> DataFrame:
        """Add ``host``, ``path``, the longest matching ``rule`` and its ``verdict`` (or ``default``) to ``pages``.

        The host extends from the first ``://`` to the next ``/``, ``?`` or ``#``, with A-Z lowercased; the path
        continues to the next ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. A rule matches its
        host and all subdomains when its path is a prefix of the URL's path. Ties go to the rule with the longer host.

        Rows are evaluated independently, with no limit on URL length, so duplicate rows are preserved and empty input
        produces empty output. Existing columns named like an output column are overwritten; all others are kept.
        """
        url = batches.sanitize_text(pages[url_col])
        candidates_col = unique_column_name("found", pages)
        host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
        parsed_df = pages.withColumns({"host": _ascii_lower(host), "path": path})
        # Spark cannot pass nested lambdas to a Python UDF, so explode first materializes the result as a plain column.
        candidates_df = parsed_df.withColumn(
            candidates_col, explode(array(self._candidates()))
        )
        match = batches.map_arrays(
            self._first_listed,
            "struct<rule: string, blocks: boolean>",
            col(candidates_col),
        )
        verdict = (
            when(match["blocks"], "block")
            .when(~match["blocks"], "allow")
            .otherwise(default)
        )
        return candidates_df.withColumns(
            {"rule": match["rule"], "verdict": verdict}
        ).drop(candidates_col)

    def _candidates(self) -> Column:
        """Return the ``text`` and ``digest`` of every rule that could match the row, highest precedence first."""
        domains = transform(
            long_array(self.host_depths),
            lambda depth: call_function(
                "substring_index", col("host"), lit("."), -depth.cast("int")
            ),
        )
        prefix_lengths = F.filter(
            long_array(self.path_lengths), lambda length: length <= F.length("path")
        )

        def build_domain_candidates(domain: Column) -> Column:
            def with_sort_key(text: Column) -> Column:
                return struct(
                    F.length(text).alias("size"),
                    F.length(domain).alias("host_size"),
                    text.alias("text"),
                )

            return transform(
                prefix_lengths,
                lambda length: let(concat(domain, left("path", length)), with_sort_key),
            )

        texts = sort_array(
            flatten(transform(array_distinct(domains), build_domain_candidates)),
            asc=False,
        )["text"]
        return transform(
            texts,
            lambda text: struct(text.alias("text"), _digest(text).alias("digest")),
        )

    def _first_listed(self, candidates: pa.Array) -> Iterator[pa.Array]:
        digests, offsets, texts, block_flags = (
            np.frombuffer(
                pa.memory_map(SparkFiles.get(f"{self.name}.{section}")).read_buffer(),
                dtype,
            )
            for section, dtype in _SECTIONS.items()
        )
        rules = pa.LargeStringArray.from_buffers(
            len(digests), pa.py_buffer(offsets), pa.py_buffer(texts)
        )
        candidate_texts, candidate_digests = candidates.flatten().flatten()
        rule_indices = _find_rule_indices(
            digests, rules, candidate_digests.to_numpy(), candidate_texts
        )

        hits = np.flatnonzero(rule_indices >= 0)
        matched_rows, first_hits = np.unique(
            batches.parent_indices(batches.list_sizes(candidates))[hits],
            return_index=True,
        )
        best_indices = rule_indices[hits[first_hits]]
        matches = pa.StructArray.from_arrays(
            [rules.take(best_indices).cast(pa.string()), block_flags[best_indices]],
            ["rule", "blocks"],
        )
        match_indices = np.full(len(candidates), -1)
        match_indices[matched_rows] = np.arange(len(matched_rows))
        yield matches.take(pa.array(match_indices, mask=match_indices < 0))


def build_index(rules: DataFrame, max_bytes: int = 4 << 30) -> RuleIndex:
    """Index ``host, path, verdict`` rules and distribute the files to executors. Raise if they exceed ``max_bytes``.

    A null path is treated as empty and matches every path. Rules with no host, or with a verdict other than ``allow``
    or ``block``, are ignored. If a rule has both verdicts, ``block`` wins. With no rules, every URL gets the default.
    """
    spark = rules.sparkSession
    host = _ascii_lower(col("host")).alias("host")
    path = batches.sanitize_text(col("path")).alias("path")
    valid_df = rules.where(
        (F.length("host") > 0) & col("verdict").isin("allow", "block")
    )
    deduplicated_df = checkpointed(
        valid_df.groupBy(host, path).agg(
            bool_or(col("verdict") == "block").alias("blocks")
        )
    )
    text = concat("host", "path")
    rule_count, text_bytes, host_depths, path_lengths = deduplicated_df.agg(
        count("*"),
        coalesce(F.sum(octet_length(text)), lit(0)),
        collect_set(size(split("host", r"\."))),
        collect_set(F.length("path")),
    ).first()
    index_bytes = text_bytes + rule_count * sum(
        np.dtype(dtype).itemsize for dtype in _SECTIONS.values()
    )
    if index_bytes > max_bytes:
        raise ValueError(
            f"The rules take {index_bytes} bytes on every executor, more than max_bytes allows."
        )

    entries_df = deduplicated_df.select(
        _digest(text).alias("digest"), text.alias("text"), "blocks"
    )
    sorted_df = entries_df.repartitionByRange(
        estimate_task_count(spark, rule_count), "digest"
    ).sortWithinPartitions("digest", "text")
    index = RuleIndex(
        f"url-rules-{uuid.uuid4().hex}",
        sorted(host_depths) or [1],
        sorted(path_lengths) or [0],
    )
    scratch_dir = create_scratch_dir(spark, "url-rules")
    paths = [f"{scratch_dir}/{index.name}.{section}" for section in _SECTIONS]
    _write_sections(sorted_df, paths)
    for section_path in paths:
        spark.sparkContext.addFile(section_path)
    return index


def _write_sections(sorted_df: DataFrame, paths: list[str]) -> None:
    """Serialize the sorted rules on the executors and append them to the index files one partition at a time."""

    def serialize_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in record_batches:
            texts, offsets = batches.string_bytes(batch["text"])
            arrays = (
                batch["digest"].to_numpy(),
                offsets[1:],
                texts,
                np.asarray(batch["blocks"]),
            )
            yield pa.record_batch(
                {
                    section: [values.tobytes()]
                    for section, values in zip(_SECTIONS, arrays)
                }
            )

    serialized_df = sorted_df.mapInArrow(
        serialize_partition, ", ".join(f"{section} binary" for section in _SECTIONS)
    )
    with ExitStack() as stack:
        digests_file, bounds_file, texts_file, blocks_file = (
            stack.enter_context(files.new_file(sorted_df.sparkSession, p))
            for p in paths
        )
        text_offset = np.int64(0)
        bounds_file.write(text_offset.tobytes())
        for row in serialized_df.toLocalIterator():
            digests_file.write(row.digests)
            bounds_file.write(
                (np.frombuffer(row.bounds, np.int64) + text_offset).tobytes()
            )
            texts_file.write(row.texts)
            blocks_file.write(row.blocks)
            text_offset += len(row.texts)


def _find_rule_indices(
    digests: np.ndarray, rules: pa.Array, query_digests: np.ndarray, texts: pa.Array
) -> np.ndarray:
    """Return the index in ``rules`` of each of ``texts``, or -1. Hash collisions are resolved by a linear scan."""
    rule_indices = np.full(len(query_digests), -1)
    pending = np.arange(len(query_digests))
    positions = np.searchsorted(digests, query_digests)
    while len(pending):
        digest_matches = positions < len(digests)
        digest_matches[digest_matches] = (
            digests[positions[digest_matches]] == query_digests[pending[digest_matches]]
        )
        pending = pending[digest_matches]
        positions = positions[digest_matches]
        text_matches = np.asarray(pc.equal(rules.take(positions), texts.take(pending)))
        rule_indices[pending[text_matches]] = positions[text_matches]
        pending = pending[~text_matches]
        positions = positions[~text_matches] + 1
    return rule_indices


def _digest(text: Column) -> Column:
    return xxhash64(text)


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
