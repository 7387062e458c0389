"""Incremental secret scanning of file versions, with a ledger that prevents any text from being scanned twice.

A text is identified by its SHA-256 (``blob``), and a rule by a hash of its definition (``version``). The ledger
records the result of every scanned (blob, rule version) pair, including those with no findings. Copies, renames and
reverts therefore need no rescan, and changing a rule reruns only that rule. The ledger stores offsets, never secrets.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import uuid
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_prepend,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    decode,
    element_at,
    encode,
    flatten,
    inline_outer,
    length,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from quantloom.llm.bit_filter import bit_filter
from quantloom.llm.expressions import let
from quantloom.operators.joins import unique_column_name, salted_join
from quantloom.runtime import checkpointed, is_broadcastable
from quantloom.sources import files
from quantloom.sources.tables import empty_table

LEDGER_SCHEMA = "blob binary, scanned_with array<string>, rule_version string, start long, end long, match_start long"
_FILTER_BITS_PER_BLOB = 32


@dataclass(frozen=True)
class SecretRule:
    """A Java regex rule that reports leftmost non-overlapping matches whose secret is at least ``min_length`` long.

    The secret is capture group ``secret_group``, which must end where the match ends. Matches must not be empty.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(json.dumps(astuple(self)).encode()).hexdigest()[:16]


# Values assigned to credential-like names, cloud access key IDs, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus PEM private keys, JSON Web Tokens, and passwords embedded in URLs.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    SecretRule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    SecretRule("url_password", r"://[^\s/:@]++:([^\s/@\[]++)(?=@)", secret_group=1),
)


def scan_secrets(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_col: str = "doc_id",
    text_col: str = "text",
    output: str = "findings",
) -> DataFrame:
    """Update the ledger at ``ledger_path`` and return every row of ``versions`` with its findings.

    Each finding has a ``kind``, the secret's ``start`` and exclusive ``end`` in code points, and ``match_start``, the
    offset of the full match including context such as a variable name. Findings are sorted by start, then by rule
    order. Null, empty and clean texts get an empty array. Paths may be null or duplicated, and duplicate rows are
    preserved. Other columns are kept regardless of their names, and empty input produces empty output.

    Texts are shuffled once, for deduplication. The findings are then broadcast if there are few enough. Otherwise,
    a Bloom filter on their content hashes lets clean texts bypass the join.
    """
    update_ledger(versions, ledger_path, rules, text_col)
    blob_col = unique_column_name("blob", versions)
    findings_col = unique_column_name("found", versions)
    rule_position = array_position(
        lit([rule.version for rule in rules]), col("rule_version")
    ).cast("int")
    kind = element_at(lit([rule.kind for rule in rules]), rule_position).alias("kind")
    sorted_findings = sort_array(
        collect_set(
            struct(
                "start",
                rule_position,
                struct(kind, "start", "end", "match_start").alias("finding"),
            )
        )
    )
    findings_df = read_ledger(versions.sparkSession, ledger_path).where(
        col("start").isNotNull() & (rule_position > 0)
    )
    blob_findings_df = checkpointed(
        findings_df.groupBy(col("blob").alias(blob_col)).agg(
            sorted_findings["finding"].alias(findings_col)
        )
    )
    hashed_df = versions.withColumn(blob_col, _content_hash(versions[text_col]))
    if is_broadcastable(findings_df):
        joined_df = hashed_df.join(broadcast(blob_findings_df), blob_col, "left")
    else:
        is_candidate = bit_filter(
            blob_findings_df.select(xxhash64(blob_col)), _FILTER_BITS_PER_BLOB
        )(xxhash64(blob_col))
        candidates_df = salted_join(
            hashed_df.where(is_candidate),
            blob_findings_df,
            [blob_col],
            versions[path_col],
            "left",
        )
        joined_df = candidates_df.unionByName(
            hashed_df.where(~is_candidate), allowMissingColumns=True
        )
    return joined_df.withColumn(output, coalesce(findings_col, array())).drop(
        blob_col, findings_col
    )


def redact(
    docs: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    path_col: str = "doc_id",
    text_col: str = "text",
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace each group of overlapping secrets with one ``placeholder``. Clean and null texts are unchanged."""
    findings_col = unique_column_name("findings", docs)
    scanned_df = scan_secrets(
        docs, ledger_path, rules, path_col, text_col, findings_col
    )
    text = scanned_df[text_col]
    redacted = when(
        size(findings_col) > 0, _redact_text(text, col(findings_col), placeholder)
    ).otherwise(text)
    return scanned_df.withColumn(text_col, redacted).drop(findings_col)


def update_ledger(
    versions: DataFrame,
    ledger_path: str,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    text_col: str = "text",
) -> DataFrame:
    """Scan the (blob, rule version) pairs missing from the ledger and return the new entries.

    Entries are written to a new directory that is ignored until committed, so an interrupted scan is safe to rerun.
    """
    if not rules:
        raise ValueError("A scan needs at least one rule.")
    spark = versions.sparkSession
    text = versions[text_col]
    blobs_df = versions.select(_content_hash(text).alias("blob"), text.alias("text"))
    seen_df = (
        read_ledger(spark, ledger_path)
        .groupBy("blob")
        .agg(flatten(collect_set("scanned_with")).alias("seen"))
    )
    if seen_df.inputFiles():
        # When few blobs are pending, a broadcast semi-join drops fully scanned texts before they are shuffled.
        completed_df = seen_df.where(
            size(array_except(lit([rule.version for rule in rules]), "seen")) == 0
        )
        pending_df = checkpointed(
            blobs_df.select("blob").distinct().join(completed_df, "blob", "left_anti")
        )
        blobs_df = (
            blobs_df.join(broadcast(pending_df), "blob", "left_semi")
            if is_broadcastable(pending_df)
            else blobs_df
        )

    def scan_if_unseen(rule: SecretRule) -> Column:
        result = struct(
            lit(rule.version).alias("rule_version"),
            _match_lengths(col("text"), rule).alias("matches"),
        )
        return when(~coalesce(array_contains("seen", rule.version), lit(False)), result)

    scans = array_compact(array(*map(scan_if_unseen, dict.fromkeys(rules))))
    matches_df = (
        blobs_df.dropDuplicates(["blob"])
        .join(seen_df, "blob", "left")
        .select("blob", scans.alias("scans"))
        .selectExpr(
            "blob",
            "scans.rule_version AS scanned_with",
            "filter(scans, s -> s.matches IS NOT NULL) AS hits",
        )
        .select("blob", "scanned_with", inline_outer("hits"))
        .select(
            "blob",
            "scanned_with",
            "rule_version",
            posexplode_outer("matches").alias("place", "match"),
        )
    )
    match = col("match")
    end = F.sum(match["gap"] + match["length"]).over(
        Window.partitionBy("blob", "rule_version").orderBy("place")
    )
    entries_df = matches_df.withColumn("end", when(match["counts"], end)).select(
        "blob",
        "scanned_with",
        "rule_version",
        (col("end") - match["secret_length"]).alias("start"),
        "end",
        (col("end") - match["length"]).alias("match_start"),
    )
    scan_dir = f"{ledger_path}/scan-{uuid.uuid4().hex}"
    files.parquet_writer(entries_df, "errorifexists").parquet(scan_dir)
    return spark.read.schema(LEDGER_SCHEMA).parquet(scan_dir)


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read all committed entries. A blob without matches has one per scan, with only ``blob`` and ``scanned_with``."""
    scan_dirs = files.list_complete_folders(spark, f"{ledger_path}/scan-")
    return (
        spark.read.schema(LEDGER_SCHEMA).parquet(*scan_dirs)
        if scan_dirs
        else empty_table(spark, LEDGER_SCHEMA)
    )


def _content_hash(text: Column) -> Column:
    return unhex(sha2(coalesce(text, lit("")), 256))


def _match_lengths(text: Column, rule: SecretRule) -> Column:
    """Return the lengths of each match, its secret and the preceding gap. Offsets are derived by a running sum."""
    pattern = lit(rule.pattern)

    def to_lengths(part: Column) -> Column:
        return struct(
            length(part["gap"]).alias("gap"),
            length(part["match"]).alias("length"),
            length(part["secret"]).alias("secret_length"),
            (length(part["secret"]) >= rule.min_length).alias("counts"),
        )

    parts = arrays_zip(
        split(text, rule.pattern).alias("gap"),
        regexp_extract_all(text, pattern, 0).alias("match"),
        regexp_extract_all(text, pattern, rule.secret_group).alias("secret"),
    )
    matched = F.filter(parts, lambda part: part["match"].isNotNull())
    return when(text.rlike(rule.pattern), transform(matched, to_lengths))


def _redact_text(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace the secrets in ``text`` with ``placeholder``, merging overlapping spans.

    With starts and ends sorted independently, the text between the nth end and the next start contains no secret.
    """
    starts = array_append(sort_array(findings["start"]), length(text).cast("long"))
    ends = array_prepend(sort_array(findings["end"]), lit(0).cast("long"))

    # UTF-32 is fixed-width, so the cost of a substring depends on its length rather than its offset.
    def extract_clean_segments(utf32_bytes: Column) -> Column:
        def extract_gap(prev_end: Column, next_start: Column) -> Column:
            segment = concat(
                lit(codecs.BOM_UTF32_BE),
                substring(utf32_bytes, 4 * prev_end + 1, 4 * (next_start - prev_end)),
            )
            return when(prev_end <= next_start, decode(segment, "UTF-32"))

        return zip_with(ends, starts, extract_gap)

    return array_join(let(encode(text, "UTF-32"), extract_clean_segments), placeholder)
