"""Convert raw documents to training tokens: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes the session, the previous stage's output and the data directory. Its output is written to
Parquet and read back, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from quantloom.llm import byte_pairs, secret_scan
from quantloom.llm.decontamination import drop_contaminated
from quantloom.llm.frames import fingerprint_files, load_or_compute
from quantloom.llm.near_duplicates import SimHashSettings, drop_near_duplicates
from quantloom.llm.queries import (
    DECISION_THRESHOLD,
    quality_model,
    read_table,
    secret_ledger,
)
from quantloom.runtime import create_scratch_dir, session
from quantloom.sources.tables import table_path

INPUT_TABLES = ("documents", "labels", "benchmark")


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents whose full text passes the quality classifier. Null text is scored as an empty string.

    Duplicate rows are kept or dropped together. Extra columns are preserved regardless of name, and empty input
    yields empty output.
    """
    return docs.where(
        quality_model(spark, sf_dir).score(docs["text"]) >= DECISION_THRESHOLD
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group. Text is never truncated.

    Null texts and texts with no words form one group, null ids sort last, and duplicate rows collapse to one. Extra
    columns are preserved regardless of name, and empty input yields empty output.
    """
    return drop_near_duplicates(docs, SimHashSettings(shingle_words=3, radius=3))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item anywhere. Documents with null or empty text are kept.

    Rows are checked by text rather than id, so duplicate rows are kept or dropped together. Extra columns are
    preserved regardless of name, and empty input yields empty output.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and adjust ``n_chars`` by the change in text length.

    Text is scanned without truncation. Null texts and counts stay null, and duplicate rows are retained. Extra
    columns are preserved regardless of name, and empty input yields empty output.
    """
    text_length = coalesce(length("text"), lit(0))
    length_adjusted_df = docs.withColumn("n_chars", col("n_chars") - text_length)
    redacted_df = secret_scan.redact(length_adjusted_df, secret_ledger(spark))
    return redacted_df.withColumn("n_chars", col("n_chars") + text_length)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document's full text as token ids and flag whether they decode back to the original.

    Null or empty text yields no tokens, and duplicate rows are retained. All input columns except the id, language
    and source are dropped regardless of name, and empty input yields empty output.
    """
    return byte_pairs.round_trip(docs, byte_pairs.load_vocabulary()).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trip"
        ),
    )


STAGES = [
    ("quality_classifier", keep_quality),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", redact_secrets),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the data directory."""
    return _run_pipeline(spark, sf_dir, create_scratch_dir(spark, "pipeline"))


def run_restartable(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``work_dir`` so that a restart skips completed stages.

    All stages rerun if an input file has changed. Use a new directory after changing a stage's code.
    """
    input_paths = [table_path(sf_dir, name) for name in INPUT_TABLES]
    return _run_pipeline(
        spark, sf_dir, f"{work_dir}/{fingerprint_files(spark, input_paths)}"
    )


def _run_pipeline(spark: SparkSession, sf_dir: str, folder: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = load_or_compute(
            spark, f"{folder}/{name}-", partial(stage, spark, docs, sf_dir)
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder of documents, labels and benchmark items",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the token ids, as Parquet"
    )
    parser.add_argument(
        "--work-dir",
        help="a lasting folder for the stages' results, from which a restart goes on",
    )
    options = parser.parse_args()
    pipeline = (
        partial(run_restartable, work_dir=options.work_dir) if options.work_dir else run
    )
    pipeline(session(), options.data_dir).write.parquet(options.output)
