"""Predefined queries that run the corpus operators on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from quantloom.llm import (
    byte_pairs,
    chat,
    language_model,
    neighbours,
    secret_scan,
    url_filter,
)
from quantloom.llm.conversation_repair import repair_conversations
from quantloom.llm.decontamination import find_contamination
from quantloom.llm.divergence import compute_source_divergence
from quantloom.llm.examples import in_fold
from quantloom.llm.jaccard_join import JaccardSettings, find_similarity_groups
from quantloom.llm.near_duplicates import find_near_duplicate_groups
from quantloom.llm.quality import QualityModel, fit_quality_model
from quantloom.llm.toxicity import fit_toxicity_model
from quantloom.runtime import create_scratch_dir
from quantloom.sources.tables import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality long, toxic long",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<double>",
    "conversations": "conv_id long, turn long, role string, text string",
}
# Default URL filter rules as (host, path, verdict).
URL_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
LEDGER_CONF_KEY = "spark.quantloom.secretLedger"
DECISION_THRESHOLD = 0.7
# (held-out fold, number of folds) for each model.
TOXICITY_HOLD_OUT = (1, 3)
QUALITY_HOLD_OUT = (2, 4)
LANGUAGE_HOLD_OUT = (2, 7)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality classifier on the labels outside its held-out fold."""
    labels_df = read_table(spark, data_dir, "labels").where(
        ~in_fold(col("doc_id"), *QUALITY_HOLD_OUT)
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels_df)


def secret_ledger(spark: SparkSession) -> str:
    """Return the configured ledger path, which enables incremental scans across runs, or a new scratch directory."""
    return spark.conf.get(LEDGER_CONF_KEY, None) or create_scratch_dir(
        spark, "secret-ledger"
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each conversation, with a loss mask over the assistant turns."""
    return chat.format_conversations(
        read_table(spark, data_dir, "conversations"), byte_pairs.load_vocabulary()
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each conversation's defects and repair its turns so that user and assistant alternate."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(col("doc_id"), *TOXICITY_HOLD_OUT)
    model = fit_toxicity_model(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    )
    return _predict_held_out(docs_df, is_held_out, model.score(col("text")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality and whether it was held out from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = in_fold(col("doc_id"), *QUALITY_HOLD_OUT)
    return _predict_held_out(
        docs_df, is_held_out, quality_model(spark, data_dir).score(col("text"))
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's matches as ``kind:start:end``, with counts and a digest of the base-rule matches.

    A span covers the whole match, so an assignment's span starts at the variable name. ``secret_spans`` covers only
    the secret values.
    """
    scanned_df = secret_scan.scan_secrets(
        read_table(spark, data_dir, "documents"), secret_ledger(spark)
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    all_kinds = lit([rule.kind for rule in secret_scan.DEFAULT_RULES])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column, start_field: str = "match_start") -> Column:
        def to_sortable_span(finding: Column) -> Column:
            span = concat_ws(":", finding["kind"], finding[start_field], finding["end"])
            return struct(
                finding[start_field],
                array_position(all_kinds, finding["kind"]),
                span.alias("span"),
            )

        return array_join(
            sort_array(transform(findings, to_sortable_span))["span"], ","
        )

    return scanned_df.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("findings")).alias("spans"),
        format_spans(col("findings")).alias("whole_matches"),
        format_spans(col("findings"), "start").alias("secret_spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items contained in each document, with the position and similarity of each match."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and matching rule. Pages that match no rule are allowed."""
    rules_df = spark.createDataFrame(
        URL_RULES, "host string, path string, verdict string"
    )
    verdicts_df = url_filter.build_index(rules_df).judge(
        read_table(spark, data_dir, "pages")
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is a multiple of 100, excluding self-matches."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return neighbours.build_index(embeddings_df).search(
        embeddings_df.where(col("vec_id") % 100 == 0), k=10
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram model and the hidden Markov model."""
    is_held_out = in_fold(col("doc_id"), *LANGUAGE_HOLD_OUT)
    _, scores_df = language_model.fit_and_score(
        read_table(spark, data_dir, "documents"), ~is_held_out
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's link count and connected component, at Jaccard similarity >= 0.85 on 4-word shingles."""
    return find_similarity_groups(
        read_table(spark, data_dir, "documents"),
        JaccardSettings(shingle_words=4, threshold=0.85),
    )


def source_divergences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from the others in its language, and its 50 most overrepresented terms."""
    return compute_source_divergence(read_table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded bytes."""
    docs_df = read_table(spark, data_dir, "documents")
    return byte_pairs.round_trip(
        docs_df, byte_pairs.load_vocabulary(), packed=True
    ).select(
        "doc_id",
        (length("token_ids") / byte_pairs.ID_BYTES).cast("long").alias("n_tokens"),
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def _predict_held_out(
    docs_df: DataFrame, is_held_out: Column, score: Column
) -> DataFrame:
    scored_df = docs_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= DECISION_THRESHOLD).cast("int")
    )
