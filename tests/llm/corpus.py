"""Synthetic test corpus: randomly generated text and edge-case rows that every operator must handle."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import create_dataframe

DOCS_SCHEMA = "doc_id long, text string"

_SYLLABLES = ("ta", "ri", "mon", "el", "ku", "sha", "né", "vo", "bi", "ung")

# Names that collide with the operators' intermediate columns.
CLASHING_COLUMNS = (
    "key",
    "blob",
    "found",
    "findings",
    "document",
    "words",
    "salt",
    "shares",
    "row",
    "id",
    "odd.name",
)


def word(rng: random.Random) -> str:
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))


def generate_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        word(rng) + rng.choice(["", "", "", "", "", ",", "."]) for _ in range(num_words)
    )


LONG_TEXT = generate_text(random.Random(0), 60_000)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Zwölf ÄPFEL\xa0und İ 𝒳🙂\x00é",
    "z" * 20_000,
    LONG_TEXT,
)
EDGE_CASE_ROWS = (
    *enumerate(EDGE_CASE_TEXTS, start=9000),
    (9100, "twice"),
    (9100, "twice"),
    (9100, "same id"),
    (None, "no id"),
)


def documents(spark: SparkSession, rows) -> DataFrame:
    return create_dataframe(spark, DOCS_SCHEMA, rows).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_clashing_columns_preserved(df: DataFrame) -> None:
    table = df.toArrow()
    assert len(table) and all(
        set(table[name].to_pylist()) == {"mine"} for name in CLASHING_COLUMNS
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
