"""Helpers for building and comparing small tables. Comparisons ignore row order and distinguish null, NaN and infinity."""

from __future__ import annotations

import datetime
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quantloom.sources.tables import TABLE_SCHEMAS, table_path

NAN = float("nan")

# Double columns that are row keys rather than measures.
_DOUBLE_KEY_COLUMNS = {"aum", "top_pct"}


def assert_same_table(
    actual: pa.Table,
    expected: pa.Table,
    absolute: float = 1e-10,
    relative: float = 1e-9,
) -> None:
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if not pa.types.is_floating(field.type) or field.name in _DOUBLE_KEY_COLUMNS
    ]
    if sort_keys:
        actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                relative,
                absolute,
                equal_nan=True,
            )
            matches &= (
                actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
            )
        elif actual_col.equals(expected_col):
            continue
        else:
            matches = np.array(
                [
                    a == b
                    for a, b in zip(actual_col.to_pylist(), expected_col.to_pylist())
                ]
            )
        mismatch_indices = np.flatnonzero(~matches)
        assert not len(mismatch_indices), (
            f"{name} differs in {len(mismatch_indices)} rows: got {actual.take(mismatch_indices[:2]).to_pylist()}, "
            f"expected {expected.take(mismatch_indices[:2]).to_pylist()}"
        )


def run_duckdb_query(sql: str, data_dir: str) -> pa.Table:
    """Run ``sql`` in DuckDB against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        # Read through Arrow: Parquet statistics omit NaN, so DuckDB would assume the data contains none.
        for name in TABLE_SCHEMAS:
            conn.register(name, pq.read_table(table_path(data_dir, name)))
        return pa.table(conn.sql(sql))


def collect_sorted_rows(df: DataFrame, *sort_cols: str) -> list[tuple]:
    return [tuple(row) for row in df.orderBy(*(sort_cols or df.columns)).collect()]


def create_dataframe(
    spark: SparkSession, schema: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a small DataFrame through Arrow, so reading it does not start Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition of ``df``."""
    return (
        df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .selectExpr("max(count)")
        .first()[0]
    )


def simulate_shuffle_loss(spark: SparkSession) -> None:
    """Unregister all shuffle output to simulate executor loss."""
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )


def day(offset: int) -> datetime.date:
    """Return the date ``offset`` days after Monday, 1 January 2018."""
    return datetime.date(2018, 1, 1) + datetime.timedelta(offset)


def read_part_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in ``directory``, in filename order."""
    return [
        line
        for part_file in sorted(directory.glob("part-*"))
        for line in part_file.read_text().splitlines()
    ]


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    """Map each file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
