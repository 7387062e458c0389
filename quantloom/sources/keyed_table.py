"""Idempotent upserts into a plain Parquet table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from quantloom.sources import files
from quantloom.sources.tables import empty_table


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: each upsert writes a ``version=N`` partition, and reads return the latest row per key.

    Uncommitted upserts are invisible to readers, and retrying a version overwrites its partition, so a restarted
    job neither loses nor duplicates rows. Every ``snapshot_every``-th version is a full snapshot; readers
    start from the latest one, and earlier partitions may be expired once a later version exists.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: tuple[str, ...]
    snapshot_every: int = 16

    def read(self, before: int | None = None) -> DataFrame:
        """Return the latest row per key, considering only versions earlier than ``before`` if it is given."""
        versions = [
            version
            for version in self._versions()
            if before is None or version < before
        ]
        if not versions:
            return empty_table(self.spark, self.schema)
        snapshot_version = max(
            (version for version in versions if self._is_snapshot(version)), default=0
        )
        folders = [
            self._folder_of(version)
            for version in versions
            if version >= snapshot_version
        ]
        reader = self.spark.read.schema(f"{self.schema}, version bigint").option(
            "basePath", self.folder
        )
        df = reader.parquet(*folders)
        columns = df.columns[:-1]
        if len(folders) == 1:
            return df.select(columns)
        return (
            df.groupBy(*self.key)
            .agg(max_by(struct(*columns), "version").alias("row"))
            .select("row.*")
        )

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df``, which must have one row per key. Streaming jobs pass the micro-batch ID as ``version``."""
        if version is None:
            version = max(self._versions(), default=-1) + 1
        if version > 0 and self._is_snapshot(version):
            df = (
                self.read(before=version)
                .join(df, list(self.key), "left_anti")
                .unionByName(df)
            )
        files.parquet_writer(df).parquet(self._folder_of(version))

    def _versions(self) -> list[int]:
        folders = files.list_complete_folders(self.spark, f"{self.folder}/version=")
        return [int(folder.rpartition("=")[2]) for folder in folders]

    def _is_snapshot(self, version: int) -> bool:
        return version % self.snapshot_every == 0

    def _folder_of(self, version: int) -> str:
        return f"{self.folder}/version={version}"
