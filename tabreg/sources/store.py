"""A keyed table that is upserted in versions, for merges that must survive failures.

Each upsert writes a complete new version folder and only then adds a row with the next
version number to a small table of versions. Nothing is ever replaced, so a failure at any
moment leaves the previous version current. The merge rule
is a function of (existing rows ∪ new rows), so applying the same input twice, or inputs
in any order, gives the same table when the rule is an order-free reduction.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabreg.sources.tables import read_optional


class VersionList:
    """Numbered versions of something stored in folders; the highest number is current.

    A new version is added with one row written after everything else, so readers see either the
    old version or the whole new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def current_path(self) -> str | None:
        known = read_optional(self.spark, self.path)
        return None if known is None else known.agg(F.max_by("path", "version").alias("path")).first()["path"]

    def add(self, path: str) -> None:
        known = read_optional(self.spark, self.path)
        last = None if known is None else known.agg(F.max("version")).first()[0]
        self.spark.createDataFrame([((last or 0) + 1, path)], "version long, path string") \
            .coalesce(1).write.mode("append").parquet(self.path)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.versions = VersionList(spark, f"{self.root}/versions")

    def current_path(self) -> str | None:
        return self.versions.current_path()

    def read(self) -> DataFrame | None:
        path = self.current_path()
        return None if path is None else self.spark.read.parquet(path)

    def upsert(self, updates: DataFrame, keys: list[str], order: list[str],
               reduce: Callable[[DataFrame, list[str], list[str]], DataFrame]) -> DataFrame:
        """Merge `updates` into the table with `reduce(rows, keys, order)`; return the result."""
        existing = self.read()
        rows = updates if existing is None else existing.unionByName(updates.select(*existing.columns))
        merged = reduce(rows, keys, order)
        path = f"{self.root}/v-{uuid.uuid4().hex}"
        merged.write.mode("errorifexists").parquet(path)
        self.versions.add(path)
        return self.spark.read.parquet(path)
