"""Readers of the typed Parquet tables, always with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema.

    The schema is never inferred, so a file with a drifting type fails at the scan
    instead of changing an answer; column pruning and filters reach the Parquet scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


class Catalog:
    """Tables of one folder, with some replaced by other DataFrames (such as typed rows
    parsed from delivered CSV files)."""

    def __init__(self, root: str | None = None, overrides: dict[str, DataFrame] | None = None):
        self.root = root
        self.overrides = dict(overrides or {})

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.root is None:
            raise KeyError(f"no source for table {name}")
        return read_table(spark, self.root, name)


def load(spark: SparkSession, source: "str | Catalog", name: str) -> DataFrame:
    """Table ``name`` from a folder path or a ``Catalog``."""
    if isinstance(source, Catalog):
        return source.table(spark, name)
    return read_table(spark, source, name)
