"""Row filters: required fields, thresholds, membership and header lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def require_all(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row if any of ``columns`` is null.

    Written as ``IS NOT NULL`` conjuncts, which reach the Parquet scan as pushed
    filters (``dropna`` would not).
    """
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def require_any(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop a row only if all of ``columns`` are null."""
    return df.where(reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns]))


def filter_above(df: DataFrame, column: str, threshold: float = 0) -> DataFrame:
    """Keep rows whose ``column`` is strictly above ``threshold`` (null is not above)."""
    return df.where(F.col(column) > F.lit(threshold))


def filter_in(df: DataFrame, column: str, values: Iterable) -> DataFrame:
    """Keep rows whose ``column`` is one of ``values``, compared exactly."""
    return df.where(F.col(column).isin(list(values)))


def is_header(field0: Column, marker: str) -> Column:
    """True where field 0 is the header text: trimmed, any letter case. Never null."""
    return F.coalesce(F.lower(F.trim(field0)) == F.lit(marker.lower()), F.lit(False))


def drop_header_rows(df: DataFrame, column: str, marker: str) -> DataFrame:
    """Drop header lines wherever they occur; rows with a null ``column`` stay."""
    return df.where(~is_header(F.col(column), marker))
