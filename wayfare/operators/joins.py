"""Lookups and equi-joins.

No side is marked for broadcast here: Spark broadcasts one that is small by its size in
bytes, and shuffles both otherwise, with adaptive execution splitting skewed keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _key_list(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def lookup_left(fact: DataFrame, dim: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Left outer many-to-one lookup; unmatched fact rows keep nulls. ``dim`` keys are unique."""
    return fact.join(dim, _key_list(on), "left")


MATCHED = "_wayfare_matched"


def lookup_strict(fact: DataFrame, dim: DataFrame, on: str | Sequence[str], what: str = "key") -> DataFrame:
    """Many-to-one lookup where a fact key missing from ``dim`` fails the job.

    The check is a filter, which the optimizer never prunes away, so the job raises
    even when no later step reads the looked-up columns. A null fact key is a miss.
    """
    keys = _key_list(on)
    marked = dim.withColumn(MATCHED, F.lit(True))
    joined = fact.join(marked, keys, "left")
    message = F.concat(F.lit(f"unknown {what}: "), F.coalesce(*[F.col(k).cast("string") for k in keys],
                                                              F.lit("null")))
    checked = joined.where(F.when(F.col(MATCHED).isNull(), F.raise_error(message)).otherwise(F.lit(True)))
    return checked.drop(MATCHED)


def join_inner(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Many-to-many inner equi-join: every matching pair, duplicates kept.

    Spark broadcasts a side that is small by its size; otherwise both shuffle on the key.
    """
    return left.join(right, _key_list(on), "inner")
