"""Deterministic rankings: global top-k, top-k with one label per score, top-k per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with ``rank`` 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k followed by a merge of at
    most k rows per partition, so no task sorts the whole input. The rank is then
    numbered over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), "*")


def top_k_distinct_scores(df: DataFrame, score: str, labels: Sequence[str], k: int,
                          descending: bool = True, rank_col: str = "rank") -> DataFrame:
    """Top-k where each score value names only one label set: the smallest, nulls first."""
    one = (df.groupBy(score).agg(F.min(F.struct(*[F.col(c) for c in labels])).alias("_l"))
           .select(*[F.col(f"_l.{c}").alias(c) for c in labels], score))
    order = [F.col(score).desc() if descending else F.col(score).asc()]
    return top_k(one, order, k, rank_col)


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Within each group, the first ``k`` rows by ``order`` with ``rank`` 1..k.

    A ``row_number() <= k`` filter plans as a window group limit, which trims each
    group to k rows before and after the shuffle.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
