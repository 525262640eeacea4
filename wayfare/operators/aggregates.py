"""Grouped counting, truncated means, arg-min, latest version per key and exact medians.

All of these are hash aggregates with a map-side partial step, so a key holding a
large share of the rows is reduced inside each input task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def n_rows() -> Column:
    """``count(*)`` as a bigint named n."""
    return F.count(F.lit(1)).alias("n")


def count_by(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Row count per key (a null key is its own group)."""
    return df.groupBy(*keys).agg(n_rows())


def mean_count_per_period(counts: DataFrame, keys: Sequence[str], n_col: str = "n",
                          out: str = "avg_n") -> DataFrame:
    """Truncated mean of per-period counts: sum over periods div number of periods.

    Periods without rows do not exist in ``counts`` and therefore do not count as zero.
    """
    return counts.groupBy(*keys).agg(F.expr(f"sum(`{n_col}`) div count(1)").cast("bigint").alias(out))


def argmin_by(df: DataFrame, keys: Sequence[str], measure: str, payload: Sequence[str]) -> DataFrame:
    """Per group, the smallest ``measure`` and the payload of the row holding it.

    Ties go to the smallest payload, so the answer does not depend on row order.
    """
    best = F.min(F.struct(F.col(measure), *[F.col(p) for p in payload])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{p}").alias(p) for p in payload],
                    F.col(f"_best.{measure}").alias(measure)))


def best_per_label(df: DataFrame, labels: Sequence[str], score: str) -> DataFrame:
    """One row per label with its largest score."""
    return df.groupBy(*labels).agg(F.max(score).alias(score))


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str]) -> DataFrame:
    """Per key, the ``values`` of the row greatest by ``order`` (compared left to right)."""
    ranked = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    pick = F.max(F.struct(*ranked, *[F.col(v) for v in values])).alias("_top")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_top.{v}").alias(v) for v in values])


def smallest_row_per_key(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row smallest in the order of ``columns`` as listed, nulls first."""
    pick = F.min(F.struct(*[F.col(c) for c in columns])).alias("_low")
    return df.groupBy(*keys).agg(pick).select(*keys, *[F.col(f"_low.{c}").alias(c) for c in columns])


def lower_median_by(df: DataFrame, keys: Sequence[str], value: str, out: str = "median") -> DataFrame:
    """Exact lower median per group: the value at position ceil(n/2) in ascending order.

    Rows are first counted per (group, value), so a group with billions of rows but
    few distinct values is sorted as a short list; the running count over those
    distinct values finds the median without collecting any group in one place.
    """
    counted = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding,
                                                                     Window.currentRow)
    whole = Window.partitionBy(*keys)
    ranked = (counted.withColumn("_cum", F.sum("_c").over(by_value))
              .withColumn("n", F.sum("_c").over(whole)))
    return (ranked.where(F.col("_cum") >= F.ceil(F.col("n") / 2))
            .groupBy(*keys).agg(F.first("n").cast("bigint").alias("n"), F.min(value).alias(out)))
