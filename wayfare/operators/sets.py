"""Appending extracts and removing repeats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_extracts(*dfs: DataFrame) -> DataFrame:
    """Append same-layout extracts by column name, keeping every row."""
    if not dfs:
        raise ValueError("no extracts to append")
    return reduce(lambda a, b: a.unionByName(b), dfs)


def drop_exact_repeats(df: DataFrame) -> DataFrame:
    """One row per distinct row; nulls compare equal to nulls.

    Repeats are removed by a hash aggregate on all columns, with a map-side step,
    so many copies of one row collapse before the shuffle.
    """
    return df.dropDuplicates()
