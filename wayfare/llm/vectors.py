"""Vector tables as numpy blocks, and query sets cut into blocks of a fixed size.

A search compares a stated set of queries with all rows. The queries go to the workers in
blocks of at most ``QUERY_BLOCK`` rows; each task reads its share of the table once per
block and keeps the best rows of every query, so nothing is shuffled but those.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.tables import numbered

QUERY_BLOCK = 8192


def usable_vectors(rows: DataFrame) -> DataFrame:
    """The ``rows`` whose ``id`` isn't null and whose ``vector`` has no null or non-finite component
    and the length that most such vectors have (of equally frequent ones, the greatest)."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = rows.where(F.col("id").isNotNull() & finite & (F.size("vector") > 0))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("vector") == (length["length"] if length else 0))


def matrix(vectors: pa.Array | pa.ChunkedArray, kind: type = float) -> np.ndarray:
    """Lists of equal length as the rows of a matrix."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = np.asarray(vectors.flatten()).astype(kind)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def query_blocks(queries: DataFrame, size: int = QUERY_BLOCK) -> Iterator[pa.Table]:
    """``queries`` in the order of their ids, at most ``size`` at a time."""
    in_order = numbered(queries, "id")
    for first in range(0, in_order.count(), size):
        yield in_order.where(F.col("number").between(first, first + size - 1)).toArrow()


def best_per_query(query: np.ndarray, cost: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` entries of each query with the least cost, ties by the smallest id."""
    order = np.lexsort((ids, cost, query))
    ranked = query[order]
    first = np.searchsorted(ranked, ranked)
    return order[np.arange(len(order)) - first < k]
