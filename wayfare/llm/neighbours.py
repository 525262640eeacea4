"""Approximate nearest neighbours: adaptive scans over the dimensions of rotated vectors.

The table is cut into lists around centres fitted on a sample, and a query reads the lists
with the nearest centres. All vectors are turned by the same random rotation, which spreads
their differences evenly over the dimensions: the distance over the first few dimensions
then estimates the whole. A list is laid out by columns and scanned some columns at a time.
After each step a hypothesis test drops the candidates whose partial distance is too great
for one of the nearest known so far; the few that are left are measured on the original
vectors.

How many lists a query needs depends on the data. It is measured on the sample, against a
search through all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.llm.tables import stored
from wayfare.llm.vectors import best_per_query, matrix, query_blocks, usable_vectors

NEIGHBOURS = 10
SAMPLE_ROWS = 16_384
MOST_LISTS = 1024
RECALL = 0.98
STEP = 16
#: A true neighbour is dropped only if its estimate is this many deviations too great.
CERTAINTY = 2.1
_SEED = 11
_FOUND = "query long, id long, distance double"


def _squared(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances between all ``rows`` and all ``others``."""
    apart = (rows ** 2).sum(1)[:, None] + (others ** 2).sum(1)[None, :] - 2 * rows @ others.T
    return np.maximum(apart, 0)


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """Centres of ``lists`` groups of the ``sample``, by k-means."""
    rng = np.random.default_rng(_SEED)
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(rounds):
        nearest = np.argmin(_squared(sample, centres), axis=1)
        sizes = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centres)
    return centres


def lists_needed(sample: np.ndarray, centres: np.ndarray, k: int, recall: float) -> int:
    """How many lists hold a share ``recall`` of the ``k`` nearest neighbours within the sample."""
    asked = sample[:512]
    nearest = np.argsort(_squared(asked, sample), axis=1)[:, 1:k + 1]
    if not nearest.size:
        return len(centres)
    order = np.argsort(_squared(asked, centres), axis=1)
    rank = np.argsort(order, axis=1)
    own = np.argmin(_squared(sample, centres), axis=1)
    ranks = np.take_along_axis(rank, own[nearest], axis=1)
    return int(np.quantile(ranks, recall, method="higher")) + 1


def scan_list(columns: np.ndarray, turned: np.ndarray, within: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, candidate) that may be nearer than ``within``, a squared distance per query.

    ``columns`` holds one candidate per column, ``turned`` one query per row.
    """
    size = len(columns)
    apart = _squared(turned[:, :STEP], columns[:STEP].T)
    read = min(STEP, size)

    def possible(partial: np.ndarray, reach: np.ndarray) -> np.ndarray:
        return partial * size <= reach * read * (1 + CERTAINTY / np.sqrt(read)) ** 2

    query, candidate = np.nonzero(possible(apart, within[:, None]))
    apart = apart[query, candidate]
    while read < size:
        more = columns[read:read + STEP, candidate] - turned[query, read:read + STEP].T
        apart += (more ** 2).sum(axis=0)
        read = min(read + STEP, size)
        left = np.flatnonzero(possible(apart, within[query]))
        query, candidate, apart = query[left], candidate[left], apart[left]
    return query, candidate


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """The ``k`` nearest other rows of each query by Euclidean distance, nearest first, ties by smaller ids.

    Both tables have ``id`` (an integer) and ``vector``. One row per query and neighbour:
    ``query_id``, ``rank`` (from 1), ``id`` and ``distance``, measured in double precision on
    the vectors as given. About a share ``recall`` of the true neighbours is found; with 1,
    every list is read.

    Vectors that are null or zero, hold a null or non-finite component or differ in length
    from most take no part, neither do null ids. A query's own id is never its neighbour;
    a repeated row counts as often as it occurs. Fewer than ``k`` other rows are all
    returned if the lists read hold them; an empty table gives no rows.
    """
    def nonzero(rows: DataFrame) -> DataFrame:
        return usable_vectors(rows.select(F.col("id").cast("long"), "vector").where(F.exists("vector", lambda x: x != 0)))

    rows = nonzero(vectors)
    count = rows.count()
    sample = matrix(rows.select("vector").orderBy(F.xxhash64("id", "vector")).limit(SAMPLE_ROWS).toArrow().column(0))
    if not len(sample):
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance double")
    centres = fit_centres(sample, min(MOST_LISTS, len(sample), int(np.sqrt(count))))
    probes = len(centres) if recall >= 1 else lists_needed(sample, centres, k, recall)
    size = sample.shape[1]
    rotation = np.linalg.qr(np.random.default_rng(_SEED).standard_normal((size, size)))[0]
    most_pairs = max(1, (1 << 23) // size)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = np.argmin(_squared(matrix(batch.column("vector")), centres), axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest.astype(np.int32))],
                                             names=["id", "vector", "list"])

    kind = rows.schema["vector"].dataType.simpleString()
    lists = rows.mapInArrow(assign, f"id long, vector {kind}, list int")
    # Ranges of list and id: a list that holds most rows is dealt to many tasks.
    lists = stored(lists.repartitionByRange("list", "id").sortWithinPartitions("list", "id"), "vector-lists")

    found = None
    for block in query_blocks(nonzero(queries).where(F.size("vector") == size)):
        asked, asked_ids = matrix(block.column("vector")), np.asarray(block.column("id"))
        probed = np.zeros((len(asked), len(centres)), dtype=bool)
        np.put_along_axis(probed, np.argsort(_squared(asked, centres), axis=1)[:, :probes], True, axis=1)
        shared = queries.sparkSession.sparkContext.broadcast((asked, asked_ids, probed))  # one block of queries

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked, asked_ids, probed = shared.value
            turned = asked @ rotation
            rounding = 1e-12 * (asked ** 2).sum(axis=1)  # keeps copies of a vector among its ties
            within = np.full(len(asked), np.inf)
            best = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
            for batch in batches:
                given, ids, numbers = matrix(batch.column("vector")), *map(np.asarray, (batch.column("id"), batch.column("list")))
                columns = np.ascontiguousarray((given @ rotation).T)
                edges = [0, *(np.flatnonzero(np.diff(numbers)) + 1), len(numbers)]
                for start, end in zip(edges, edges[1:]):
                    readers = np.flatnonzero(probed[:, numbers[start]])
                    few = max(1, most_pairs // (end - start))
                    for some in (readers[i:i + few] for i in range(0, len(readers), few)):
                        query, candidate = scan_list(columns[:, start:end], turned[some], (within + rounding)[some])
                        query, candidate = some[query], candidate + start
                        other = ids[candidate] != asked_ids[query]
                        query, candidate = query[other], candidate[other]
                        distance = np.sqrt(((given[candidate] - asked[query]) ** 2).sum(axis=1))
                        near = distance ** 2 <= within[query] * (1 + 1e-12)
                        merged = [np.concatenate(pair) for pair in
                                  zip(best, (query[near], distance[near], ids[candidate[near]]))]
                        if not near.any():
                            continue
                        kept = best_per_query(*merged, k)
                        best = tuple(column[kept] for column in merged)
                        full = np.flatnonzero(np.bincount(best[0], minlength=len(asked)) == k)
                        last = np.searchsorted(best[0], full, side="right") - 1
                        within[full] = best[1][last] ** 2
            yield pa.RecordBatch.from_arrays([pa.array(asked_ids[best[0]]), pa.array(best[2]), pa.array(best[1])],
                                             names=["query", "id", "distance"])

        near = stored(lists.mapInArrow(search, _FOUND), "neighbours")
        found = near if found is None else found.union(near)
    if found is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, id long, distance double")
    nearest_first = Window.partitionBy("query").orderBy("distance", "id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select(F.col("query").alias("query_id"), "rank", "id", "distance"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector of ``embeddings``, among all of them."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select(F.col("vec_id").alias("id"),
                                                                         F.col("embedding").alias("vector"))
    return nearest_neighbours(rows, rows.where("id % 100 = 0")).select(
        "query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
