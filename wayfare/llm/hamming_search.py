"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments of 16 bits, each with its own index. If two codes
differ in at most 4 r + 3 bits, some segment differs in at most r. The search therefore
looks up all segment values within a radius that grows by one bit per round, and a query
is finished as soon as enough codes are found within the distance that the radius covers.
Codes farther away than the nearest ones known so far are passed over while looking up.

Equal codes are searched once, however many rows share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.llm.tables import stored
from wayfare.session import cut_lineage

SEGMENTS, SEGMENT_BITS = 4, 16
NEIGHBOURS = 10


def binary_codes(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0) -> DataFrame:
    """``id`` and ``code``: on which side of 64 random planes each vector lies. Null vectors are left out."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            sizes = np.asarray(lists.value_lengths())
            codes = np.zeros(len(batch), np.uint64)
            for size in np.unique(sizes[sizes > 0]):
                rows = np.flatnonzero(sizes == size)
                values = np.nan_to_num(np.asarray(lists.take(pa.array(rows)).flatten().fill_null(0.0)))
                planes = np.random.default_rng([seed, int(size)]).standard_normal((size, 64))
                sides = values.reshape(-1, size) @ planes > 0
                codes[rows] = (sides.astype(np.uint64) << np.arange(64, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(codes.view(np.int64))], names=["id", "code"])

    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return rows.where("id is not null and vector is not null").mapInArrow(encode, "id long, code long")


def _segment(code: Column, part: Column) -> Column:
    return F.call_function("shiftright", code, part * SEGMENT_BITS).bitwiseAND(F.lit((1 << SEGMENT_BITS) - 1))


def _nearest_so_far(found: DataFrame, wanted: int) -> DataFrame:
    """``found`` without codes that ``wanted`` others are nearer than, and the distance ``within``
    which a query's answer lies for sure (64 while fewer are known)."""
    nearer = Window.partitionBy("query").orderBy("distance")
    enough = (found.groupBy("query", "distance").agg(F.sum("n").alias("n"))
              .withColumn("before", F.sum("n").over(nearer) - F.col("n")).where(F.col("before") < wanted)
              .groupBy("query").agg(F.when(F.sum("n") >= wanted, F.max("distance")).otherwise(64).alias("within")))
    return (found.join(enough, "query").where("distance <= within")
            .select("query", "code", "n", "distance", "within"))


def _met_first(radius: int, part: Column) -> Column:
    """Whether ``part`` is the first segment in which ``query`` and ``code`` differ least, in ``radius`` bits.

    Two codes often meet in several segments and rounds; this holds in exactly one of them.
    """
    apart = F.col("query").bitwiseXOR(F.col("code"))
    differing = [F.bit_count(_segment(apart, F.lit(place))) for place in range(SEGMENTS)]
    return reduce(lambda a, b: a & b, [(bits > radius) | (part <= place) & (bits == radius)
                                       for place, bits in enumerate(differing)])


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other rows of each query, by Hamming distance, smaller ids first.

    Both tables have ``id`` and ``code``; ids are unique and the queries are rows of
    ``codes``. One row per query and neighbour: ``query_id``, ``rank`` (from 1),
    ``neighbour_id`` and ``distance``. A table with fewer than ``k`` other rows gives them
    all; an empty one gives no rows.
    """
    first = Window.partitionBy("code").orderBy("id")
    members = (codes.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
               .groupBy("code").agg(F.sort_array(F.collect_list("id")).alias("ids")))  # at most k + 1 ids
    members = stored(members, "distinct-codes")
    parts = F.sequence(F.lit(0), F.lit(SEGMENTS - 1))
    index = cut_lineage(members.select("code", F.size("ids").alias("n"), F.explode(parts).alias("part"))
                        .withColumn("value", _segment(F.col("code"), F.col("part"))))
    active = cut_lineage(queries.select(F.col("code").alias("query")).distinct())
    total = members.agg(F.coalesce(F.sum(F.size("ids")), F.lit(0))).collect()[0][0]
    wanted = min(k + 1, total)
    active, found, finished = active.withColumn("within", F.lit(64)), None, []
    for radius in range(SEGMENT_BITS + 1):
        if active.isEmpty():
            break
        flips = [sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)]
        probes = (active.withColumn("part", F.explode(parts)).withColumn("mask", F.explode(F.lit(flips)))
                  .withColumn("value", _segment(F.col("query"), F.col("part")).bitwiseXOR(F.col("mask"))).drop("mask"))
        distance = F.bit_count(F.col("query").bitwiseXOR(F.col("code")))
        new = (probes.join(index.hint("merge"), (probes["part"] == index["part"]) & (probes["value"] == index["value"])
                           & (distance <= F.col("within")) & _met_first(radius, probes["part"]))
               .select("query", "code", "n", distance.alias("distance")))
        known = new if found is None else new.union(found.select(new.columns))
        found = cut_lineage(_nearest_so_far(known, wanted))
        covered = SEGMENTS * (radius + 1) - 1
        finished.append(found.where(F.col("within") <= covered).select(new.columns))
        found = found.where(F.col("within") > covered)
        active = cut_lineage(found.select("query", "within").distinct())
    if not finished:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), F.col("id").alias("neighbour_id"),
                              F.lit(0).alias("distance")).where("false")
    near = finished[0]
    for more in finished[1:]:
        near = near.union(more)
    best = Window.partitionBy("query").orderBy("distance", "neighbour_id")
    shared = (near.join(members, "code").select("query", "distance", F.explode("ids").alias("neighbour_id"))
              .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1))
    own = Window.partitionBy("query_id").orderBy("place")
    return (queries.select(F.col("id").alias("query_id"), F.col("code").alias("query")).join(shared, "query")
            .where("query_id <> neighbour_id").withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k)
            .select("query_id", "rank", "neighbour_id", "distance"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest codes of every twentieth vector, among all vectors."""
    codes = stored(binary_codes(spark.read.parquet(f"{tables_dir}/embeddings.parquet")), "codes")
    return nearest_codes(codes, codes.where("id % 20 = 0"))
