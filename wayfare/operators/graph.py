"""Iterative graph algorithms as repeated DataFrame joins and aggregates.

Graphs are edge tables ``(src, dst[, weight])``. Every round is a join of the
edges with the current per-node values followed by a grouped aggregate, so each
round is an ordinary distributed job; only one or two scalars per round (a
convergence measure) come back to the driver. Lineage is cut every few rounds
with ``checkpoint()``, which writes to the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.session import cut_lineage, shared_dir, stored

CHECKPOINT_EVERY = 8


def _cut(spark: SparkSession, df: DataFrame, round_no: int) -> DataFrame:
    if round_no % CHECKPOINT_EVERY == 0:
        return cut_lineage(df)
    return df.cache()


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             rounds_per_pass: int = CHECKPOINT_EVERY) -> DataFrame:
    """PageRank over weighted directed edges ``(src, dst, weight)``: ``(node, rank)``.

    The fixed point of r(v) = (1-d)/N + d * (sum over u->v of r(u) w(u,v) / W(u)
    + sum over nodes u without out-edges of r(u)/N), ranks summing to 1.

    Nodes without out-edges give every node the same share, so they only add to the
    constant term, and the fixed point is that of the same rule without them, scaled to
    sum to 1. Every round is then one join of per-edge factors with the ranks and one sum
    per destination. ``rounds_per_pass`` rounds run as one job; only the sum and the L1
    change of each pass's last round come to the driver, and the passes end when the
    change falls below ``tol`` of the sum.

    Rounds join on the edge source with a shuffle: broadcasting each round's ranks
    would start one extra job per round inside the chained pass.
    """
    shared_dir(edges.sparkSession)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("_w"))
    nodes = cut_lineage(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    moves = cut_lineage(edges.groupBy("src", "dst").agg(F.sum("weight").alias("_e")).join(out_w, "src")
                        .select("src", F.col("dst").alias("node"), (F.lit(damping) * F.col("_e") / F.col("_w")).alias("_q")))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))

    def step(current: DataFrame) -> DataFrame:
        flow = (moves.join(current.select(F.col("node").alias("src"), "rank"), "src")
                .groupBy("node").agg(F.sum(F.col("rank") * F.col("_q")).alias("_in")))
        return nodes.join(flow, "node", "left").select(
            "node", (F.lit((1.0 - damping) / n) + F.coalesce("_in", F.lit(0.0))).alias("rank"))

    while True:
        for _ in range(rounds_per_pass - 1):
            ranks = step(ranks)
        before = cut_lineage(ranks)
        ranks = cut_lineage(step(before))
        change = F.sum(F.abs(F.col("rank") - F.col("_old")))
        total, delta = (ranks.join(before.select("node", F.col("rank").alias("_old")), "node")
                        .agg(F.sum("rank"), change).collect()[0])
        if delta < tol * total:
            return ranks.select("node", (F.col("rank") / F.lit(total)).alias("rank"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Undirected components of ``(src, dst)``: ``(node, component)``, the component being
    its smallest node.

    Rounds rewire the links until every node hangs directly on its component's smallest
    node: first each node hands its larger neighbours to the smallest node it knows, then
    its smaller ones. Distances shrink by a constant factor or more each round, so a long
    chain takes few rounds, and a node with very many links is only ever grouped by
    partial aggregation or joined. Runs until nothing changes.
    """
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    links = stored(edges.where("src <> dst")
                   .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("low")).distinct(), "links")
    state = None
    while True:
        found = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).collect()[0]
        if found == state:
            break
        state = found
        both = links.select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("low").alias("node"), F.col("node").alias("low"))))
                            .alias("link")).select("link.*")
        lowest = both.groupBy("node").agg(F.min("low").alias("min")).select("node", F.least("node", "min").alias("min"))
        larger = stored(links.toDF("larger", "node").join(lowest, "node").select("larger", "min").toDF("node", "low"), "links")
        roots = larger.groupBy("node").agg(F.min("low").alias("min"))
        smaller = larger.join(roots, "node").select(F.explode(F.array("low", "node")).alias("node"), F.col("min").alias("low"))
        links = stored(smaller.where("node <> low").distinct(), "links")
    return nodes.join(links, "node", "left").select("node", F.coalesce("low", "node").alias("component"))


def hops_from(edges: DataFrame, source) -> DataFrame:
    """Fewest directed edges from ``source`` to each reachable node: ``(node, hops)``."""
    spark = edges.sparkSession
    links = edges.select("src", "dst").distinct()
    shared_dir(spark)
    links = cut_lineage(links)
    start = links.select(F.col("src").alias("node")).union(links.select(F.col("dst").alias("node")))
    reached = start.where(F.col("node") == F.lit(source)).distinct().withColumn("hops", F.lit(0))
    reached = cut_lineage(reached)
    frontier = reached
    for round_no in count(1):
        nxt = (links.join(frontier.select(F.col("node").alias("src")), "src").select(F.col("dst").alias("node"))
               .distinct().join(reached.select("node"), "node", "left_anti").withColumn("hops", F.lit(round_no)))
        nxt = cut_lineage(nxt)
        if nxt.limit(1).count() == 0:
            break
        reached = reached.unionByName(nxt)
        reached = _cut(spark, reached, round_no)
        frontier = nxt
    return reached.select("node", F.col("hops").cast("int").alias("hops"))


def triangles_per_node(edges: DataFrame) -> DataFrame:
    """Per node of the undirected graph ``(src, dst)``: ``neighbours`` and ``triangles``, the
    pairs of its neighbours that are linked with each other. Loops and repeated edges don't count.

    Every edge points from the node with fewer neighbours to the one with more. A node then
    points to at most about sqrt(2 * edges) others however many neighbours it has, which
    bounds the pairs to look up: a hub's many neighbours are never paired with one another.
    """
    links = cut_lineage(edges.where("src <> dst")
                        .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degrees = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("neighbours"))
    ranked = (links.join(degrees.toDF("a", "of_a"), "a").join(degrees.toDF("b", "of_b"), "b")
              .select(F.struct(F.col("of_a").alias("n"), F.col("a").alias("node")).alias("a"),
                      F.struct(F.col("of_b").alias("n"), F.col("b").alias("node")).alias("b")))
    points = cut_lineage(ranked.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high")))
    pairs = (points.join(points.toDF("low", "top"), "low").where("high < top")
             .join(points.toDF("high", "top"), ["high", "top"]))
    corners = (pairs.select(F.explode(F.array("low.node", "high.node", "top.node")).alias("node"))
               .groupBy("node").agg(F.count("*").alias("triangles")))
    return degrees.join(corners, "node", "left").select("node", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def earliest_reached(legs: DataFrame, source, start: int, change: int) -> DataFrame:
    """The earliest arrival at every node by timed ``legs`` from ``source``: ``(node, arrives, id)``.

    ``legs`` has ``src``, ``dst``, ``leaves``, ``arrives`` (integer times, arrival later) and
    ``id``. The first leg leaves at ``start`` or later, each further one at least ``change``
    after the arrival before it. ``id`` is the smallest of the last legs that arrive then.

    A round follows the legs from the nodes that were reached earlier than known so far and
    ends with one arrival per node; the rounds end when none improves. A leg is looked at
    only while its source is among those.
    """
    legs = cut_lineage(legs.where(F.col("leaves") >= start))
    spark = legs.sparkSession
    kind = legs.schema["src"].dataType.simpleString()
    # The first leg needs no time to change.
    reached = spark.createDataFrame([(source, start - change)], f"node {kind}, arrives long")
    improved = reached

    def onward(nodes: DataFrame) -> DataFrame:
        ready = nodes.select(F.col("node").alias("src"), (F.col("arrives") + change).alias("ready"))
        return legs.join(ready, "src").where("leaves >= ready")

    while True:
        arrivals = onward(improved).groupBy(F.col("dst").alias("node")).agg(F.min("arrives").alias("new"))
        known = arrivals.join(reached, "node", "left")
        improved = cut_lineage(known.where("arrives is null or new < arrives").select("node", F.col("new").alias("arrives")))
        if improved.isEmpty():
            break
        reached = cut_lineage(reached.union(improved).groupBy("node").agg(F.min("arrives").alias("arrives")))
    last = (onward(reached).select(F.col("dst").alias("node"), "arrives", "id")
            .join(reached, ["node", "arrives"]).groupBy("node", "arrives").agg(F.min("id").alias("id")))
    return last.where(F.col("node") != F.lit(source))
