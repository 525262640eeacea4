"""Network views of flights and trips: route graph ranks, components, reach and clustering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.functions.columns import safe_ratio, seconds_at, wall_clock
from wayfare.operators.graph import connected_components, earliest_reached, hops_from, pagerank, triangles_per_node


def route_edges(flights: DataFrame) -> DataFrame:
    """Distinct directed routes (src, dst) with both airports known and different."""
    return (flights.select(F.col("origin").alias("src"), F.col("dest").alias("dst"))
            .where(F.col("src").isNotNull() & F.col("dst").isNotNull() & (F.col("src") != F.col("dst")))
            .distinct())


def airport_pagerank(flights: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of airports over the distinct directed routes."""
    ranks = pagerank(route_edges(flights).withColumn("weight", F.lit(1.0)), damping)
    return ranks.select(F.col("node").alias("airport"), "rank")


def route_graph_components(flights: DataFrame) -> DataFrame:
    """Each airport on a route with the smallest airport code of its undirected component."""
    return connected_components(route_edges(flights)).select(F.col("node").alias("airport"), "component")


def hops_from_hub(flights: DataFrame, hub: str = "K4M") -> DataFrame:
    """Fewest flights from ``hub`` to each airport reachable along directed routes."""
    return hops_from(route_edges(flights), hub).select(F.col("node").alias("airport"), "hops")


def station_flow_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Weighted PageRank of station ids, edges weighted by trips from start to end id."""
    flows = (trips.select(F.col("start_terminal").alias("src"), F.col("end_terminal").alias("dst"))
             .where(F.col("dst").isNotNull() & F.col("src").isNotNull())
             .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    return pagerank(flows, damping).select(F.col("node").alias("station_id"), "rank")


def airport_clustering(flights: DataFrame) -> DataFrame:
    """Per airport: its neighbours, how many pairs of them are linked too, and the share of all pairs.

    A low share marks an airport that its neighbours depend on to reach one another.
    """
    n = F.col("neighbours")
    return triangles_per_node(route_edges(flights)).select(
        F.col("node").alias("airport"), "neighbours", "triangles", safe_ratio(F.col("triangles"), n * (n - 1) / 2).alias("clustering"))


AIRPORT_CLUSTERING_SQL = """
WITH link AS (
  SELECT origin AS a, dest AS b FROM flight_records WHERE origin <> dest
  UNION SELECT dest, origin FROM flight_records WHERE origin <> dest),
sizes AS (SELECT a, count(*) AS neighbours FROM link GROUP BY a),
closed AS (SELECT x.a, count(*) AS triangles FROM link x JOIN link y ON x.a = y.a AND x.b < y.b
           JOIN link z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT a AS airport, neighbours, coalesce(triangles, 0)::BIGINT AS triangles,
       coalesce(triangles, 0) / nullif(neighbours * (neighbours - 1) / 2, 0) AS clustering
FROM sizes LEFT JOIN closed USING (a)
"""


def earliest_arrivals(legs: DataFrame, source: str = "K4M", start: dt.datetime = dt.datetime(2022, 6, 1),
                      change_min: int = 45) -> DataFrame:
    """The earliest scheduled arrival at every airport from ``source``, with any number of changes.

    The first flight leaves at ``start`` or later and a change takes ``change_min`` minutes.
    ``last_flight_id`` is the flight that arrives then, the smallest id of several.
    """
    leaves = seconds_at("fl_date", "crs_dep_time")
    flights = (legs.where("origin is not null and dest is not null and crs_elapsed_min > 0")
               .select(F.col("origin").alias("src"), F.col("dest").alias("dst"), leaves.alias("leaves"),
                       (leaves + F.round(F.col("crs_elapsed_min") * 60).cast("bigint")).alias("arrives"),
                       F.col("flight_id").alias("id")).where("leaves is not null"))
    seconds = int((start - dt.datetime(1970, 1, 1)).total_seconds())
    return earliest_reached(flights, source, seconds, change_min * 60).select(
        F.col("node").alias("airport"), wall_clock(F.col("arrives") * 1_000_000).alias("arrives_at"),
        F.col("id").alias("last_flight_id"))
