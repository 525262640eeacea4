"""Chains of stations that many bikes pass through one after the other."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.plans.trips import one_row_per_trip
from wayfare.session import cut_lineage

SHORTEST_CHAIN = 3


def bike_paths(trips: DataFrame) -> DataFrame:
    """Every trip's start station and its ``place`` (from 1) in the path of its bike.

    Trips are numbered within days, and days by one count each, so a bike with most of the
    trips is not ordered in one task.
    """
    one = (one_row_per_trip(trips.where("start_ts is not null"), ["start_ts", "bike_id", "start_terminal"])
           .withColumn("day", F.to_date("start_ts")))
    before = F.sum("trips").over(Window.partitionBy("bike_id").orderBy("day")) - F.col("trips")
    days = one.groupBy("bike_id", "day").agg(F.count("*").alias("trips")).select("bike_id", "day", before.alias("before"))
    in_day = F.row_number().over(Window.partitionBy("bike_id", "day").orderBy("start_ts", "trip_id"))
    return (one.withColumn("in_day", in_day).join(days, ["bike_id", "day"])
            .select("bike_id", (F.col("before") + F.col("in_day")).alias("place"), F.col("start_terminal").alias("station")))


def frequent_chains(paths: DataFrame, share: float, at_least: int = 2, shortest: int = SHORTEST_CHAIN) -> DataFrame:
    """Chains held by a ``share`` of all bikes and by ``at_least`` of them: ``(chain, stations, bikes)``.

    ``paths`` has ``bike_id``, ``place`` and ``station``. A chain can only be frequent if both
    the chain without its last station and the one without its first are. So each round
    joins the places of frequent chains with the next places of the same bikes, which makes
    chains one longer, and only those held by enough bikes go on. It ends when none is left.
    """
    bikes = paths.select("bike_id").distinct().count()
    needed = max(at_least, math.ceil(share * bikes - 1e-9))
    held = cut_lineage(paths.select("bike_id", "place", F.col("station").cast("string").alias("chain"),
                                    F.col("station").alias("last")))
    listed, stations = None, 1
    while True:
        frequent = cut_lineage(held.select("chain", "bike_id").distinct().groupBy("chain").agg(F.count("*").alias("bikes"))
                               .where(F.col("bikes") >= needed))
        if stations >= shortest:
            found = frequent.select("chain", F.lit(stations).alias("stations"), "bikes")
            listed = found if listed is None else listed.union(found)
            if frequent.isEmpty():
                return listed
        held = held.join(frequent, "chain", "left_semi")
        after = held.select("bike_id", (F.col("place") - 1).alias("place"), F.col("last").alias("next"))
        held = cut_lineage(held.join(after, ["bike_id", "place"])
                           .select("bike_id", "place", F.concat_ws(">", "chain", "next").alias("chain"), F.col("next").alias("last")))
        stations += 1


def frequent_station_chains(trips: DataFrame, share: float = 0.01) -> DataFrame:
    """Chains of three or more start stations that directly follow one another in the paths of many bikes."""
    return frequent_chains(bike_paths(trips), share)
