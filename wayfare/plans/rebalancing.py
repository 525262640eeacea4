"""Van moves that carry bikes from stations that filled up to stations that ran empty."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.aggregates import latest_per_key

EARTH_RADIUS_KM = 6371.0
FAR = np.iinfo(np.int64).max // 4


def great_circle_km(lat_a, long_a, lat_b, long_b):
    """Distance on a sphere between points given in degrees."""
    lat_a, long_a, lat_b, long_b = (np.radians(x) for x in (lat_a, long_a, lat_b, long_b))
    half = (np.sin((lat_b - lat_a) / 2) ** 2
            + np.cos(lat_a) * np.cos(lat_b) * np.sin((long_b - long_a) / 2) ** 2)
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def cheapest_moves(spare: np.ndarray, wanted: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """How many units go from each giver (row) to each taker (column), as many as possible at
    the smallest total cost.

    Each round sends units along the cheapest way from any giver with units left to any
    taker that wants more; a way may redirect units that earlier rounds sent. ``cost`` holds
    whole numbers, so that equal ways compare as equal.
    """
    spare, wanted = spare.copy(), wanted.copy()
    sent = np.zeros(cost.shape, dtype=np.int64)
    givers, takers = np.arange(len(spare)), np.arange(len(wanted))
    while spare.any() and wanted.any():
        at_giver = np.where(spare > 0, 0, FAR)
        at_taker = np.full(len(wanted), FAR)
        via_giver, via_taker = np.zeros(len(wanted), dtype=int), np.full(len(spare), -1)
        while True:
            ways = at_giver[:, None] + cost
            best = ways.argmin(axis=0)
            nearer = ways[best, takers] < at_taker
            if not nearer.any():
                break
            at_taker[nearer], via_giver[nearer] = ways[best, takers][nearer], best[nearer]
            back = np.where(sent > 0, at_taker[None, :] - cost, FAR)
            best = back.argmin(axis=1)
            nearer = back[givers, best] < at_giver
            at_giver[nearer], via_taker[nearer] = back[givers, best][nearer], best[nearer]
        end = taker = int(np.where(wanted > 0, at_taker, FAR).argmin())
        way, amount = [], wanted[end]
        while True:
            giver = via_giver[taker]
            way.append((giver, taker, 1))
            taker = via_taker[giver]
            if taker < 0:
                break
            way.append((giver, taker, -1))
            amount = min(amount, sent[giver, taker])
        amount = min(amount, spare[giver])
        for row, column, sign in way:
            sent[row, column] += sign * amount
        spare[giver] -= amount
        wanted[end] -= amount
    return sent


def _moves_of_group(stations: pd.DataFrame) -> pd.DataFrame:
    """The moves of one day and city."""
    stations = stations.sort_values("station_id")
    giving, taking = stations[stations.net > 0], stations[stations.net < 0]
    km = great_circle_km(giving.lat.to_numpy()[:, None], giving.long.to_numpy()[:, None],
                         taking.lat.to_numpy()[None, :], taking.long.to_numpy()[None, :])
    millimetres = np.rint(km * 1e6).astype(np.int64)
    bikes = cheapest_moves(giving.net.to_numpy(), -taking.net.to_numpy(), millimetres)
    row, column = np.nonzero(bikes)
    return pd.DataFrame({"day": stations.day.iloc[0], "from_id": giving.station_id.to_numpy()[row],
                         "to_id": taking.station_id.to_numpy()[column], "bikes": bikes[row, column],
                         "km": km[row, column]})


def plan_bike_moves(net_flow: DataFrame, bike_stations: DataFrame) -> DataFrame:
    """Per day and pair of stations of a city, the bikes to move, with the fewest bike kilometres.

    ``net_flow`` has one row per ``station_id`` and ``day``; a station with more arrivals than
    departures gives up to ``net`` bikes, one with fewer takes up to ``-net``. As many bikes
    move as the smaller side allows. Stations without a known place are left out. One
    task plans one city's day, whose size is that of the city's stations, not of its trips.
    """
    places = (latest_per_key(bike_stations, ["station_id"], ["line_no"], ["lat", "long", "city"])
              .where(F.col("lat").isNotNull() & F.col("long").isNotNull()))
    balances = net_flow.where((F.col("net") != 0) & F.col("day").isNotNull()).select("station_id", "day", "net")
    # Few bytes but much work: a stated number of partitions keeps adaptive execution from merging them.
    tasks = int(net_flow.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (balances.join(places, "station_id").repartition(tasks, "day", "city").groupBy("day", "city")
            .applyInPandas(_moves_of_group, "day date, from_id int, to_id int, bikes bigint, km double"))
