"""Station demand over time: lasting shifts, and distinct bikes over any period."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.plans.trips import one_row_per_trip

#: A shift counts if chance alone gives one as large in about one of a hundred steady series.
SHIFT_LIMIT = 1.63


def shifts(series: np.ndarray, limit: float = SHIFT_LIMIT) -> list[int]:
    """Places at which a series of whole numbers moves to a new level, in order.

    The running sum of the series is compared with that of its mean. Where they lie furthest
    apart, the series is split if the gap is too great for chance; both parts are judged alike.
    """
    found, open_parts = [], [(0, len(series))]
    while open_parts:
        start, end = open_parts.pop()
        part = series[start:end].astype(np.int64)
        n, total = len(part), int(part.sum())
        # n times the gap, in whole numbers, so that equal gaps compare equal.
        gaps = np.abs(n * np.cumsum(part) - np.arange(1, n + 1) * total)
        k = int(np.argmax(gaps)) + 1
        spread = n * int((part * part).sum()) - total * total  # n * n times the variance
        if int(gaps[k - 1]) > limit * (n * spread) ** 0.5:
            found.append(start + k)
            open_parts += [(start, start + k), (start + k, end)]
    return sorted(found)


def station_demand_shifts(trips: DataFrame, limit: float = SHIFT_LIMIT) -> DataFrame:
    """Days on which a station's daily departures moved to a lasting new level.

    Every station has one number a day from the first day with a trip to the last, so a
    station's series is as long as the calendar however many trips it has. A trip counts once.
    """
    one = one_row_per_trip(trips.where("start_ts is not null"), ["start_ts", "start_station"])
    daily = one.groupBy(F.col("start_station").alias("station"), F.to_date("start_ts").alias("day")).agg(F.count("*").alias("n"))
    span = trips.agg(F.min(F.to_date("start_ts")).alias("first"), F.max(F.to_date("start_ts")).alias("last"))

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        first, last = rows["first"].iloc[0], rows["last"].iloc[0]
        series = np.zeros((last - first).days + 1, np.int64)
        series[[(day - first).days for day in rows["day"]]] = rows["n"]
        cuts = shifts(series, limit)
        means = [series[a:b].mean() for a, b in zip([0, *cuts], [*cuts, len(series)])]
        days = pd.Series([first + dt.timedelta(days=cut) for cut in cuts], dtype=object)
        return pd.DataFrame({"station": rows["station"].iloc[0], "day": days, "mean_before": means[:-1], "mean_after": means[1:]})

    return (daily.join(F.broadcast(span)).groupBy("station")  # one row
            .applyInPandas(judge, "station string, day date, mean_before double, mean_after double"))


# --- distinct bikes over any period ---------------------------------------------------

SKETCH_BITS = 14


def daily_bike_summaries(trips: DataFrame) -> DataFrame:
    """Per start station and day, a mergeable sketch of the bikes that started there.

    A sketch takes 16 KB at most, whatever the number of trips, and far less for few bikes.
    """
    return (trips.where("start_ts is not null")
            .groupBy(F.col("start_station").alias("station"), F.to_date("start_ts").alias("day"))
            .agg(F.hll_sketch_agg("bike_id", F.lit(SKETCH_BITS)).alias("bikes")))


def bikes_in_period(summaries: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Per station, the estimated number of distinct bikes from ``first_day`` to ``last_day``."""
    return (summaries.where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
            .groupBy("station").agg(F.hll_sketch_estimate(F.hll_union_agg("bikes")).cast("double").alias("bikes_est")))


def active_bikes(summaries: DataFrame, days: int = 30) -> DataFrame:
    """Per station and day with departures, the estimated number of distinct bikes in the last ``days`` days.

    Each summary counts for its own day and those after it, where the station has a row.
    """
    present = summaries.select("station", "day")
    spread = summaries.select("station", F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "bikes")
    return (spread.join(present, ["station", "day"], "left_semi").groupBy("station", "day")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("bikes")).cast("double").alias("bikes_est")))
