"""The history of bike stations, and how trips load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import safe_ratio
from wayfare.operators.aggregates import latest_per_key
from wayfare.plans.trips import one_row_per_trip
from wayfare.schemas import STATION_COLUMNS, STATION_LINE
from wayfare.sources.feeds import classify_lines, good_rows

STATION_VALUES = [name for name, _ in STATION_COLUMNS if name != "station_id"]


def station_history(station_lists: DataFrame) -> DataFrame:
    """Dated versions of every station, from the lines of the lists delivered over time.

    A version begins with the first list in which any value of the station changed and
    lasts until the next one; the latest has no ``valid_to``. A station missing from a
    list keeps its version. Of several lines of a station received at once, the last counts.
    """
    lines = latest_per_key(good_rows(classify_lines(station_lists, STATION_LINE)), ["station_id", "received_at"],
                           ["feed_file", "line_no"], STATION_VALUES)
    by_time = Window.partitionBy("station_id").orderBy("received_at")
    values = F.struct(*STATION_VALUES)
    changed = (lines.withColumn("_before", F.lag(values).over(by_time))
               .where(~values.eqNullSafe(F.col("_before"))))
    return changed.select("station_id", F.col("received_at").alias("valid_from"),
                          F.lead("received_at").over(by_time).alias("valid_to"), *STATION_VALUES)


def departures_per_station_version(trips: DataFrame, station_lists: DataFrame) -> DataFrame:
    """Departures and days with departures of every station version.

    Trips that start when their station has no version count in one further row per
    station id. Trips are first counted per station and start time.
    """
    history = station_history(station_lists).select("station_id", "valid_from", "valid_to", "name", "lat", "long",
                                                    "dock_count")
    started = one_row_per_trip(trips.where(F.col("start_ts").isNotNull()), ["start_ts", "start_terminal"])
    starts = started.groupBy("start_terminal", "start_ts").agg(F.count(F.lit(1)).alias("n"))
    valid = ((F.col("start_terminal") == F.col("station_id")) & (F.col("start_ts") >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (F.col("start_ts") < F.col("valid_to"))))
    per_day = (starts.join(history.select("station_id", "valid_from", "valid_to"), valid, "left")
               .groupBy(F.col("start_terminal").alias("station_id"), "valid_from", F.to_date("start_ts").alias("day"))
               .agg(F.sum("n").alias("n")))
    counts = per_day.groupBy("station_id", "valid_from").agg(F.sum("n").alias("departures"),
                                                             F.count(F.lit(1)).alias("days"))
    return (history.drop("valid_to").join(counts, ["station_id", "valid_from"], "full")
            .select("station_id", "valid_from", "name", "lat", "long", "dock_count",
                    F.coalesce("departures", F.lit(0)).cast("bigint").alias("departures"),
                    F.coalesce("days", F.lit(0)).cast("bigint").alias("days")))


def station_dock_pressure(trips: DataFrame, bike_stations: DataFrame) -> DataFrame:
    """Per station and hour: departures, arrivals, and their difference relative to the docks.

    Positive pressure empties a station, negative pressure fills it. Each trip counts once.
    """
    def event(station: str, time: str, departure: bool):
        hour = F.to_date(time).cast("timestamp_ntz") + F.make_dt_interval(hours=F.hour(time))
        return F.struct(F.col(station).alias("station_id"), hour.alias("hour_start"), F.lit(departure).alias("departure"))

    one = one_row_per_trip(trips, ["start_ts", "start_terminal", "end_ts", "end_terminal"])
    events = (one.select(F.explode(F.array(event("start_terminal", "start_ts", True), event("end_terminal", "end_ts", False)))
                         .alias("e")).select("e.*")
              .where(F.col("hour_start").isNotNull() & (F.col("departure") | F.col("station_id").isNotNull())))
    counts = events.groupBy("station_id", "hour_start").agg(F.count_if("departure").alias("departures"),
                                                            F.count_if(~F.col("departure")).alias("arrivals"))
    docks = latest_per_key(bike_stations, ["station_id"], ["line_no"], ["dock_count"])
    return (counts.join(docks, "station_id", "left")
            .withColumn("pressure", safe_ratio(F.col("departures") - F.col("arrivals"), F.col("dock_count"))))


STATION_DOCK_PRESSURE_SQL = """
WITH one AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips ORDER BY trip_id, start_ts NULLS FIRST,
                 start_terminal NULLS FIRST, end_ts NULLS FIRST, end_terminal NULLS FIRST),
ev AS (
  SELECT start_terminal AS station_id, date_trunc('hour', start_ts) AS hour_start, 1 AS dep, 0 AS arr
  FROM one WHERE start_ts IS NOT NULL
  UNION ALL
  SELECT end_terminal, date_trunc('hour', end_ts), 0, 1
  FROM one WHERE end_ts IS NOT NULL AND end_terminal IS NOT NULL),
per_hour AS (SELECT station_id, hour_start, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
             FROM ev GROUP BY station_id, hour_start),
docks AS (SELECT DISTINCT ON (station_id) station_id, dock_count FROM bike_stations ORDER BY station_id, line_no DESC)
SELECT h.station_id, hour_start, departures, arrivals, dock_count,
       (departures - arrivals)::DOUBLE / nullif(dock_count, 0) AS pressure
FROM per_hour h LEFT JOIN docks d ON h.station_id = d.station_id
"""
