"""Analyses of bike-share trips.

Functions take DataFrames with the ``bike_trips`` columns (and the station file
where named). Times are wall-clock ``timestamp_ntz`` values, so hours, days and
years never shift with the session time zone. Station names are grouped exactly as
written: a trailing space or an old name of a renamed station is its own station.
Repeated rows count unless a function says that one trip counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import duration_band, label_equality, safe_ratio
from wayfare.operators.aggregates import count_by, lower_median_by, mean_count_per_period, n_rows, \
    smallest_row_per_key
from wayfare.operators.filters import require_all
from wayfare.operators.joins import lookup_left
from wayfare.operators.ranking import top_k, top_k_distinct_scores
from wayfare.operators.timelines import most_at_once
from wayfare.schemas import TRIP_COLUMNS
from wayfare.sources.lookups import station_lookup

TRIP_COLUMN_NAMES = [name for name, _ in TRIP_COLUMNS]


def _started(trips: DataFrame, *columns: str) -> DataFrame:
    return trips.select("start_ts", *columns).where(F.col("start_ts").isNotNull())


# --- time of travel -------------------------------------------------------------------

def trips_per_year_month(trips: DataFrame) -> DataFrame:
    """Trips per start year and month."""
    rows = _started(trips)
    return count_by(rows, F.year("start_ts").alias("year"), F.month("start_ts").alias("month"))


TRIPS_PER_YEAR_MONTH_SQL = """
SELECT year(start_ts)::INT AS year, month(start_ts)::INT AS month, count(*)::BIGINT AS n
FROM bike_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""


def avg_trips_per_calendar_month(year_month: DataFrame) -> DataFrame:
    """Truncated mean trips per calendar month over the years with trips in that month.

    Takes the output of ``trips_per_year_month``.
    """
    return mean_count_per_period(year_month, ["month"])


AVG_TRIPS_PER_CALENDAR_MONTH_SQL = f"""
SELECT month, (sum(n) // count(*))::BIGINT AS avg_n FROM ({TRIPS_PER_YEAR_MONTH_SQL}) GROUP BY month
"""


def trips_per_year_rider_type(trips: DataFrame) -> DataFrame:
    """Trips per start year and rider type as written (null is its own type)."""
    return count_by(_started(trips, "rider_type"), F.year("start_ts").alias("year"), "rider_type")


TRIPS_PER_YEAR_RIDER_TYPE_SQL = """
SELECT year(start_ts)::INT AS year, rider_type, count(*)::BIGINT AS n
FROM bike_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""


def trips_per_hour(trips: DataFrame) -> DataFrame:
    """Trips per wall-clock hour of day of the start, over all dates."""
    return count_by(_started(trips), F.hour("start_ts").alias("hour"))


TRIPS_PER_HOUR_SQL = """
SELECT hour(start_ts)::INT AS hour, count(*)::BIGINT AS n FROM bike_trips
WHERE start_ts IS NOT NULL GROUP BY 1
"""


def peak_hours(per_hour: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest hours; ties by hour. Takes the output of ``trips_per_hour``."""
    return top_k(per_hour, [F.col("n").desc(), F.col("hour")], k).select("rank", "hour", "n")


PEAK_HOURS_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, hour)::INT AS rank, hour, n FROM ({TRIPS_PER_HOUR_SQL})
ORDER BY rank LIMIT 5
"""


def peak_hours_distinct_scores(per_hour: DataFrame, k: int = 5) -> DataFrame:
    """The k busiest hours when each count names only its smallest hour."""
    return top_k_distinct_scores(per_hour, "n", ["hour"], k).select("rank", "hour", "n")


PEAK_HOURS_DISTINCT_SCORES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC)::INT AS rank, hour, n
FROM (SELECT n, min(hour) AS hour FROM ({TRIPS_PER_HOUR_SQL}) GROUP BY n)
ORDER BY rank LIMIT 5
"""


def rider_type_hourly_profile(trips: DataFrame) -> DataFrame:
    """Per rider type and hour: trip starts and their share of the rider type's starts."""
    counts = count_by(_started(trips, "rider_type"), "rider_type", F.hour("start_ts").alias("hour"))
    total = F.sum("n").over(Window.partitionBy("rider_type"))
    return counts.withColumn("share", safe_ratio(F.col("n"), total))


RIDER_TYPE_HOURLY_PROFILE_SQL = """
SELECT rider_type, hour, n, n::DOUBLE / sum(n) OVER (PARTITION BY rider_type) AS share FROM (
  SELECT rider_type, hour(start_ts)::INT AS hour, count(*)::BIGINT AS n FROM bike_trips
  WHERE start_ts IS NOT NULL GROUP BY 1, 2)
"""


def weekday_weekend_trips(trips: DataFrame) -> DataFrame:
    """Trips on weekdays and on weekends (Saturday, Sunday) per rider type."""
    kind = F.when(F.dayofweek("start_ts").isin(1, 7), "Weekend").otherwise("Weekday")
    return count_by(_started(trips, "rider_type"), kind.alias("day_kind"), "rider_type")


WEEKDAY_WEEKEND_TRIPS_SQL = """
SELECT CASE WHEN dayofweek(start_ts) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_kind,
       rider_type, count(*)::BIGINT AS n
FROM bike_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""


def trip_duration_bands(trips: DataFrame) -> DataFrame:
    """Trips per duration band; edges 1, 3, 6 and 9 hours fall in the lower band."""
    rows = trips.select("duration_s").where(F.col("duration_s").isNotNull())
    return count_by(rows, duration_band("duration_s").alias("band"))


TRIP_DURATION_BANDS_SQL = """
SELECT CASE WHEN duration_s <= 3600 THEN '0-1 Hr' WHEN duration_s <= 10800 THEN '1-3 Hrs'
            WHEN duration_s <= 21600 THEN '3-6 Hrs' WHEN duration_s <= 32400 THEN '6-9 Hrs'
            ELSE 'More than 9 hrs' END AS band, count(*)::BIGINT AS n
FROM bike_trips WHERE duration_s IS NOT NULL GROUP BY 1
"""


# --- stations -------------------------------------------------------------------------

def trips_per_station(trips: DataFrame) -> DataFrame:
    """Trips per start station name, all rows included."""
    return count_by(trips.select(F.col("start_station").alias("station")), "station")


TRIPS_PER_STATION_SQL = """
SELECT start_station AS station, count(*)::BIGINT AS n FROM bike_trips GROUP BY 1
"""


def trips_per_station_city(trips: DataFrame, bike_stations: DataFrame) -> DataFrame:
    """Trips per start station with the city of that name; unlisted names keep a null city.

    Trips are counted per name before the lookup, so the join sees one row per station.
    """
    per_station = trips_per_station(trips)
    lookup = station_lookup(bike_stations).select(F.col("name").alias("station"), "city")
    return lookup_left(per_station, lookup, "station").select("station", "city", "n")


_STATION_LOOKUP_CTE = """lookup AS (
  SELECT name, arg_max(station_id, line_no) AS station_id, arg_max(city, line_no) AS city
  FROM bike_stations GROUP BY name)"""

TRIPS_PER_STATION_CITY_SQL = f"""
WITH {_STATION_LOOKUP_CTE}
SELECT t.start_station AS station, l.city, count(*)::BIGINT AS n
FROM bike_trips t LEFT JOIN lookup l ON t.start_station = l.name
GROUP BY t.start_station, l.city
"""


def trips_per_city(trips: DataFrame, bike_stations: DataFrame) -> DataFrame:
    """Trips per city of the start station by name; unlisted stations under a null city."""
    per_station = trips_per_station_city(trips, bike_stations)
    return per_station.groupBy("city").agg(F.sum("n").cast("bigint").alias("n"))


TRIPS_PER_CITY_SQL = f"""
WITH {_STATION_LOOKUP_CTE}
SELECT l.city, count(*)::BIGINT AS n
FROM bike_trips t LEFT JOIN lookup l ON t.start_station = l.name GROUP BY l.city
"""


def station_hourly_traffic(trips: DataFrame) -> DataFrame:
    """Departures per start station name, station id and wall-clock hour; empty hours absent."""
    rows = _started(trips, "start_station", "start_terminal")
    return count_by(rows, F.col("start_station").alias("station"), F.col("start_terminal").alias("station_id"),
                    F.hour("start_ts").alias("hour"))


STATION_HOURLY_TRAFFIC_SQL = """
SELECT start_station AS station, start_terminal AS station_id, hour(start_ts)::INT AS hour,
       count(*)::BIGINT AS n
FROM bike_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2, 3
"""


STATION_HOURLY_REPORT_LINES_SQL = f"""
SELECT station || '   ' || station_id || '   ' || hour || chr(9) || n AS line
FROM ({STATION_HOURLY_TRAFFIC_SQL})
"""


def station_daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and wall-clock calendar day."""
    return count_by(_started(trips, "start_station"), F.col("start_station").alias("station"),
                    F.to_date("start_ts").alias("day"))


STATION_DAILY_DEPARTURES_SQL = """
SELECT start_station AS station, start_ts::DATE AS day, count(*)::BIGINT AS n
FROM bike_trips WHERE start_ts IS NOT NULL GROUP BY 1, 2
"""


def same_station_split(trips: DataFrame) -> DataFrame:
    """Trips ending at their start station id versus elsewhere; names play no part."""
    rows = require_all(trips.select("start_terminal", "end_terminal"), ["start_terminal", "end_terminal"])
    kind = label_equality("start_terminal", "end_terminal", "Same Station", "Different Stations")
    return count_by(rows, kind.alias("kind"))


SAME_STATION_SPLIT_SQL = """
SELECT CASE WHEN start_terminal = end_terminal THEN 'Same Station' ELSE 'Different Stations' END AS kind,
       count(*)::BIGINT AS n
FROM bike_trips WHERE start_terminal IS NOT NULL AND end_terminal IS NOT NULL GROUP BY 1
"""


def round_trip_share_per_station(trips: DataFrame) -> DataFrame:
    """Per start station id: trips with a known end, those ending where they began, the share."""
    rows = trips.select("start_terminal", "end_terminal").where(F.col("end_terminal").isNotNull())
    agg = rows.groupBy(F.col("start_terminal").alias("station_id")).agg(
        n_rows(), F.count_if(F.col("start_terminal") == F.col("end_terminal")).alias("same_n"))
    return agg.withColumn("share", safe_ratio(F.col("same_n"), F.col("n")))


ROUND_TRIP_SHARE_PER_STATION_SQL = """
SELECT start_terminal AS station_id, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE start_terminal = end_terminal)::BIGINT AS same_n,
       (count(*) FILTER (WHERE start_terminal = end_terminal))::DOUBLE / count(*) AS share
FROM bike_trips WHERE end_terminal IS NOT NULL GROUP BY 1
"""


def top_station_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (start, end) station name pairs; round trips count like others."""
    rows = trips.select("start_station", "end_station").where(F.col("end_station").isNotNull())
    counts = count_by(rows, "start_station", "end_station")
    ranked = top_k(counts, [F.col("n").desc(), F.col("start_station"), F.col("end_station")], k)
    return ranked.select("rank", "start_station", "end_station", "n")


TOP_STATION_PAIRS_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, start_station, end_station)::INT AS rank, start_station, end_station, n
FROM (SELECT start_station, end_station, count(*)::BIGINT AS n FROM bike_trips
      WHERE end_station IS NOT NULL GROUP BY 1, 2)
ORDER BY rank LIMIT 20
"""


def median_duration_per_station(trips: DataFrame) -> DataFrame:
    """Per start station: trips with a duration and the exact lower median duration."""
    rows = trips.select(F.col("start_station").alias("station"), "duration_s").where(
        F.col("duration_s").isNotNull())
    return lower_median_by(rows, ["station"], "duration_s", out="median_s").select("station", "n", "median_s")


MEDIAN_DURATION_PER_STATION_SQL = """
SELECT station, count(*)::BIGINT AS n, quantile_disc(duration_s, 0.5) AS median_s
FROM (SELECT start_station AS station, duration_s FROM bike_trips WHERE duration_s IS NOT NULL)
GROUP BY station
"""


def station_name_variants(trips: DataFrame) -> DataFrame:
    """Station ids started from under two or more names, with the names sorted."""
    names = trips.select("start_terminal", "start_station").distinct()
    return (names.groupBy(F.col("start_terminal").alias("station_id"))
            .agg(F.count(F.lit(1)).alias("n_names"), F.array_sort(F.collect_list("start_station")).alias("names"))
            .where(F.col("n_names") >= 2))


STATION_NAME_VARIANTS_SQL = """
SELECT start_terminal AS station_id, count(DISTINCT start_station)::BIGINT AS n_names,
       list_sort(list(DISTINCT start_station)) AS names
FROM bike_trips GROUP BY 1 HAVING count(DISTINCT start_station) >= 2
"""


def approx_distinct_bikes_per_station(trips: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per start station: a HyperLogLog++ estimate of the distinct bikes started there."""
    return (trips.groupBy(F.col("start_station").alias("station"))
            .agg(F.approx_count_distinct("bike_id", rsd).cast("double").alias("bikes_est")))


def approx_duration_quantiles_per_station(trips: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per start station: exact count, approximate median and 90th percentile of duration."""
    rows = trips.select(F.col("start_station").alias("station"), "duration_s").where(
        F.col("duration_s").isNotNull())
    q = F.percentile_approx("duration_s", [0.5, 0.9], accuracy)
    return rows.groupBy("station").agg(n_rows(), q.alias("_q")).select(
        "station", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --- flows and bikes ------------------------------------------------------------------

def one_row_per_trip(trips: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per trip_id: the row smallest in the order of ``columns``, nulls first."""
    cols = [c for c in (columns or TRIP_COLUMN_NAMES) if c != "trip_id"]
    return smallest_row_per_key(trips, ["trip_id"], cols)


def dedupe_bike_trips(trips: DataFrame) -> DataFrame:
    """One row per trip_id; differing rows keep the smallest in column order, nulls first."""
    return one_row_per_trip(trips).select(*TRIP_COLUMN_NAMES)


DEDUPE_BIKE_TRIPS_SQL = """
SELECT * EXCLUDE (pick) FROM (
  SELECT *, row_number() OVER (PARTITION BY trip_id ORDER BY
     duration_s NULLS FIRST, start_ts NULLS FIRST, start_station NULLS FIRST, start_terminal NULLS FIRST,
     end_ts NULLS FIRST, end_station NULLS FIRST, end_terminal NULLS FIRST, bike_id NULLS FIRST,
     rider_type NULLS FIRST, zip_code NULLS FIRST) AS pick
  FROM bike_trips)
WHERE pick = 1
"""


def station_net_flow_daily(trips: DataFrame) -> DataFrame:
    """Per station id and day: departures, arrivals and net = arrivals - departures.

    Each trip counts once. Its departure and arrival are emitted from one pass as
    two rows, so the table is read once and shuffled once on (station, day).
    """
    one = one_row_per_trip(trips, ["start_ts", "start_terminal", "end_ts", "end_terminal"])
    events = one.select(F.explode(F.array(
        F.struct(F.col("start_terminal").alias("station_id"), F.to_date("start_ts").alias("day"),
                 F.col("start_ts").isNotNull().alias("dep"), F.lit(False).alias("arr")),
        F.struct(F.col("end_terminal").alias("station_id"), F.to_date("end_ts").alias("day"),
                 F.lit(False).alias("dep"),
                 (F.col("end_ts").isNotNull() & F.col("end_terminal").isNotNull()).alias("arr")))).alias("e"))
    flows = events.select("e.*").where(F.col("dep") | F.col("arr"))
    agg = flows.groupBy("station_id", "day").agg(F.count_if("dep").alias("departures"),
                                                 F.count_if("arr").alias("arrivals"))
    return agg.withColumn("net", F.col("arrivals") - F.col("departures"))


STATION_NET_FLOW_DAILY_SQL = """
WITH one AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips ORDER BY trip_id, start_ts NULLS FIRST,
                 start_terminal NULLS FIRST, end_ts NULLS FIRST, end_terminal NULLS FIRST),
ev AS (
  SELECT start_terminal AS station_id, start_ts::DATE AS day, 1 AS dep, 0 AS arr FROM one
  WHERE start_ts IS NOT NULL
  UNION ALL
  SELECT end_terminal, end_ts::DATE, 0, 1 FROM one WHERE end_ts IS NOT NULL AND end_terminal IS NOT NULL)
SELECT station_id, day, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals,
       (sum(arr) - sum(dep))::BIGINT AS net
FROM ev GROUP BY station_id, day
"""


def bike_daily_utilization(trips: DataFrame) -> DataFrame:
    """Per bike and wall-clock day: trips started and seconds ridden (positive durations).

    Each trip counts once; differing copies use the one with the smallest duration.
    """
    started = trips.where(F.col("start_ts").isNotNull())
    one = one_row_per_trip(started, ["duration_s", "start_ts", "bike_id"])
    positive = F.when(F.col("duration_s") > 0, F.col("duration_s")).otherwise(F.lit(0))
    return one.groupBy("bike_id", F.to_date("start_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum(positive).cast("bigint").alias("ride_s"))


BIKE_DAILY_UTILIZATION_SQL = """
WITH one AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips WHERE start_ts IS NOT NULL
             ORDER BY trip_id, duration_s NULLS FIRST, start_ts, bike_id)
SELECT bike_id, start_ts::DATE AS day, count(*)::BIGINT AS trips,
       coalesce(sum(CASE WHEN duration_s > 0 THEN duration_s ELSE 0 END), 0)::BIGINT AS ride_s
FROM one GROUP BY 1, 2
"""


def bike_relocations(trips: DataFrame) -> DataFrame:
    """Per bike: trips, and trips starting away from where the bike's previous trip ended.

    Each trip counts once; a bike's trips are ordered by start time, then trip id.
    Ordering a whole bike in one task would stall on a bike with a large share of
    the trips, so trips are ordered within (bike, day) buckets in parallel, and only
    the first trip of each bucket is compared with the last trip of the bike's
    previous bucket, over one summary row per bucket.
    """
    one = one_row_per_trip(trips.where(F.col("start_ts").isNotNull()),
                           ["start_ts", "start_terminal", "end_terminal", "bike_id"])
    bucketed = one.withColumn("_day", F.to_date("start_ts"))
    in_day = Window.partitionBy("bike_id", "_day").orderBy("start_ts", "trip_id")
    prev_end = F.lag("end_terminal").over(in_day)
    marked = bucketed.withColumn(
        "_moved", (prev_end.isNotNull() & (prev_end != F.col("start_terminal"))).cast("int"))
    buckets = marked.groupBy("bike_id", "_day").agg(
        F.count(F.lit(1)).alias("_trips"), F.sum("_moved").alias("_moved"),
        F.min(F.struct("start_ts", "trip_id", "start_terminal")).alias("_first"),
        F.max(F.struct("start_ts", "trip_id", "end_terminal")).alias("_last"))
    by_day = Window.partitionBy("bike_id").orderBy("_day")
    before = F.lag(F.col("_last.end_terminal")).over(by_day)
    crossed = buckets.withColumn(
        "_cross", (before.isNotNull() & (before != F.col("_first.start_terminal"))).cast("int"))
    return crossed.groupBy("bike_id").agg(
        F.sum("_trips").cast("bigint").alias("trips"),
        (F.sum("_moved") + F.sum("_cross")).cast("bigint").alias("relocations"))


BIKE_RELOCATIONS_SQL = """
WITH one AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips WHERE start_ts IS NOT NULL
             ORDER BY trip_id, start_ts, start_terminal NULLS FIRST, end_terminal NULLS FIRST, bike_id),
seq AS (SELECT bike_id, start_terminal,
               lag(end_terminal) OVER (PARTITION BY bike_id ORDER BY start_ts, trip_id) AS prev_end
        FROM one)
SELECT bike_id, count(*)::BIGINT AS trips,
       count(*) FILTER (WHERE prev_end IS NOT NULL AND prev_end <> start_terminal)::BIGINT AS relocations
FROM seq GROUP BY bike_id
"""


def peak_bikes_in_use(trips: DataFrame, bike_stations: DataFrame) -> DataFrame:
    """Per city and day: the most bikes on the road at once, and the first moment of that.

    A trip counts once, from its start to just before its end, in the city of its start
    station; trips from stations that aren't listed share a null city.
    """
    one = (one_row_per_trip(trips, ["start_ts", "end_ts", "start_station"]).where("end_ts > start_ts")
           .select(F.col("start_station").alias("station"), F.col("start_ts").alias("start"), F.col("end_ts").alias("end")))
    lookup = station_lookup(bike_stations).select(F.col("name").alias("station"), "city")
    return most_at_once(lookup_left(one, lookup, "station"), "city")


PEAK_BIKES_IN_USE_SQL = f"""
WITH {_STATION_LOOKUP_CTE},
one AS (SELECT DISTINCT ON (trip_id) * FROM bike_trips
        ORDER BY trip_id, start_ts NULLS FIRST, end_ts NULLS FIRST, start_station NULLS FIRST),
ride AS (SELECT coalesce('=' || l.city, '') AS place, o.start_ts, o.end_ts FROM one o
         LEFT JOIN lookup l ON o.start_station = l.name WHERE o.end_ts > o.start_ts),
days AS (SELECT DISTINCT place, unnest(range(start_ts::DATE::TIMESTAMP, end_ts, INTERVAL 1 DAY)) AS moment FROM ride),
moments AS (SELECT place, moment FROM days UNION SELECT place, start_ts FROM ride),
busy AS (SELECT m.place, m.moment, count(*) AS n FROM moments m
         JOIN ride r ON m.place = r.place AND r.start_ts <= m.moment AND m.moment < r.end_ts GROUP BY ALL)
SELECT CASE WHEN place <> '' THEN substr(place, 2) END AS city, moment::DATE AS day, max(n)::BIGINT AS peak,
       arg_max(moment, (n, -epoch_us(moment))) AS peak_at
FROM busy GROUP BY place, moment::DATE
"""


def sample_trips_per_rider_type(trips: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Each row kept independently with probability ``fraction``: a stratified sample of
    about that share of every rider type (null included). The same seed and input
    layout give the same sample on rerun."""
    return trips.where(F.rand(seed) < F.lit(fraction)).select(*TRIP_COLUMN_NAMES)
