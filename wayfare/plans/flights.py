"""Analyses of on-time flight records.

Every function takes DataFrames with the ``flight_records`` columns (and lookups where
named) and returns a lazy DataFrame. Text keys are compared exactly as written:
case, spaces and punctuation matter. Repeated rows count unless a function says
otherwise. The ``*_SQL`` constants state the same answers in DuckDB SQL over tables
of the same names; the tests compare the two.

Answers never depend on row order: where the first delivered row or the last map
entry used to decide (fastest carrier, longest route, top cities), the smallest
label wins a tie and a score is the group's maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import safe_ratio, season_of_month, seconds_at, wall_clock
from wayfare.operators.aggregates import argmin_by, best_per_label, count_by, mean_count_per_period, n_rows
from wayfare.operators.filters import filter_above, filter_in, require_all, require_any
from wayfare.operators.joins import join_inner, lookup_left, lookup_strict
from wayfare.operators.ranking import top_k, top_k_distinct_scores, top_k_per_group
from wayfare.operators.sets import drop_exact_repeats
from wayfare.operators.timelines import latest_before
from wayfare.sources.lookups import cancel_reason_lines, carrier_lookup


# --- carriers -------------------------------------------------------------------------

def flights_per_carrier(flights: DataFrame, carrier_codes: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Flights per carrier name; codes sharing a name add up.

    A code missing from the lookup fails the job, or with ``keep_unknown`` counts
    under a null name. The lookup is joined to per-code counts, so only one row per
    code meets it, and it is broadcast after a size check.
    """
    per_code = count_by(flights.select("carrier"), "carrier")
    lookup = carrier_lookup(carrier_codes)
    if keep_unknown:
        named = lookup_left(per_code, lookup, "carrier")
    else:
        named = lookup_strict(per_code, lookup, "carrier", what="carrier code")
    return named.groupBy("carrier_name").agg(F.sum("n").cast("bigint").alias("n"))


def unknown_carriers(flights: DataFrame, carrier_codes: DataFrame) -> DataFrame:
    """Carrier codes of flights that the lookup lacks, with their flight counts."""
    per_code = count_by(flights.select("carrier").where(F.col("carrier").isNotNull()), "carrier")
    known = carrier_lookup(carrier_codes).select("carrier")
    return per_code.join(known, "carrier", "left_anti")


_CARRIER_LOOKUP_CTE = """lookup AS (
  SELECT carrier, arg_max(carrier_name, line_no) AS carrier_name
  FROM carrier_codes WHERE line_no <> 1 GROUP BY carrier)"""

FLIGHTS_PER_CARRIER_SQL = f"""
WITH {_CARRIER_LOOKUP_CTE}
SELECT l.carrier_name, count(*)::BIGINT AS n
FROM flight_records f JOIN lookup l ON f.carrier = l.carrier
GROUP BY l.carrier_name
"""

FLIGHTS_PER_CARRIER_KEEP_UNKNOWN_SQL = f"""
WITH {_CARRIER_LOOKUP_CTE}
SELECT l.carrier_name, count(*)::BIGINT AS n
FROM flight_records f LEFT JOIN lookup l ON f.carrier = l.carrier
GROUP BY l.carrier_name
"""


def carrier_performance_summary(flights: DataFrame, carrier_codes: DataFrame) -> DataFrame:
    """Per carrier name: flights, cancellations, delays over 15 minutes, mean delay, cancel rate.

    Measures are summed per code first, then the per-code partial sums meet the lookup.
    """
    per_code = flights.groupBy("carrier").agg(
        n_rows(),
        F.count_if(F.col("cancelled") == 1).alias("cancelled_n"),
        F.count_if(F.col("dep_delay_new") > 15).alias("delayed_n"),
        F.sum("dep_delay_new").alias("_delay_sum"),
        F.count("dep_delay_new").alias("_delay_n"))
    named = lookup_left(per_code, carrier_lookup(carrier_codes), "carrier")
    summed = named.groupBy("carrier_name").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("cancelled_n").cast("bigint").alias("cancelled_n"),
        F.sum("delayed_n").cast("bigint").alias("delayed_n"), F.sum("_delay_sum").alias("_delay_sum"),
        F.sum("_delay_n").alias("_delay_n"))
    return summed.select(
        "carrier_name", "n", "cancelled_n", "delayed_n",
        F.when(F.col("_delay_n") > 0, F.col("_delay_sum") / F.col("_delay_n")).alias("avg_delay"),
        safe_ratio(F.col("cancelled_n"), F.col("n")).alias("cancel_rate"))


CARRIER_PERFORMANCE_SUMMARY_SQL = f"""
WITH {_CARRIER_LOOKUP_CTE}
SELECT l.carrier_name, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled_n,
       count(*) FILTER (WHERE dep_delay_new > 15)::BIGINT AS delayed_n,
       avg(dep_delay_new) AS avg_delay,
       (count(*) FILTER (WHERE cancelled = 1))::DOUBLE / count(*) AS cancel_rate
FROM flight_records f LEFT JOIN lookup l ON f.carrier = l.carrier
GROUP BY l.carrier_name
"""


def cancellation_rate_by_carrier_month(flights: DataFrame) -> DataFrame:
    """Per carrier code, year and month 1-12: flights, cancellations and their share."""
    rows = flights.where(F.col("month").between(1, 12))
    agg = rows.groupBy("carrier", "year", "month").agg(
        n_rows(), F.count_if(F.col("cancelled") == 1).alias("cancelled_n"))
    return agg.withColumn("rate", safe_ratio(F.col("cancelled_n"), F.col("n")))


CANCELLATION_RATE_BY_CARRIER_MONTH_SQL = """
SELECT carrier, year, month, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE cancelled = 1)::BIGINT AS cancelled_n,
       (count(*) FILTER (WHERE cancelled = 1))::DOUBLE / count(*) AS rate
FROM flight_records WHERE month BETWEEN 1 AND 12
GROUP BY carrier, year, month
"""


def distinct_routes_per_carrier(flights: DataFrame) -> DataFrame:
    """Per carrier code: distinct directed routes flown and rows with both endpoints."""
    rows = require_all(flights.select("carrier", "origin", "dest"), ["origin", "dest"])
    return rows.groupBy("carrier").agg(F.countDistinct("origin", "dest").alias("n_routes"), n_rows())


DISTINCT_ROUTES_PER_CARRIER_SQL = """
SELECT carrier, count(DISTINCT (origin, dest))::BIGINT AS n_routes, count(*)::BIGINT AS n
FROM flight_records WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY carrier
"""


def season_carrier_rollup(flights: DataFrame) -> DataFrame:
    """Flights per (carrier, season), per carrier (season null) and in total (both null)."""
    rows = flights.where(F.col("month").between(1, 12)).select(
        "carrier", season_of_month("month").alias("season"))
    return rows.rollup("carrier", "season").agg(n_rows())


SEASON_CARRIER_ROLLUP_SQL = """
SELECT carrier, season, count(*)::BIGINT AS n FROM (
  SELECT carrier, CASE WHEN month <= 4 THEN 'Spring' WHEN month <= 8 THEN 'Summer' ELSE 'Fall' END AS season
  FROM flight_records WHERE month BETWEEN 1 AND 12)
GROUP BY ROLLUP (carrier, season)
"""


# --- routes ---------------------------------------------------------------------------

def fastest_carrier_per_route_month(flights: DataFrame) -> DataFrame:
    """Per (origin, dest, month): the smallest duration and the smallest code that flew it.

    The minimum per carrier comes first: a hash aggregate that leaves few rows to sort.
    """
    rows = require_all(flights.select("origin", "dest", "month", "carrier", "actual_elapsed_min"),
                       ["origin", "dest", "month", "carrier", "actual_elapsed_min"])
    per_carrier = (rows.groupBy("origin", "dest", "month", "carrier")
                   .agg(F.min("actual_elapsed_min").alias("actual_elapsed_min")))
    best = argmin_by(per_carrier, ["origin", "dest", "month"], "actual_elapsed_min", ["carrier"])
    return best.select("origin", "dest", "month", "carrier", F.col("actual_elapsed_min").alias("minutes"))


FASTEST_CARRIER_PER_ROUTE_MONTH_SQL = """
SELECT origin, dest, month, min(carrier) FILTER (WHERE actual_elapsed_min = m) AS carrier, min(m) AS minutes
FROM (SELECT *, min(actual_elapsed_min) OVER (PARTITION BY origin, dest, month) AS m
      FROM flight_records
      WHERE origin IS NOT NULL AND dest IS NOT NULL AND month IS NOT NULL
        AND carrier IS NOT NULL AND actual_elapsed_min IS NOT NULL)
GROUP BY origin, dest, month
"""


def _route_max_minutes(flights: DataFrame) -> DataFrame:
    rows = flights.select("origin", "dest", "actual_elapsed_min").where(F.col("actual_elapsed_min").isNotNull())
    return best_per_label(rows, ["origin", "dest"], "actual_elapsed_min").withColumnRenamed(
        "actual_elapsed_min", "minutes")


def longest_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The k directed routes with the longest flight, each route once by its maximum.

    Missing endpoints are kept as their own value; ties go by origin then dest, nulls first.
    """
    routes = _route_max_minutes(flights)
    order = [F.col("minutes").desc(), F.col("origin").asc_nulls_first(), F.col("dest").asc_nulls_first()]
    return top_k(routes, order, k).select("rank", "origin", "dest", "minutes")


LONGEST_ROUTES_SQL = """
SELECT row_number() OVER (ORDER BY minutes DESC, origin ASC NULLS FIRST, dest ASC NULLS FIRST)::INT AS rank,
       origin, dest, minutes
FROM (SELECT origin, dest, max(actual_elapsed_min) AS minutes FROM flight_records
      WHERE actual_elapsed_min IS NOT NULL GROUP BY origin, dest)
ORDER BY rank LIMIT 20
"""


def longest_routes_distinct_scores(flights: DataFrame, k: int = 20) -> DataFrame:
    """As longest_routes, but each minutes value names only its smallest route."""
    ranked = top_k_distinct_scores(_route_max_minutes(flights), "minutes", ["origin", "dest"], k)
    return ranked.select("rank", "origin", "dest", "minutes")


LONGEST_ROUTES_DISTINCT_SCORES_SQL = """
WITH routes AS (SELECT origin, dest, max(actual_elapsed_min) AS minutes FROM flight_records
                WHERE actual_elapsed_min IS NOT NULL GROUP BY origin, dest),
     one AS (SELECT *, row_number() OVER (PARTITION BY minutes
                 ORDER BY origin ASC NULLS FIRST, dest ASC NULLS FIRST) AS pick FROM routes)
SELECT row_number() OVER (ORDER BY minutes DESC)::INT AS rank, origin, dest, minutes
FROM one WHERE pick = 1 ORDER BY rank LIMIT 20
"""


def route_duration_stats(flights: DataFrame) -> DataFrame:
    """Per directed route with both endpoints: count, min, max and mean duration."""
    rows = require_all(flights.select("origin", "dest", "actual_elapsed_min"),
                       ["origin", "dest", "actual_elapsed_min"])
    return rows.groupBy("origin", "dest").agg(
        n_rows(), F.min("actual_elapsed_min").alias("min_minutes"),
        F.max("actual_elapsed_min").alias("max_minutes"), F.avg("actual_elapsed_min").alias("avg_minutes"))


ROUTE_DURATION_STATS_SQL = """
SELECT origin, dest, count(*)::BIGINT AS n, min(actual_elapsed_min) AS min_minutes,
       max(actual_elapsed_min) AS max_minutes, avg(actual_elapsed_min) AS avg_minutes
FROM flight_records
WHERE origin IS NOT NULL AND dest IS NOT NULL AND actual_elapsed_min IS NOT NULL
GROUP BY origin, dest
"""


def busiest_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The k directed routes with the most flights; ties by origin then dest."""
    rows = require_all(flights.select("origin", "dest"), ["origin", "dest"])
    counts = count_by(rows, "origin", "dest")
    return top_k(counts, [F.col("n").desc(), F.col("origin"), F.col("dest")], k).select(
        "rank", "origin", "dest", "n")


BUSIEST_ROUTES_SQL = """
SELECT row_number() OVER (ORDER BY n DESC, origin, dest)::INT AS rank, origin, dest, n
FROM (SELECT origin, dest, count(*)::BIGINT AS n FROM flight_records
      WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY origin, dest)
ORDER BY rank LIMIT 20
"""


def carrier_route_month_fastest_ranking(flights: DataFrame, k: int = 10) -> DataFrame:
    """Per (carrier, month): routes ranked by their shortest flight, ranks 1..k."""
    rows = require_all(flights.select("carrier", "month", "origin", "dest", "actual_elapsed_min"),
                       ["origin", "dest", "month", "actual_elapsed_min"])
    fastest = rows.groupBy("carrier", "month", "origin", "dest").agg(
        F.min("actual_elapsed_min").alias("minutes"))
    ranked = top_k_per_group(fastest, ["carrier", "month"],
                             [F.col("minutes").asc(), F.col("origin"), F.col("dest")], k)
    return ranked.select("carrier", "month", "rank", "origin", "dest", "minutes")


CARRIER_ROUTE_MONTH_FASTEST_RANKING_SQL = """
SELECT carrier, month, rank, origin, dest, minutes FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier, month ORDER BY minutes, origin, dest)::INT AS rank
  FROM (SELECT carrier, month, origin, dest, min(actual_elapsed_min) AS minutes FROM flight_records
        WHERE origin IS NOT NULL AND dest IS NOT NULL AND month IS NOT NULL
          AND actual_elapsed_min IS NOT NULL
        GROUP BY carrier, month, origin, dest))
WHERE rank <= 10
"""


# --- delays ---------------------------------------------------------------------------

def delays_per_airport_month(flights: DataFrame) -> DataFrame:
    """Departures with dep_delay_new above zero per origin and month, years pooled."""
    rows = require_all(flights.select("origin", "month", "dep_delay_new"), ["origin", "month"])
    return count_by(filter_above(rows, "dep_delay_new", 0), "origin", "month")


DELAYS_PER_AIRPORT_MONTH_SQL = """
SELECT origin, month, count(*)::BIGINT AS n FROM flight_records
WHERE origin IS NOT NULL AND month IS NOT NULL AND dep_delay_new > 0
GROUP BY origin, month
"""


def avg_monthly_delays_per_airport(delays: DataFrame) -> DataFrame:
    """Truncated mean of the monthly delay counts per origin, over months with delays.

    Takes the output of ``delays_per_airport_month``.
    """
    return mean_count_per_period(delays, ["origin"])


AVG_MONTHLY_DELAYS_PER_AIRPORT_SQL = f"""
SELECT origin, (sum(n) // count(*))::BIGINT AS avg_n FROM ({DELAYS_PER_AIRPORT_MONTH_SQL})
GROUP BY origin
"""


def delay_share_per_origin_month(flights: DataFrame) -> DataFrame:
    """Per origin, year and month: departures with a known delay, delayed ones, and the share."""
    rows = require_all(flights.select("origin", "year", "month", "dep_delay_new"), ["origin", "dep_delay_new"])
    agg = rows.groupBy("origin", "year", "month").agg(
        n_rows(), F.count_if(F.col("dep_delay_new") > 0).alias("delayed_n"))
    return agg.withColumn("share", safe_ratio(F.col("delayed_n"), F.col("n")))


DELAY_SHARE_PER_ORIGIN_MONTH_SQL = """
SELECT origin, year, month, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE dep_delay_new > 0)::BIGINT AS delayed_n,
       (count(*) FILTER (WHERE dep_delay_new > 0))::DOUBLE / count(*) AS share
FROM flight_records WHERE origin IS NOT NULL AND dep_delay_new IS NOT NULL
GROUP BY origin, year, month
"""


def carrier_on_time_share_by_hour(flights: DataFrame, on_time_min: float = 15.0) -> DataFrame:
    """Per carrier code and scheduled departure hour: flights with a known delay, those
    leaving within ``on_time_min`` minutes, and their share."""
    rows = (flights.select("carrier", "crs_dep_time", "dep_delay_new")
            .where(F.col("dep_delay_new").isNotNull() & F.col("crs_dep_time").rlike("^[0-9]{4}$"))
            .select("carrier", F.substring("crs_dep_time", 1, 2).cast("int").alias("hour"), "dep_delay_new"))
    agg = rows.groupBy("carrier", "hour").agg(
        n_rows(), F.count_if(F.col("dep_delay_new") <= on_time_min).alias("on_time_n"))
    return agg.withColumn("share", safe_ratio(F.col("on_time_n"), F.col("n")))


CARRIER_ON_TIME_SHARE_BY_HOUR_SQL = """
SELECT carrier, substr(crs_dep_time, 1, 2)::INT AS hour, count(*)::BIGINT AS n,
       count(*) FILTER (WHERE dep_delay_new <= 15)::BIGINT AS on_time_n,
       (count(*) FILTER (WHERE dep_delay_new <= 15))::DOUBLE / count(*) AS share
FROM flight_records
WHERE dep_delay_new IS NOT NULL AND regexp_full_match(crs_dep_time, '[0-9]{4}')
GROUP BY 1, 2
"""


def departure_hour_delay_profile(flights: DataFrame) -> DataFrame:
    """Per scheduled departure hour (HH of a four-digit HHMM): count, mean delay, share over 15."""
    rows = (flights.select("crs_dep_time", "dep_delay_new")
            .where(F.col("dep_delay_new").isNotNull() & F.col("crs_dep_time").rlike("^[0-9]{4}$"))
            .select(F.substring("crs_dep_time", 1, 2).cast("int").alias("hour"), "dep_delay_new"))
    agg = rows.groupBy("hour").agg(n_rows(), F.avg("dep_delay_new").alias("avg_delay"),
                                   F.count_if(F.col("dep_delay_new") > 15).alias("_over"))
    return agg.select("hour", "n", "avg_delay", safe_ratio(F.col("_over"), F.col("n")).alias("share_over_15"))


DEPARTURE_HOUR_DELAY_PROFILE_SQL = """
SELECT substr(crs_dep_time, 1, 2)::INT AS hour, count(*)::BIGINT AS n, avg(dep_delay_new) AS avg_delay,
       (count(*) FILTER (WHERE dep_delay_new > 15))::DOUBLE / count(*) AS share_over_15
FROM flight_records
WHERE dep_delay_new IS NOT NULL AND regexp_full_match(crs_dep_time, '[0-9]{4}')
GROUP BY 1
"""


def approx_delay_quantiles_per_origin(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per origin: exact count and approximate median and 95th percentile of dep_delay_new.

    ``percentile_approx`` keeps a mergeable sketch per group, so partial results
    combine across tasks; its rank error is at most n / accuracy.
    """
    rows = require_all(flights.select("origin", "dep_delay_new"), ["origin", "dep_delay_new"])
    q = F.percentile_approx("dep_delay_new", [0.5, 0.95], accuracy)
    return rows.groupBy("origin").agg(n_rows(), q.alias("_q")).select(
        "origin", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def route_delay_percentiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per directed route and month, years pooled: exact count and approximate median and
    95th percentile of dep_delay_new."""
    keys = ["origin", "dest", "month"]
    rows = require_all(flights.select(*keys, "dep_delay_new"), [*keys, "dep_delay_new"])
    q = F.percentile_approx("dep_delay_new", [0.5, 0.95], accuracy)
    return rows.groupBy(*keys).agg(n_rows(), q.alias("_q")).select(
        *keys, "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"))


def late_aircraft_delays(legs: DataFrame) -> DataFrame:
    """Per carrier: departure delay, and the part passed on by the aircraft's late arrival.

    An aircraft's flight inherits delay from the one before it on the same day, if that
    one ended where this one starts. Flights without a tail number inherit none; each is
    a window group of its own, so they do not meet in one task.
    """
    alone = F.when(F.col("tail_num").isNull(), F.col("flight_id"))
    turn = Window.partitionBy("tail_num", "fl_date", alone).orderBy("crs_dep_time", "flight_id")
    late = F.col("dep_delay") + F.col("actual_elapsed_min") - F.col("crs_elapsed_min")
    inbound = F.when(F.lag("dest").over(turn) == F.col("origin"), F.greatest(F.lag(late).over(turn), F.lit(0.0)))
    rows = (legs.withColumn("_inbound", F.coalesce(inbound, F.lit(0.0))).where(F.col("dep_delay_new").isNotNull()))
    sums = rows.groupBy("carrier").agg(
        n_rows(), F.sum("dep_delay_new").alias("delay_min"),
        F.sum(F.least("_inbound", "dep_delay_new")).alias("inherited_min"))
    return sums.withColumn("share", safe_ratio(F.col("inherited_min"), F.col("delay_min")))


LATE_AIRCRAFT_DELAYS_SQL = """
WITH seq AS (
  SELECT *, dep_delay + actual_elapsed_min - crs_elapsed_min AS late FROM flight_legs),
turn AS (
  SELECT carrier, tail_num, origin, dep_delay_new, lag(dest) OVER w AS came_to, lag(late) OVER w AS came_late
  FROM seq WINDOW w AS (PARTITION BY tail_num, fl_date ORDER BY crs_dep_time NULLS FIRST, flight_id)),
own AS (
  SELECT carrier, dep_delay_new,
         CASE WHEN tail_num IS NOT NULL AND came_to = origin AND came_late > 0 THEN came_late ELSE 0 END AS inbound
  FROM turn WHERE dep_delay_new IS NOT NULL)
SELECT carrier, count(*)::BIGINT AS n, sum(dep_delay_new) AS delay_min,
       sum(least(inbound, dep_delay_new)) AS inherited_min,
       sum(least(inbound, dep_delay_new)) / nullif(sum(dep_delay_new), 0) AS share
FROM own GROUP BY carrier
"""


def one_stop_connections(flights: DataFrame, change_min: int = 45) -> DataFrame:
    """The quickest scheduled connection with one stop, for airports without a nonstop flight.

    The search starts from the pairs without a nonstop flight, at most all pairs of airports,
    and follows each from its airport with fewer flights. So busy airports do not meet one
    another. A flight is followed only over routes that have, on any day, a flight at a time
    that fits; the others would find no connection on their own day either.
    """
    clock = F.col("crs_dep_time")
    leaves = F.substring(clock, 1, 2).try_cast("int") * 60 + F.substring(clock, 3, 2).try_cast("int")
    legs = (require_all(flights.select("fl_date", "origin", "dest", "crs_dep_time", "crs_elapsed_min"),
                        ["fl_date", "origin", "dest", "crs_elapsed_min"])
            .where(clock.rlike("^([01][0-9]|2[0-3])[0-5][0-9]$"))
            .select("fl_date", "origin", "dest", leaves.alias("leaves"), (leaves + F.col("crs_elapsed_min")).alias("arrives")))
    first = legs.withColumnsRenamed({"dest": "via", "leaves": "started", "arrives": "reached"})
    second = legs.withColumnRenamed("origin", "via")
    starts = first.groupBy("origin").agg(F.count("*").alias("n_first"))
    ends = second.groupBy("dest").agg(F.count("*").alias("n_second"))
    pairs = (starts.join(F.broadcast(ends), F.col("origin") != F.col("dest"))
             .join(flights.select("origin", "dest").distinct(), ["origin", "dest"], "left_anti"))
    fewer_first = F.col("n_first") <= F.col("n_second")
    last_onward = second.groupBy("via", "dest").agg(F.max("leaves").alias("last_leaves"))
    first_inbound = first.groupBy("via", "origin").agg(F.min("reached").alias("first_reached"))
    from_start = (first.join(F.broadcast(pairs.where(fewer_first).select("origin", "dest")), "origin")
                  .join(F.broadcast(last_onward), ["via", "dest"])
                  .where(F.col("last_leaves") >= F.col("reached") + change_min).drop("last_leaves")
                  .join(second, ["fl_date", "via", "dest"]))
    from_end = (second.join(F.broadcast(pairs.where(~fewer_first).select("origin", "dest")), "dest")
                .join(F.broadcast(first_inbound), ["via", "origin"])
                .where(F.col("leaves") >= F.col("first_reached") + change_min).drop("first_reached")
                .join(first, ["fl_date", "via", "origin"]))
    quickest = (from_start.unionByName(from_end).where(F.col("leaves") >= F.col("reached") + change_min)
                .groupBy("origin", "dest", "via").agg(F.min(F.col("arrives") - F.col("started")).alias("minutes")))
    return argmin_by(quickest, ["origin", "dest"], "minutes", ["via"]).select("origin", "dest", "via", "minutes")


ONE_STOP_CONNECTIONS_SQL = """
WITH legs AS (
  SELECT fl_date, origin, dest, substr(crs_dep_time, 1, 2)::INT * 60 + substr(crs_dep_time, 3, 2)::INT AS dep,
         crs_elapsed_min AS took
  FROM flight_records
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND crs_elapsed_min IS NOT NULL
    AND regexp_full_match(crs_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]')),
pairs AS (
  SELECT a.origin, b.dest, a.dest AS via, b.dep + b.took - a.dep AS minutes
  FROM legs a JOIN legs b ON a.fl_date = b.fl_date AND a.dest = b.origin
  WHERE b.dep >= a.dep + a.took + 45 AND a.origin <> b.dest)
SELECT origin, dest, arg_min(via, (minutes, via)) AS via, min(minutes) AS minutes
FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM flight_records f WHERE f.origin = p.origin AND f.dest = p.dest)
GROUP BY origin, dest
"""


HOUR_US = 3_600_000_000


def airport_delay_before_departure(legs: DataFrame) -> DataFrame:
    """For each flight, the latest delay already known at its airport when it was due to leave.

    That is the delay of the last other flight to leave the airport strictly before. A flight
    leaves ``dep_delay`` minutes after it is due; with an unknown delay it never leaves.
    """
    due = (require_all(legs.select("flight_id", "origin", "fl_date", "crs_dep_time", "dep_delay"), ["origin"])
           .select("origin", F.col("flight_id").alias("id"), (seconds_at("fl_date", "crs_dep_time") * 1_000_000).alias("at"),
                   F.col("dep_delay").alias("value"))
           .where("at is not null"))
    left = (due.where("value is not null")
            .withColumn("at", F.col("at") + F.round(F.col("value") * 60_000_000).cast("bigint")))
    return latest_before(left, due, "origin", HOUR_US).select(
        F.col("id").alias("flight_id"), "origin", wall_clock(F.col("at")).alias("due_at"),
        F.col("latest.id").alias("last_flight_id"), wall_clock(F.col("latest.at")).alias("last_left_at"),
        F.col("latest.value").alias("last_delay"))


AIRPORT_DELAY_BEFORE_DEPARTURE_SQL = """
WITH due AS (
  SELECT flight_id, origin, dep_delay, fl_date::TIMESTAMP + to_hours(substr(crs_dep_time, 1, 2)::INT)
         + to_minutes(substr(crs_dep_time, 3, 2)::INT) AS due_at
  FROM flight_legs
  WHERE origin IS NOT NULL AND regexp_full_match(crs_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]')),
gone AS (
  SELECT origin, flight_id, dep_delay, due_at + to_microseconds((dep_delay * 60000000)::BIGINT) AS left_at
  FROM due WHERE dep_delay IS NOT NULL),
latest AS (
  SELECT d.flight_id, max({'at': g.left_at, 'id': g.flight_id, 'delay': g.dep_delay}) AS top
  FROM due d JOIN gone g ON d.origin = g.origin AND g.left_at < d.due_at AND g.flight_id <> d.flight_id
  GROUP BY d.flight_id)
SELECT d.flight_id, d.origin, d.due_at, top.id AS last_flight_id, top.at AS last_left_at, top.delay AS last_delay
FROM due d LEFT JOIN latest USING (flight_id)
"""


def approx_distinct_destinations_per_origin(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per origin: a HyperLogLog++ estimate of its distinct destinations."""
    rows = require_all(flights.select("origin", "dest"), ["origin", "dest"])
    return rows.groupBy("origin").agg(F.approx_count_distinct("dest", rsd).cast("double").alias("dests_est"))


# --- cities and seasons ---------------------------------------------------------------

def flights_per_month_city(flights: DataFrame) -> DataFrame:
    """Flights per month and destination city, cancelled and diverted included, years pooled."""
    rows = require_all(flights.select("month", "dest_city"), ["month", "dest_city"])
    return count_by(rows, "month", "dest_city")


FLIGHTS_PER_MONTH_CITY_SQL = """
SELECT month, dest_city, count(*)::BIGINT AS n FROM flight_records
WHERE month IS NOT NULL AND dest_city IS NOT NULL GROUP BY month, dest_city
"""


def _city_scores(month_city: DataFrame) -> DataFrame:
    return best_per_label(month_city, ["dest_city"], "n")


def top_destination_cities(month_city: DataFrame, k: int = 50) -> DataFrame:
    """The k cities with the highest single-month count; ties by city in binary order.

    Takes the output of ``flights_per_month_city``.
    """
    ranked = top_k(_city_scores(month_city), [F.col("n").desc(), F.col("dest_city")], k)
    return ranked.select("rank", "dest_city", "n")


TOP_DESTINATION_CITIES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC, dest_city)::INT AS rank, dest_city, n
FROM (SELECT dest_city, max(n) AS n FROM ({FLIGHTS_PER_MONTH_CITY_SQL}) GROUP BY dest_city)
ORDER BY rank LIMIT 50
"""


def top_destination_cities_distinct_scores(month_city: DataFrame, k: int = 50) -> DataFrame:
    """As top_destination_cities, but each score names only its smallest city."""
    return top_k_distinct_scores(_city_scores(month_city), "n", ["dest_city"], k).select("rank", "dest_city", "n")


TOP_DESTINATION_CITIES_DISTINCT_SCORES_SQL = f"""
SELECT row_number() OVER (ORDER BY n DESC)::INT AS rank, dest_city, n
FROM (SELECT n, min(dest_city) AS dest_city FROM
        (SELECT dest_city, max(n) AS n FROM ({FLIGHTS_PER_MONTH_CITY_SQL}) GROUP BY dest_city)
      GROUP BY n)
ORDER BY rank LIMIT 50
"""


def top_destinations_per_month(month_city: DataFrame, k: int = 50) -> DataFrame:
    """Within each month, the k cities with the most flights; ties by city."""
    ranked = top_k_per_group(month_city, ["month"], [F.col("n").desc(), F.col("dest_city")], k)
    return ranked.select("month", "rank", "dest_city", "n")


TOP_DESTINATIONS_PER_MONTH_SQL = f"""
SELECT month, rank, dest_city, n FROM (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY n DESC, dest_city)::INT AS rank
  FROM ({FLIGHTS_PER_MONTH_CITY_SQL}))
WHERE rank <= 50
"""


def flights_per_season(flights: DataFrame) -> DataFrame:
    """Flights in Spring (months 1-4), Summer (5-8) and Fall (9-12); other months skipped."""
    rows = flights.select("month").where(F.col("month").between(1, 12))
    return count_by(rows, season_of_month("month").alias("season"))


FLIGHTS_PER_SEASON_SQL = """
SELECT CASE WHEN month <= 4 THEN 'Spring' WHEN month <= 8 THEN 'Summer' ELSE 'Fall' END AS season,
       count(*)::BIGINT AS n
FROM flight_records WHERE month BETWEEN 1 AND 12 GROUP BY 1
"""


def city_month_pivot(flights: DataFrame) -> DataFrame:
    """Per destination city: one count column per calendar month and the total.

    Rows with a month outside 1-12 count only in the total; rows without a month are
    skipped. Conditional counts make this one aggregation, with no pivot value scan.
    """
    rows = require_all(flights.select("dest_city", "month"), ["dest_city", "month"])
    months = [F.count_if(F.col("month") == m).alias(f"m{m:02d}") for m in range(1, 13)]
    return rows.groupBy("dest_city").agg(*months, n_rows().alias("total"))


CITY_MONTH_PIVOT_SQL = "SELECT dest_city, " + ", ".join(
    f"count(*) FILTER (WHERE month = {m})::BIGINT AS m{m:02d}" for m in range(1, 13)) + """,
       count(*)::BIGINT AS total
FROM flight_records WHERE dest_city IS NOT NULL AND month IS NOT NULL GROUP BY dest_city
"""


# --- cancellations --------------------------------------------------------------------

CANCEL_CODES = ["A", "B", "C", "D"]  # the standard cancellation codes, case-sensitive


def cancelled_flights_with_reason(flights: DataFrame, cancel_reasons: DataFrame) -> DataFrame:
    """Every flight with code A-D and an endpoint, paired with every reason line of its code.

    Nothing is deduplicated: a code with two reasons doubles its flights, and a code
    without one drops them. At most four keys exist, so the reasons are broadcast
    (after a size check) rather than shuffling flights onto four tasks.
    """
    rows = filter_in(require_any(flights.select("origin", "dest", "cancel_code"), ["origin", "dest"]),
                     "cancel_code", CANCEL_CODES)
    return join_inner(rows, cancel_reason_lines(cancel_reasons), "cancel_code").select("origin", "dest", "reason")


CANCELLED_FLIGHTS_WITH_REASON_SQL = """
SELECT f.origin, f.dest, r.reason
FROM flight_records f JOIN cancel_reasons r ON f.cancel_code = r.cancel_code AND r.line_no <> 1
WHERE f.cancel_code IN ('A', 'B', 'C', 'D') AND (f.origin IS NOT NULL OR f.dest IS NOT NULL)
"""


def cancellations_per_reason(flights: DataFrame, cancel_reasons: DataFrame) -> DataFrame:
    """Cancelled flights per reason text; a flight whose code has two reasons counts under both.

    Flights are counted per code before meeting the reasons, so the join sees four rows.
    """
    rows = filter_in(require_any(flights.select("origin", "dest", "cancel_code"), ["origin", "dest"]),
                     "cancel_code", CANCEL_CODES)
    per_code = count_by(rows, "cancel_code")
    paired = join_inner(per_code, cancel_reason_lines(cancel_reasons), "cancel_code")
    return paired.groupBy("reason").agg(F.sum("n").cast("bigint").alias("n"))


CANCELLATIONS_PER_REASON_SQL = f"""
SELECT reason, count(*)::BIGINT AS n FROM ({CANCELLED_FLIGHTS_WITH_REASON_SQL}) GROUP BY reason
"""


# --- cleaning -------------------------------------------------------------------------

def dedupe_flight_records(flights: DataFrame) -> DataFrame:
    """One row per distinct flight row over all 31 columns, nulls equal to nulls."""
    return drop_exact_repeats(flights)


DEDUPE_FLIGHT_RECORDS_SQL = "SELECT DISTINCT * FROM flight_records"

