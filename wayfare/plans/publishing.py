"""Publishing runs: all reports over everything delivered so far, in one go.

Delivered lines are parsed, checked and rid of repeats once and stored as a table; every
report then reads only the columns it needs from there.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.operators.sets import drop_exact_repeats, union_extracts
from wayfare.plans import feeds as fd
from wayfare.plans import flights as fl
from wayfare.plans import trips as tr
from wayfare.schemas import FLIGHT_LINE, TRIP_LINE
from wayfare.session import cut_lineage
from wayfare.sinks import reports as rp
from wayfare.sources.feeds import checked_rows, classify_lines, good_rows, is_header_line

FLIGHT_FIELDS = [name for name, _ in FLIGHT_LINE.columns]
REPORTED_FLIGHT_FIELDS = ["month", "carrier", "origin", "dest", "dest_city", "dep_delay_new", "cancel_code",
                          "actual_elapsed_min"]
SHORT_TRIP_HEADER = replace(TRIP_LINE, header_marker="id")


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def trip_reports(trip_feed: DataFrame, bike_stations: DataFrame, table: str, strict: bool = False) -> dict[str, DataFrame]:
    """The eight bike reports by name, over the latest version of every delivered trip.

    Header lines may begin with ``Trip ID`` or ``ID``. With ``strict`` a malformed line fails
    the run before any report exists, else such lines are left out. The trips are
    stored at ``table``, which must not exist.
    """
    lines = trip_feed.where(~F.coalesce(is_header_line(F.col("line"), SHORT_TRIP_HEADER), F.lit(False)))
    trips = _stored(fd.upsert_trip_corrections(lines, strict), table)
    return {
        "avg_trips_per_calendar_month": tr.avg_trips_per_calendar_month(tr.trips_per_year_month(trips)),
        "same_station_split": tr.same_station_split(trips),
        "trip_duration_bands": tr.trip_duration_bands(trips),
        "trips_per_station": tr.trips_per_station(trips),
        "trips_per_year_rider_type": tr.trips_per_year_rider_type(trips),
        "station_hourly_traffic": tr.station_hourly_traffic(trips),
        "trips_per_station_city": tr.trips_per_station_city(trips, bike_stations),
        "peak_hours": tr.peak_hours(tr.trips_per_hour(trips)),
    }


def flight_reports(flight_feed: DataFrame, carrier_codes: DataFrame, cancel_reasons: DataFrame, table: str,
                   strict: bool = False) -> dict[str, DataFrame]:
    """The seven airline reports and the monthly city counts by name, over all delivered flights.

    A flight delivered several times, equal in all its values, counts once. ``strict`` and
    ``table`` work as in ``trip_reports``. Flights of carriers without a name count under
    an empty one.
    """
    classified = classify_lines(flight_feed, FLIGHT_LINE)
    rows = checked_rows(classified) if strict else good_rows(classified)
    flights = _stored(drop_exact_repeats(rows.select(*FLIGHT_FIELDS)).select(*REPORTED_FLIGHT_FIELDS), table)
    month_city = cut_lineage(fl.flights_per_month_city(flights))
    return {
        "flights_per_carrier_keep_unknown": fl.flights_per_carrier(flights, carrier_codes, keep_unknown=True),
        "fastest_carrier_per_route_month": fl.fastest_carrier_per_route_month(flights),
        "avg_monthly_delays_per_airport": fl.avg_monthly_delays_per_airport(fl.delays_per_airport_month(flights)),
        "flights_per_month_city": month_city,
        "top_destination_cities": fl.top_destination_cities(month_city),
        "flights_per_season": fl.flights_per_season(flights),
        "longest_routes": fl.longest_routes(flights),
        "cancelled_flights_with_reason": fl.cancelled_flights_with_reason(flights, cancel_reasons),
    }


def report_table(reports: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table: ``report``, its name, and ``line``, its text; in no order."""
    return union_extracts(*[rp.render(df, rp.LAYOUTS[name]).select(F.lit(name).alias("report"), "line")
                            for name, df in reports.items()])


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def refuse_existing(spark: SparkSession, folder: str) -> None:
    """Fail if anything is published at ``folder``; call it before the work begins."""
    if _exists(spark, folder):
        raise FileExistsError(f"{folder} exists; reports are never overwritten")


def write_reports(reports: dict[str, DataFrame], folder: str) -> None:
    """Write each report as text to ``folder/<name>``: rankings in rank order, the others by key text.

    The monthly city counts get one folder per month, a large month in several files. Fails
    on a report that exists.
    """
    for name, df in reports.items():
        path = f"{folder.rstrip('/')}/{name}"
        if name == "flights_per_month_city":
            rp.write_binned(df, path, "month", name)
        else:
            rp.write_report(df, path, name)
