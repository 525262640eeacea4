"""Run one analysis by name from the command line.

    python -m wayfare NAME --tables DIR --output PATH [options]

Inputs are a folder of Parquet tables (``--tables``), and/or delivered CSV files
that replace a table: ``--flights-csv`` and ``--trips-csv`` take on-time and trip
extracts (files or folders, merged into one input, headers dropped anywhere),
``--carriers-csv``, ``--reasons-csv`` and ``--stations-csv`` take lookup files.
``--trip-header id`` drops the header lines of trip files whose first field is ``id``.
They also replace the feed tables. A malformed delivered line fails the load, unless
malformed lines are set aside in ``--quarantine`` or ``--max-bad-share`` allows them; the
latter fails when a file has more malformed lines than that share. Both options also
apply to the feed tables of ``--tables`` when a feed is ingested or audited.

The result is written to ``--output`` as report text when the analysis has a report
layout, else as Parquet (``--format`` overrides). The output path must not exist,
except that ``--append`` adds Parquet rows to an existing table (such as the trips
table fed by ``ingest_trip_feed``).
Chained analyses also write their intermediate result to ``--intermediate`` and
compute the final answer from what was written; ``flights_per_month_city`` can also
write one folder per month to ``--bins``; ``upsert_trip_corrections --target`` merges
the delivered trip lines into a versioned trips table instead of writing ``--output``, and
``load_flight_partitions --target`` adds delivered flights to a table kept by month.
``--station-lists-csv`` takes the station lists delivered over time, for the station history.
``publish_trip_reports`` and ``publish_flight_reports`` write all reports over the delivered
files, each to a folder of its own in ``--output``.
``compact_flight_extracts --files N`` writes the merged lines as N files. The continuous
jobs take ``--state``: run again on the same folder, they process only new files.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare import jobs
from wayfare.plans import feeds as fd
from wayfare.plans import flights as fl
from wayfare.plans import publishing as pb
from wayfare.plans import trips as tr
from wayfare.schemas import FLIGHT_LINE, STATION_LINE, TRIP_LINE
from wayfare.session import build_session
from wayfare.sinks import reports as rp
from wayfare.sources import feeds as sf
from wayfare.sources.lookups import read_lookup_file
from wayfare.sources.tables import Catalog

# Analyses computed from an intermediate result: name -> (intermediate, final step).
CHAINS = {
    "avg_monthly_delays_per_airport": ("delays_per_airport_month", fl.avg_monthly_delays_per_airport),
    "avg_trips_per_calendar_month": ("trips_per_year_month", tr.avg_trips_per_calendar_month),
    "peak_hours": ("trips_per_hour", tr.peak_hours),
    "peak_hours_distinct_scores": ("trips_per_hour", tr.peak_hours_distinct_scores),
    "top_destination_cities": ("flights_per_month_city", fl.top_destination_cities),
    "top_destination_cities_distinct_scores": ("flights_per_month_city", fl.top_destination_cities_distinct_scores),
    "top_destinations_per_month": ("flights_per_month_city", fl.top_destinations_per_month),
}

# Analyses of a feed table whose malformed lines can be checked: name -> (table, layout).
FEED_CHECKS = {
    "ingest_flight_feed": ("flight_feed", FLIGHT_LINE),
    "flight_feed_file_audit": ("flight_feed", FLIGHT_LINE),
    "ingest_trip_feed": ("trip_feed", TRIP_LINE),
    "trip_feed_file_audit": ("trip_feed", TRIP_LINE),
    "load_flight_partitions": ("flight_feed", FLIGHT_LINE),
    "load_station_history": ("station_lists", STATION_LINE),
    "publish_flight_reports": ("flight_feed", FLIGHT_LINE),
    "publish_trip_reports": ("trip_feed", TRIP_LINE),
}

# Runs that write several reports, each under its own path in --output.
PUBLISHERS = {"publish_flight_reports": jobs.flight_reports, "publish_trip_reports": jobs.trip_reports}

CARRIER_JOINS = {"flights_per_carrier", "flights_per_carrier_keep_unknown", "carrier_performance_summary"}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="wayfare", description="Run one flight or trip analysis.")
    p.add_argument("name", help="analysis name, such as flights_per_carrier")
    p.add_argument("--tables", help="folder of Parquet tables")
    p.add_argument("--flights-csv", action="append", default=[], help="delivered on-time CSV files or folders")
    p.add_argument("--trips-csv", action="append", default=[], help="delivered trip CSV files or folders")
    p.add_argument("--trip-header", help="first field of the header lines in --trips-csv (default: trip id)")
    p.add_argument("--station-lists-csv", action="append", default=[], help="station lists delivered over time")
    p.add_argument("--carriers-csv", help="carrier lookup file (Code, Description)")
    p.add_argument("--reasons-csv", help="cancellation reason file (Code, Description)")
    p.add_argument("--stations-csv", help="station file (id, name, lat, long, docks, city, installed)")
    p.add_argument("--output", help="output path; must not exist")
    p.add_argument("--format", choices=["report", "parquet"], help="output format")
    p.add_argument("--append", action="store_true",
                   help="add Parquet rows to an existing table at --output (such as ingested trips)")
    p.add_argument("--intermediate", help="where chained analyses write their intermediate result")
    p.add_argument("--bins", help="flights_per_month_city: also write one folder per month here")
    p.add_argument("--quarantine", help="write malformed delivered lines here")
    p.add_argument("--max-bad-share", type=float, help="fail when a file's malformed share exceeds this")
    p.add_argument("--target", help="upsert_trip_corrections, load_flight_partitions: table to add the deliveries to")
    p.add_argument("--files", type=int, help="compact_flight_extracts: number of files to write")
    p.add_argument("--state", help="continuous jobs: folder that keeps their progress from run to run")
    p.add_argument("--master", help="Spark master, when not set by spark-submit")
    return p


def _check_lines(classified: DataFrame, table: str, args) -> None:
    """Apply ``--max-bad-share`` and ``--quarantine`` to the lines of one feed."""
    if args.max_bad_share is not None:
        audit = classified.groupBy("feed_file").agg(
            F.count(F.lit(1)).alias("lines"), F.count_if(F.col("kind") == sf.BAD).alias("bad_n"))
        fd.enforce_bad_share(audit, args.max_bad_share)
    if args.quarantine:
        sf.rejects(classified).write.mode("append").parquet(f"{args.quarantine.rstrip('/')}/{table}")


def _strict(args) -> bool:
    """Malformed lines fail the run unless they are set aside or a share of them is allowed."""
    return not args.quarantine and args.max_bad_share is None


def _typed_input(feed: DataFrame, layout, table: str, args) -> DataFrame:
    classified = sf.classify_lines(feed, layout)
    _check_lines(classified, table, args)
    rows = sf.checked_rows(classified) if _strict(args) else sf.good_rows(classified)
    return rows.select(*[name for name, _ in layout.columns])


def _trip_lines(spark: SparkSession, args, numbered: bool = False) -> DataFrame:
    lines = sf.read_delivered_files(spark, args.trips_csv, numbered)
    if args.trip_header:
        layout = replace(TRIP_LINE, header_marker=args.trip_header.lower())
        lines = lines.where(~F.coalesce(sf.is_header_line("line", layout), F.lit(False)))
    return lines


def build_catalog(spark: SparkSession, args) -> Catalog:
    overrides: dict[str, DataFrame] = {}
    if args.flights_csv:
        overrides["flight_feed"] = sf.read_delivered_files(spark, args.flights_csv, numbered=True)
        overrides["flight_records"] = _typed_input(sf.read_delivered_files(spark, args.flights_csv), FLIGHT_LINE, "flight_records", args)
    if args.trips_csv:
        overrides["trip_feed"] = _trip_lines(spark, args, numbered=True)
        overrides["bike_trips"] = _typed_input(_trip_lines(spark, args), TRIP_LINE, "bike_trips", args)
    if args.station_lists_csv:
        overrides["station_lists"] = sf.read_delivered_files(spark, args.station_lists_csv, numbered=True)
        _check_lines(sf.classify_lines(overrides["station_lists"], STATION_LINE), "station_lists", args)
    if args.carriers_csv:
        overrides["carrier_codes"] = read_lookup_file(spark, args.carriers_csv, ["carrier", "carrier_name"])
    if args.reasons_csv:
        overrides["cancel_reasons"] = read_lookup_file(spark, args.reasons_csv, ["cancel_code", "reason"])
    if args.stations_csv:
        overrides["bike_stations"] = read_lookup_file(
            spark, args.stations_csv, ["station_id", "name", "lat", "long", "dock_count", "city", "installation"],
            types={"station_id": "int", "lat": "double", "long": "double", "dock_count": "int"})
    return Catalog(args.tables, overrides)


def _write(df: DataFrame, path: str, name: str, fmt: str | None, append: bool = False) -> None:
    if df.columns == ["line"] and fmt != "parquet" and not append:  # a report already laid out
        df.write.mode("errorifexists").text(path)
    elif (fmt or ("parquet" if append or name not in rp.LAYOUTS else "report")) == "report":
        if append:
            raise SystemExit("reports are never appended to; write them to a new path")
        rp.write_report(df, path, name)
    else:
        df.write.mode("append" if append else "errorifexists").parquet(path)


def run(spark: SparkSession, args) -> None:
    name = args.name
    if name in PUBLISHERS:
        if not args.output:
            raise SystemExit("--output is required")
        pb.refuse_existing(spark, args.output)
        if name == "publish_trip_reports":
            args.trip_header = args.trip_header or "id"
    catalog = build_catalog(spark, args)
    if name in CARRIER_JOINS:
        unknown = fl.unknown_carriers(catalog.table(spark, "flight_records"), catalog.table(spark, "carrier_codes"))
        for row in unknown.collect():
            print(f"unknown carrier code {row.carrier!r}: {row.n} flights", file=sys.stderr)
    if name == "upsert_trip_corrections" and args.target:
        versions = fd.trip_versions(catalog.table(spark, "trip_feed"))
        version = fd.merge_into_trips_table(spark, args.target, versions)
        print(f"trips table {args.target} is now at version {version}", file=sys.stderr)
        return
    if name in FEED_CHECKS and FEED_CHECKS[name][0] not in catalog.overrides:
        table, layout = FEED_CHECKS[name]
        _check_lines(sf.classify_lines(catalog.table(spark, table), layout), table, args)
    if name in PUBLISHERS:
        pb.write_reports(PUBLISHERS[name](spark, catalog, _strict(args)), args.output)
        return
    if name in CHAINS:
        first, step = CHAINS[name]
        if not args.intermediate:
            raise SystemExit(f"{name} needs --intermediate for its {first} result")
        _write(getattr(jobs, first)(spark, catalog), args.intermediate, first, "report")
        result = step(rp.read_report(spark, args.intermediate, first))
    else:
        if not hasattr(jobs, name):
            raise SystemExit(f"unknown analysis {name}")
        if args.state and not name.startswith(("streaming_", "resume_")):
            raise SystemExit(f"{name} keeps no --state")
        kept = {"state": args.state} if args.state else {}
        if name == "load_flight_partitions" and args.target:
            kept = {"target": args.target}
        result = getattr(jobs, name)(spark, catalog, **kept)
    if name == "flights_per_month_city" and args.bins:
        for row in rp.write_binned(result, args.bins, "month", name).orderBy("month").collect():
            print(f"bin month={row.month}: {row.n} rows", file=sys.stderr)
    if not args.output:
        raise SystemExit("--output is required")
    if name == "compact_flight_extracts" and args.files:
        fd.write_compacted(result, args.output, args.files, "parquet" if args.format == "parquet" else "text")
        return
    _write(result, args.output, name, args.format, args.append)


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = build_session(master=args.master)
    try:
        run(spark, args)
    finally:
        spark.stop()
