"""All reports of a delivery in one run. The delivered lines are made up for the test."""

from __future__ import annotations

import os

import pytest
from support import data_dir

from wayfare import cli, jobs
from wayfare.sinks.reports import report_lines
from wayfare.sources.tables import Catalog

TRIPS = ["ID,Duration,Start Date,Start Station,Start Terminal,End Date,End Station,End Terminal,Bike #,Subscriber Type,Zip Code",
         "1,3600,8/29/2013 8:05,Elm,1,8/29/2013 9:05,Elm,1,5,Subscriber,",
         "2,3601,8/1/2014 8:59,Elm,1,,,2,5,Subscriber,",
         "2,3601,8/1/2014 8:59,Elm,1,,,2,5,Subscriber,",
         "3,10800,12/2/2014 17:00,Oak,2,,,2,6,Customer,"]
STATIONS = "1,Elm,0,0,9,Northtown,1/1/2013\n"


def read(path):
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    return [line for f in files for line in open(os.path.join(path, f), encoding="utf-8").read().splitlines()]


def publish(spark, *argv):
    cli.run(spark, cli._parser().parse_args(list(argv)))


def test_trip_reports_from_files(spark, tmp_path):
    landing, out = tmp_path / "landing", tmp_path / "out"
    landing.mkdir()
    (landing / "a.csv").write_text("\n".join(TRIPS[:3]) + "\n")
    (landing / "b.csv").write_text("\n".join([TRIPS[0].lower()] + TRIPS[3:]) + "\n")
    (tmp_path / "stations.csv").write_text(STATIONS)
    argv = ["publish_trip_reports", "--trips-csv", str(landing), "--stations-csv", str(tmp_path / "stations.csv")]
    publish(spark, *argv, "--output", str(out))
    assert sorted(os.listdir(out)) == sorted([
        "avg_trips_per_calendar_month", "same_station_split", "trip_duration_bands", "trips_per_station",
        "trips_per_year_rider_type", "station_hourly_traffic", "trips_per_station_city", "peak_hours"])
    assert read(out / "avg_trips_per_calendar_month") == ["12\t1", "8 \t1"]
    assert read(out / "trips_per_station_city") == ["Elm Northtown\t2", "Oak null\t1"]
    assert read(out / "station_hourly_traffic") == ["Elm   1   8\t2", "Oak   2   17\t1"]
    assert read(out / "peak_hours") == ["2 8", "1 17"]
    with pytest.raises(FileExistsError):
        publish(spark, *argv, "--output", str(out))
    (landing / "c.csv").write_text("4,not a number,8/1/2014 8:59,Elm,1,,,2,5,Subscriber,\n")
    with pytest.raises(Exception, match="malformed line"):
        publish(spark, *argv, "--output", str(tmp_path / "strict"))
    assert not (tmp_path / "strict").exists()
    publish(spark, *argv, "--output", str(tmp_path / "lenient"), "--quarantine", str(tmp_path / "bad"))
    assert read(tmp_path / "lenient" / "peak_hours") == ["2 8", "1 17"]
    assert [r.reason for r in spark.read.parquet(str(tmp_path / "bad" / "bike_trips")).collect()] == ["bad_value"]


def test_flight_reports_from_tables(spark, tmp_path):
    root, out = data_dir("sf0.001"), str(tmp_path / "out")
    publish(spark, "publish_flight_reports", "--tables", root, "--output", out, "--quarantine", str(tmp_path / "bad"))
    months = [d for d in os.listdir(f"{out}/flights_per_month_city") if d.startswith("month=")]
    flights = jobs.ingest_flight_feed(spark, root).drop("line_id").distinct()
    assert len(months) == flights.select("month").distinct().count()
    ranked = read(f"{out}/longest_routes")
    assert ranked == sorted(ranked, key=lambda line: -float(line.split(" ")[-2])) and len(ranked) == 20

    same = Catalog(root, {"flight_records": flights})
    lines = [tuple(r) for r in jobs.publish_flight_reports(spark, root).collect()]
    for name in ["flights_per_carrier_keep_unknown", "fastest_carrier_per_route_month", "avg_monthly_delays_per_airport",
                 "flights_per_month_city", "top_destination_cities", "flights_per_season", "longest_routes",
                 "cancelled_flights_with_reason"]:
        expected = [r.line for r in report_lines(getattr(jobs, name)(spark, same), name).collect()]
        assert sorted(line for report, line in lines if report == name) == sorted(expected), name
