"""The command line over small delivered CSV files, against answers worked out by hand.

All rows here are made up for the test. Files carry a header first and another,
in lower case, in the middle; durations sit on band edges; one city holds a comma.
"""

from __future__ import annotations

import os

import pytest

from wayfare import cli, jobs


def flight_line(year, month, carrier, origin, dest, city, delay, code, minutes):
    fields = [""] * 31
    fields[0], fields[2], fields[6], fields[9], fields[13] = str(year), str(month), carrier, origin, dest
    fields[14] = f'"{city}"' if city else ""
    fields[19], fields[27], fields[30] = delay, code, minutes
    return ",".join(fields) + ","


FLIGHTS = [
    (2016, 1, "X1", "AAA", "BBB", "Bee, ST", "5.00", "", "100.00"),
    (2016, 1, "X2", "AAA", "BBB", "Bee, ST", "1.00", "", "90.00"),
    (2016, 1, "X3", "AAA", "BBB", "Bee, ST", "0.00", "", "90.00"),
    (2016, 4, "X1", "AAA", "BBB", "Bee, ST", "7.00", "", "300.00"),
    (2016, 5, "X3", "BBB", "CCC", "Sea, ST", "0.00", "", "300.00"),
    (2016, 8, "X1", "BBB", "CCC", "Sea, ST", "", "A", ""),
    (2016, 9, "X2", "", "CCC", "Sea, ST", "", "B", ""),
    (2016, 12, "X2", "", "", "", "", "A", ""),
    (2016, 13, "X3", "CCC", "AAA", "Ay, ST", "", "E", ""),
]
FLIGHT_HEADER = ",".join(f'"{h}"' for h in ["YEAR", "QUARTER", "MONTH"] + [f"F{i}" for i in range(3, 31)]) + ","

TRIPS = [
    "1,3600,8/29/2013 8:05,Elm,1,,,1,,Subscriber,",
    "2,3601,8/1/2014 8:59,Elm,1,,,2,,Subscriber,",
    "3,10800,8/2/2014 17:00,Elm,1,,,2,,Customer,",
    "4,21600,12/31/2014 17:30,Oak,2,,,2,,Subscriber,",
    "5,32400,3/9/2014 2:30,Oak St,2,,,1,,Customer,",
    "6,32401,12/1/2015 0:00,Oak,2,,,1,,Subscriber,",
]
TRIP_HEADER = "Trip ID,Duration,Start Date,Start Station,Start Terminal,End Date,End Station,End Terminal,Bike #,Subscriber Type,Zip Code"


@pytest.fixture(scope="module")
def delivered(tmp_path_factory):
    d = tmp_path_factory.mktemp("delivered")
    lines = [flight_line(*r) for r in FLIGHTS]
    (d / "flights").mkdir()
    (d / "flights" / "ontime_1.csv").write_text("\n".join([FLIGHT_HEADER] + lines[:4]) + "\n")
    (d / "flights" / "ontime_2.csv").write_text(
        "\n".join([FLIGHT_HEADER, lines[4], FLIGHT_HEADER.lower()] + lines[5:]) + "\n")
    (d / "trips.csv").write_text("\n".join([TRIP_HEADER] + TRIPS[:3] + [TRIP_HEADER.upper()] + TRIPS[3:]) + "\n")
    (d / "carriers.csv").write_text("Code,Description\nX1,Alpha Air\nX2,Beta Air\nX3,Beta Air\n")
    (d / "reasons.csv").write_text("Code,Description\nA,Crew\nB,Storm\nB,Fog\nE,Other\n")
    (d / "stations.csv").write_text("1,Elm,0,0,9,Northtown,1/1/2013\n2,Oak,0,0,9,Southtown,1/1/2013\n"
                                    "3,Pine,0,0,9,Northtown,1/1/2013\n")
    return d


def catalog(spark, d):
    args = cli._parser().parse_args([
        "x", "--output", "unused", "--flights-csv", str(d / "flights"), "--trips-csv", str(d / "trips.csv"),
        "--carriers-csv", str(d / "carriers.csv"), "--reasons-csv", str(d / "reasons.csv"),
        "--stations-csv", str(d / "stations.csv")])
    return cli.build_catalog(spark, args)


EXPECTED = {
    "flights_per_carrier": [("Alpha Air", 3), ("Beta Air", 6)],
    "fastest_carrier_per_route_month": [("AAA", "BBB", 1, "X2", 90.0), ("AAA", "BBB", 4, "X1", 300.0),
                                        ("BBB", "CCC", 5, "X3", 300.0)],
    "delays_per_airport_month": [("AAA", 1, 2), ("AAA", 4, 1)],
    "avg_monthly_delays_per_airport": [("AAA", 1)],
    "flights_per_month_city": [(1, "Bee, ST", 3), (4, "Bee, ST", 1), (5, "Sea, ST", 1), (8, "Sea, ST", 1),
                               (9, "Sea, ST", 1), (13, "Ay, ST", 1)],
    "top_destination_cities": [(1, "Bee, ST", 3), (2, "Ay, ST", 1), (3, "Sea, ST", 1)],
    "flights_per_season": [("Spring", 4), ("Summer", 2), ("Fall", 2)],
    "longest_routes": [(1, "AAA", "BBB", 300.0), (2, "BBB", "CCC", 300.0)],
    "longest_routes_distinct_scores": [(1, "AAA", "BBB", 300.0)],
    "cancelled_flights_with_reason": [("BBB", "CCC", "Crew"), (None, "CCC", "Storm"), (None, "CCC", "Fog")],
    "trips_per_year_month": [(2013, 8, 1), (2014, 3, 1), (2014, 8, 2), (2014, 12, 1), (2015, 12, 1)],
    "avg_trips_per_calendar_month": [(3, 1), (8, 1), (12, 1)],
    "same_station_split": [("Same Station", 2), ("Different Stations", 4)],
    "trips_per_year_rider_type": [(2013, "Subscriber", 1), (2014, "Subscriber", 2), (2014, "Customer", 2),
                                  (2015, "Subscriber", 1)],
    "station_hourly_traffic": [("Elm", 1, 8, 2), ("Elm", 1, 17, 1), ("Oak", 2, 0, 1), ("Oak", 2, 17, 1),
                               ("Oak St", 2, 2, 1)],
    "trip_duration_bands": [("0-1 Hr", 1), ("1-3 Hrs", 2), ("3-6 Hrs", 1), ("6-9 Hrs", 1), ("More than 9 hrs", 1)],
    "trips_per_station_city": [("Elm", "Northtown", 3), ("Oak", "Southtown", 2), ("Oak St", None, 1)],
    "trips_per_station": [("Elm", 3), ("Oak", 2), ("Oak St", 1)],
    "trips_per_hour": [(0, 1), (2, 1), (8, 2), (17, 2)],
    "peak_hours": [(1, 8, 2), (2, 17, 2), (3, 0, 1), (4, 2, 1)],
}


@pytest.mark.parametrize("name", sorted(EXPECTED))
def test_answers_from_csv(spark, delivered, name):
    got = [tuple(r) for r in getattr(jobs, name)(spark, catalog(spark, delivered)).collect()]
    assert sorted(got, key=repr) == sorted(EXPECTED[name], key=repr)


def test_unknown_carrier_fails(spark, delivered, tmp_path):
    (tmp_path / "carriers.csv").write_text("Code,Description\nX1,Alpha Air\nX2,Beta Air\n")
    cat = catalog(spark, delivered)
    cat.overrides["carrier_codes"] = cli.read_lookup_file(spark, str(tmp_path / "carriers.csv"),
                                                          ["carrier", "carrier_name"])
    with pytest.raises(Exception, match="unknown carrier code"):
        jobs.flights_per_carrier(spark, cat).collect()
    kept = dict(tuple(r) for r in jobs.flights_per_carrier_keep_unknown(spark, cat).collect())
    assert kept == {"Alpha Air": 3, "Beta Air": 3, None: 3}


def test_later_station_line_wins(spark, delivered, tmp_path):
    (tmp_path / "stations.csv").write_text((delivered / "stations.csv").read_text() + "9,Elm,0,0,9,Westtown,1/1/2014\n")
    cat = catalog(spark, delivered)
    cat.overrides["bike_stations"] = cli.read_lookup_file(
        spark, str(tmp_path / "stations.csv"), ["station_id", "name", "lat", "long", "dock_count", "city", "installation"],
        types={"station_id": "int", "lat": "double", "long": "double", "dock_count": "int"})
    got = {r.station: (r.city, r.n) for r in jobs.trips_per_station_city(spark, cat).collect()}
    assert got["Elm"] == ("Westtown", 3)


def test_reports_and_chains(spark, delivered, tmp_path):
    base = ["--flights-csv", str(delivered / "flights"), "--trips-csv", str(delivered / "trips.csv"),
            "--carriers-csv", str(delivered / "carriers.csv")]
    out = tmp_path / "out"
    cli.run(spark, cli._parser().parse_args(["avg_trips_per_calendar_month", *base, "--output", str(out),
                                              "--intermediate", str(tmp_path / "per_year")]))
    assert read_lines(out) == ["12\t1", "3 \t1", "8 \t1"]
    assert read_lines(tmp_path / "per_year") == ["12 2014\t1", "12 2015\t1", "3 2014\t1", "8 2013\t1", "8 2014\t2"]
    cli.run(spark, cli._parser().parse_args(["longest_routes", *base, "--output", str(tmp_path / "lr")]))
    assert read_lines(tmp_path / "lr") == ["AAA--BBB 300.0 minutes", "BBB--CCC 300.0 minutes"]
    cli.run(spark, cli._parser().parse_args(["flights_per_month_city", *base, "--output", str(tmp_path / "mc"),
                                              "--bins", str(tmp_path / "bins")]))
    bins = sorted(f for f in os.listdir(tmp_path / "bins") if f.startswith("month="))
    assert bins == [f"month={m}" for m in (1, 13, 4, 5, 8, 9)]
    assert read_lines(tmp_path / "mc")[0] == "13:Ay, ST\t1"
    with pytest.raises(Exception, match="already exists"):
        cli.run(spark, cli._parser().parse_args(["longest_routes", *base, "--output", str(tmp_path / "lr")]))


def read_lines(folder):
    lines = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            lines += (folder / name).read_text().splitlines()
    return lines


def test_compact_and_positional_read(spark, delivered, tmp_path):
    from wayfare.plans.feeds import compact_files
    from wayfare.schemas import FLIGHT_LINE
    from wayfare.sources.feeds import read_positional_csv
    from wayfare.sources.lookups import read_lookup
    out = tmp_path / "compact"
    compact_files(spark, str(delivered / "flights"), str(out), FLIGHT_LINE, 2)
    lines = read_lines(out)
    assert len(lines) == len(FLIGHTS) and not any(line.lower().startswith('"year"') for line in lines)
    typed = read_positional_csv(spark, str(out), FLIGHT_LINE)
    assert typed.count() == len(FLIGHTS)
    lookup = dict(tuple(r) for r in read_lookup(spark, str(delivered / "reasons.csv"), "code", "reason").collect())
    assert lookup == {"A": "Crew", "B": "Fog", "E": "Other"}


def test_ingest_appends_to_trips_table(spark, tmp_path):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    table = tmp_path / "trips"
    for _ in range(2):
        cli.run(spark, cli._parser().parse_args(["ingest_trip_feed", "--tables", root, "--output", str(table),
                                                  "--append"]))
    once = jobs.ingest_trip_feed(spark, root).count()
    assert spark.read.parquet(str(table)).count() == 2 * once
    with pytest.raises(SystemExit):
        cli.run(spark, cli._parser().parse_args(["trips_per_station", "--tables", root, "--output",
                                                  str(tmp_path / "r"), "--append", "--format", "report"]))


def test_byte_order_mark_before_header(spark, tmp_path):
    from wayfare.schemas import TRIP_LINE
    from wayfare.sources.feeds import read_positional_csv
    (tmp_path / "t.csv").write_text("\ufeff" + TRIP_HEADER + "\n" + TRIPS[0] + "\n", encoding="utf-8")
    rows = read_positional_csv(spark, str(tmp_path / "t.csv"), TRIP_LINE).collect()
    assert [r.trip_id for r in rows] == [1]


def test_quarantine_and_bad_share(spark, tmp_path):
    # A made-up delivery with one line cut short and one with a non-numeric duration.
    (tmp_path / "trips.csv").write_text("\n".join([TRIP_HEADER, TRIPS[0], "7,abc,8/29/2013 8:05,Elm,1,,,1,,Subscriber,",
                                                   "8,60,8/29/2013", TRIPS[1]]) + "\n")
    base = ["trips_per_station", "--trips-csv", str(tmp_path / "trips.csv")]
    cli.run(spark, cli._parser().parse_args(base + ["--output", str(tmp_path / "out"),
                                                    "--quarantine", str(tmp_path / "q")]))
    assert read_lines(tmp_path / "out") == ["Elm\t2"]
    rejected = {r.line: r.reason for r in spark.read.parquet(str(tmp_path / "q" / "bike_trips")).collect()}
    assert rejected == {"7,abc,8/29/2013 8:05,Elm,1,,,1,,Subscriber,": "bad_value", "8,60,8/29/2013": "too_few_fields"}
    with pytest.raises(ValueError, match="malformed lines exceed"):
        cli.run(spark, cli._parser().parse_args(base + ["--output", str(tmp_path / "out2"), "--max-bad-share", "0.3"]))
    cli.run(spark, cli._parser().parse_args(base + ["--output", str(tmp_path / "out3"), "--max-bad-share", "0.5"]))
    with pytest.raises(Exception, match="malformed line in"):
        cli.run(spark, cli._parser().parse_args(base + ["--output", str(tmp_path / "out4")]))


def test_feed_jobs_read_delivered_files(spark, tmp_path):
    # Made-up deliveries: two files of one name in two folders.
    for folder, trip in zip(("jan", "feb"), TRIPS):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "t.csv").write_text(f"{TRIP_HEADER}\n{trip}\n")
    files = ["--trips-csv", str(tmp_path / "jan"), "--trips-csv", str(tmp_path / "feb")]

    def result(name, *options):
        cli.run(spark, cli._parser().parse_args([name, *files, "--output", str(tmp_path / name), *options]))
        return tmp_path / name

    assert spark.read.parquet(str(result("ingest_trip_feed"))).count() == 2
    assert {r.lines for r in spark.read.parquet(str(result("trip_feed_file_audit"))).collect()} == {2}
    assert len(read_lines(result("station_hourly_report_lines"))) > 0


def test_backslash_before_a_quote(spark):
    from wayfare.functions.columns import csv_fields
    line = spark.createDataFrame([(r'1,"say \"a, b\" and ""c""",x\y,"d\\",',)], "line string")
    assert line.select(csv_fields("line", backslash_quotes=True)).collect()[0][0] == ["1", 'say "a, b" and "c"', "x\\y", "d\\", None]


def test_flights_are_stored_once(spark, delivered, tmp_path):
    # Loading the same made-up files again, or one of them first, leaves the same table.
    def load(out, *files):
        options = [x for f in files for x in ("--flights-csv", str(delivered / "flights" / f))]
        cli.run(spark, cli._parser().parse_args(["load_flight_partitions", *options, "--target", str(tmp_path / "table"),
                                                 "--output", str(tmp_path / out)]))
        return {(r.year, r.month): (r.files, r.lines, r.flights) for r in spark.read.parquet(str(tmp_path / out)).collect()}

    assert load("one", "ontime_2.csv") == {(2016, m): (1, 1, 1) for m in (5, 8, 9, 12, 13)}
    both = load("two", "ontime_1.csv", "ontime_2.csv")
    assert both == {(2016, m): (1, 1, 1) for m in (4, 5, 8, 9, 12, 13)} | {(2016, 1): (1, 3, 3)}
    assert load("three", "ontime_1.csv", "ontime_2.csv") == both


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    from wayfare.sources.feeds import read_delivered_files
    for name, n in (("a.csv", 3000), ("b.csv", 10)):
        (tmp_path / name).write_text("".join(f"{i}\n" for i in range(1, n + 1)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        lines = read_delivered_files(spark, str(tmp_path), numbered=True).cache()
        assert lines.count() == 3010 and lines.where("line_no <> line").isEmpty()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_station_lists_from_files(spark, tmp_path):
    (tmp_path / "list.csv").write_text("station_id,name,lat,long,docks,city,since\n1,Elm,1,2,9,Northtown,1/1/2013\n"
                                       "1,Elm,1,2,11,Northtown,1/1/2013\n2,Oak\n")
    cli.run(spark, cli._parser().parse_args(["load_station_history", "--station-lists-csv", str(tmp_path / "list.csv"),
                                             "--output", str(tmp_path / "out"), "--quarantine", str(tmp_path / "q")]))
    assert [(r.station_id, r.dock_count) for r in spark.read.parquet(str(tmp_path / "out")).collect()] == [(1, 11)]
    assert [r.line for r in spark.read.parquet(str(tmp_path / "q" / "station_lists")).collect()] == ["2,Oak"]


def test_malformed_line_fails_a_typed_read_unless_set_aside(spark, tmp_path):
    from wayfare.schemas import TRIP_LINE
    from wayfare.sources.feeds import read_delivered_files, read_positional_csv, split_malformed
    good = "7,60,3/9/2022 2:30,A,1,3/9/2022 2:31,B,2,5,Subscriber,94107"
    (tmp_path / "t.csv").write_text(f"Trip ID,Duration\n{good}\n8,abc,cut short\n")  # the last line is made wrong for the test
    with pytest.raises(Exception, match="malformed line"):
        read_positional_csv(spark, str(tmp_path / "t.csv"), TRIP_LINE).collect()
    typed, rejected = split_malformed(read_delivered_files(spark, str(tmp_path / "t.csv")), TRIP_LINE)
    assert [r.trip_id for r in typed.collect()] == [7] and rejected.count() == 1


def test_trip_files_with_another_header(spark, delivered, tmp_path):
    (tmp_path / "t.csv").write_text("\n".join(["id,duration", *TRIPS, "ID"]) + "\n")
    args = ["x", "--trips-csv", str(tmp_path / "t.csv")]
    with pytest.raises(Exception, match="malformed line"):
        cli.build_catalog(spark, cli._parser().parse_args(args)).table(spark, "bike_trips").collect()
    cat = cli.build_catalog(spark, cli._parser().parse_args([*args, "--trip-header", "id"]))
    assert cat.table(spark, "bike_trips").count() == cat.table(spark, "trip_feed").count() == len(TRIPS)


def test_bike_sessions_of_delivered_trips(spark, delivered):
    from wayfare.streaming.sessions import bike_sessions
    cat = catalog(spark, delivered)
    got = jobs.streaming_bike_sessions(spark, cat).collect()
    assert got and sorted(map(repr, got)) == sorted(map(repr, bike_sessions(cat.table(spark, "bike_trips")).collect()))
    with pytest.raises(ValueError, match="state"):
        jobs.streaming_bike_sessions(spark, cat, "unused")
