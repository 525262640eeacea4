"""Feed parsing against a line-by-line parser built on Python's csv module."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pyarrow.parquet as pq
import pytest

from support import data_dir
from wayfare import jobs
from wayfare.schemas import FLIGHT_LINE, TRIP_LINE

INT = re.compile(r"^[+-]?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$")
MDY = re.compile(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})$")
LIMITS = {"int": 2**31, "bigint": 2**63}


def parse(text, kind):
    """(ok, value) for one field, by the feed rules."""
    if text is None or kind == "string":
        return True, text
    if kind in LIMITS:
        if not INT.match(text) or not -LIMITS[kind] <= int(text) < LIMITS[kind]:
            return False, None
        return True, int(text)
    if kind == "double":
        return (True, float(text)) if DEC.match(text) else (False, None)
    try:
        if kind == "date":
            m = ISO.match(text)
            return (True, dt.date(int(m[1]), int(m[2]), int(m[3]))) if m else (False, None)
        m = MDY.match(text)
        return (True, dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5]))) if m else (False, None)
    except ValueError:
        return False, None


def expected(line, layout):
    fields = [f if f != "" else None for f in next(csv.reader([line]))]
    if fields and fields[0] is not None and fields[0].strip().lower() == layout.header_marker:
        return "header", None
    if len(fields) < layout.width:
        return "too_few_fields", None
    parsed = [parse(f, kind) for f, (_, kind) in zip(fields, layout.columns)]
    if not all(ok for ok, _ in parsed):
        return "bad_value", None
    return "good", tuple(v for _, v in parsed)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("table,layout,ingest,quarantine", [
    ("flight_feed", FLIGHT_LINE, "ingest_flight_feed", "quarantine_flight_lines"),
    ("trip_feed", TRIP_LINE, "ingest_trip_feed", "quarantine_trip_lines"),
])
def test_feed_matches_line_parser(spark, folder, table, layout, ingest, quarantine):
    root = data_dir(folder)
    feed = pq.read_table(f"{root}/{table}.parquet").to_pylist()
    want = {r["line_id"]: expected(r["line"], layout) for r in feed}
    good = {r["line_id"]: r for r in getattr(jobs, ingest)(spark, root).collect()}
    bad = {r["line_id"]: r.reason for r in getattr(jobs, quarantine)(spark, root).collect()}
    names = [n for n, _ in layout.columns]
    for line_id, (kind, values) in want.items():
        if kind == "good":
            assert line_id in good and line_id not in bad
            assert tuple(good[line_id][n] for n in names) == values, line_id
        elif kind == "header":
            assert line_id not in good and line_id not in bad
        else:
            assert bad.get(line_id) == kind and line_id not in good
    assert set(good) | set(bad) <= set(want)


def test_trip_times_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = (spark.createDataFrame([(1, "f", 1, dt.datetime(2022, 4, 1), "1,60,3/13/2022 2:30,A,1,3/13/2022 2:40,B,2,9,Subscriber,1")],
                                     "line_id bigint, feed_file string, line_no int, received_at timestamp_ntz, line string"))
        from wayfare.sources.feeds import ingest_trip_lines
        got = ingest_trip_lines(row).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got.start_ts == dt.datetime(2022, 3, 13, 2, 30)
