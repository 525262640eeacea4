"""Audit, compaction, correction and unknown-code jobs against plain Python over the same lines."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from support import data_dir
from test_feeds import expected
from wayfare import jobs
from wayfare.plans import feeds as fd
from wayfare.schemas import FLIGHT_LINE, TRIP_LINE
from wayfare.sources.tables import read_table

FOLDERS = ["sf0.001", "odd"]
TRIP_NAMES = [n for n, _ in TRIP_LINE.columns]


def lines(folder, table):
    return pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist()


@pytest.mark.parametrize("folder", FOLDERS)
def test_flight_feed_file_audit(spark, folder):
    feed = sorted(lines(folder, "flight_feed"), key=lambda r: (r["received_at"], r["feed_file"], r["line_no"]))
    seen, want = set(), defaultdict(lambda: {"lines": 0, "headers": 0, "good_n": 0, "bad_n": 0, "repeat_n": 0,
                                             "received_at": None})
    for r in feed:
        w = want[r["feed_file"]]
        kind, _ = expected(r["line"], FLIGHT_LINE)
        w["lines"] += 1
        w["received_at"] = max(filter(None, [w["received_at"], r["received_at"]]))
        if kind == "header":
            w["headers"] += 1
            continue
        w["good_n" if kind == "good" else "bad_n"] += 1
        if r["line"] in seen:
            w["repeat_n"] += 1
        seen.add(r["line"])
    got = {r.feed_file: r.asDict() for r in jobs.flight_feed_file_audit(spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    for f, w in want.items():
        assert {k: got[f][k] for k in w} == w


def _trip_versions(folder):
    out = []
    for r in lines(folder, "trip_feed"):
        kind, values = expected(r["line"], TRIP_LINE)
        if kind == "good" and values[0] is not None:
            out.append(((r["received_at"], r["feed_file"], r["line_no"]), values))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_upsert_keeps_latest_version(spark, folder):
    latest = {}
    for order, values in _trip_versions(folder):
        if values[0] not in latest or order > latest[values[0]][0]:
            latest[values[0]] = (order, values)
    got = sorted(tuple(r) for r in jobs.upsert_trip_corrections(spark, data_dir(folder)).collect())
    assert got == sorted(v for _, v in latest.values())


def test_merge_is_order_free_and_idempotent(spark):
    feed = read_table(spark, data_dir("odd"), "trip_feed")
    versions = fd.trip_versions(feed)
    files = [r.feed_file for r in feed.select("feed_file").distinct().collect()]
    forward = None
    for f in sorted(files):
        forward = fd.merge_trip_versions(forward, versions.where(versions.feed_file == f))
    backward = None
    for f in sorted(files, reverse=True):
        backward = fd.merge_trip_versions(backward, versions.where(versions.feed_file == f))
    again = fd.merge_trip_versions(forward, versions)
    key = sorted
    assert key(map(tuple, forward.collect())) == key(map(tuple, backward.collect())) == key(map(tuple, again.collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trip_correction_audit(spark, folder):
    per = defaultdict(list)
    for order, values in _trip_versions(folder):
        per[values[0]].append((order[0], values))
    want = {t: (len(v), min(x for x, _ in v), max(x for x, _ in v), len({vals for _, vals in v}) > 1)
            for t, v in per.items() if len(v) >= 2}
    got = {r.trip_id: (r.deliveries, r.first_received, r.last_received, r.changed)
           for r in jobs.trip_correction_audit(spark, data_dir(folder)).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_unknown_carrier_codes(spark, folder):
    known = {r["carrier"] for r in lines(folder, "carrier_codes") if r["line_no"] != 1}
    counts = Counter()
    for r in lines(folder, "flight_feed"):
        kind, values = expected(r["line"], FLIGHT_LINE)
        if kind == "good" and values[6] is not None and values[6] not in known:
            counts[values[6]] += 1
    got = {r.carrier: r.n for r in jobs.unknown_carrier_codes(spark, data_dir(folder)).collect()}
    assert got == dict(counts)


def test_compacted_files(spark, tmp_out):
    root = data_dir("odd")
    want = sorted((r["line_id"], r["line"]) for r in lines("odd", "flight_feed")
                  if expected(r["line"], FLIGHT_LINE)[0] != "header")
    compacted = jobs.compact_flight_extracts(spark, root)
    out = os.path.join(tmp_out, "compacted")
    fd.write_compacted(compacted, out, 3)
    assert len([f for f in os.listdir(out) if f.endswith(".parquet")]) == 3
    back = spark.read.parquet(out)
    assert sorted((r.line_id, r.line) for r in back.collect()) == want
    with pytest.raises(Exception):
        fd.write_compacted(compacted, out, 3)


def test_merge_into_versioned_table(spark, tmp_out):
    feed = read_table(spark, data_dir("odd"), "trip_feed")
    versions = fd.trip_versions(feed)
    target = os.path.join(tmp_out, "trips")
    first_files = versions.where(versions.feed_file <= "trips_042_000_00001.csv")
    assert fd.merge_into_trips_table(spark, target, first_files) == 1
    assert fd.merge_into_trips_table(spark, target, versions) == 2
    assert fd.merge_into_trips_table(spark, target, versions) == 3
    v2 = sorted(map(tuple, spark.read.parquet(f"{target}/version=2").collect()))
    v3 = sorted(map(tuple, spark.read.parquet(f"{target}/version=3").collect()))
    assert v2 == v3
    latest = spark.read.parquet(f"{target}/version=3").select(*fd.TRIP_FIELDS)
    assert sorted(map(tuple, latest.collect())) == sorted(
        map(tuple, jobs.upsert_trip_corrections(spark, data_dir("odd")).collect()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_trip_feed_file_audit(spark, folder):
    feed = sorted(lines(folder, "trip_feed"), key=lambda r: (r["received_at"], r["feed_file"], r["line_no"]))
    first, want = {}, defaultdict(lambda: {"lines": 0, "headers": 0, "good_n": 0, "bad_n": 0, "redelivered_n": 0,
                                           "corrected_n": 0})
    for r in feed:
        w = want[r["feed_file"]]
        kind, values = expected(r["line"], TRIP_LINE)
        w["lines"] += 1
        if kind == "header":
            w["headers"] += 1
            continue
        if kind != "good":
            w["bad_n"] += 1
            continue
        w["good_n"] += 1
        if values[0] is None:
            continue
        if values[0] in first:
            w["redelivered_n"] += 1
            w["corrected_n"] += values != first[values[0]]
        else:
            first[values[0]] = values
    got = {r.feed_file: r.asDict() for r in jobs.trip_feed_file_audit(spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    for f, w in want.items():
        assert {k: got[f][k] for k in w} == w
