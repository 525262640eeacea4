"""Operators and column functions on small rows built here, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wayfare.functions.columns import csv_fields, duration_band, label_equality, parse_field, season_of_month
from wayfare.operators.aggregates import argmin_by, latest_per_key, lower_median_by, mean_count_per_period
from wayfare.operators.filters import drop_header_rows, require_all, require_any
from wayfare.operators.joins import join_inner, lookup_left, lookup_strict
from wayfare.operators.ranking import top_k, top_k_distinct_scores, top_k_per_group
from wayfare.operators.sets import drop_exact_repeats, union_extracts


def test_csv_fields(spark):
    lines = ['a,"b,c",,"d""e",', '"",x', ',lead', '"open,quote', 'plain']
    got = [r[0] for r in spark.createDataFrame([(x,) for x in lines], "line string")
           .select(csv_fields("line")).collect()]
    assert got == [["a", "b,c", None, 'd"e', None], [None, "x"], [None, "lead"], ['"open', "quote"], ["plain"]]


@pytest.mark.parametrize("kind,text,want", [
    ("int", "12", 12), ("int", "-7", -7), ("int", "12.00", None), ("int", " 12", None), ("int", "99999999999", None),
    ("bigint", "99999999999", 99999999999), ("double", "2.50", 2.5), ("double", "n/a", None), ("double", "NaN", None),
    ("double", "-5.", -5.0), ("date", "2021-02-28", dt.date(2021, 2, 28)), ("date", "2021-02-30", None),
    ("date", "21-2-3", None),
])
def test_parse_field(spark, kind, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(parse_field(F.col("t"), kind, "iso_date")).first()[0]
    assert got == want


@pytest.mark.parametrize("text,want", [
    ("3/9/2022 2:30", dt.datetime(2022, 3, 9, 2, 30)), ("12/31/2021 23:59", dt.datetime(2021, 12, 31, 23, 59)),
    ("2/30/2022 8:05", None), ("13/4/2022 25:10", None), ("1/1/2022 24:00", None), ("1/1/2022 8:5", None),
    ("01/02/2022 08:05", dt.datetime(2022, 1, 2, 8, 5)),
])
def test_parse_trip_time(spark, text, want):
    got = spark.createDataFrame([(text,)], "t string").select(
        parse_field(F.col("t"), "timestamp_ntz", "mdy_hm")).first()[0]
    assert got == want


def test_range_labels(spark):
    df = spark.createDataFrame([(m,) for m in [None, 0, 1, 4, 5, 8, 9, 12, 13]], "m int")
    assert [r[0] for r in df.select(season_of_month("m")).collect()] == [
        None, None, "Spring", "Spring", "Summer", "Summer", "Fall", "Fall", None]
    df = spark.createDataFrame([(s,) for s in [None, -5, 0, 3600, 3601, 32400, 32401]], "s int")
    assert [r[0] for r in df.select(duration_band("s")).collect()] == [
        None, "0-1 Hr", "0-1 Hr", "0-1 Hr", "1-3 Hrs", "6-9 Hrs", "More than 9 hrs"]
    df = spark.createDataFrame([(1, 1), (1, 2), (None, 2)], "a int, b int")
    assert [r[0] for r in df.select(label_equality("a", "b", "same", "diff")).collect()] == ["same", "diff", None]


def test_filters(spark):
    df = spark.createDataFrame([("a", None), (None, None), (None, "b"), ("YEAR", "x"), (" year ", "y")],
                               "f string, g string")
    assert require_all(df, ["f", "g"]).count() == 2
    assert require_any(df, ["f", "g"]).count() == 4
    assert sorted(map(tuple, drop_header_rows(df, "f", "year").collect()), key=repr) == sorted(
        [("a", None), (None, None), (None, "b")], key=repr)


def test_lookups_and_joins(spark):
    facts = spark.createDataFrame([("x", 1), ("y", 2), ("z", 3)], "k string, v int")
    dim = spark.createDataFrame([("x", "X"), ("y", "")], "k string, name string")
    left = {r.k: r.name for r in lookup_left(facts, dim, "k").collect()}
    assert left == {"x": "X", "y": "", "z": None}
    with pytest.raises(Exception, match="unknown key: z"):
        lookup_strict(facts, dim, "k").select("v").collect()
    many = spark.createDataFrame([("x", "r1"), ("x", "r2")], "k string, reason string")
    assert join_inner(facts, many, "k").count() == 2


def test_aggregates(spark):
    df = spark.createDataFrame([("a", 1, 30.0, "Z"), ("a", 1, 30.0, "B"), ("a", 2, 10.0, "Q"), ("b", 1, None, "C")],
                               "g string, p int, m double, c string")
    best = {r.g: (r.c, r.m) for r in argmin_by(df.where("m is not null"), ["g"], "m", ["c"]).collect()}
    assert best == {"a": ("Q", 10.0)}
    counts = spark.createDataFrame([("a", 1, 3), ("a", 2, 4), ("b", 7, 1)], "g string, p int, n bigint")
    assert {r.g: r.avg_n for r in mean_count_per_period(counts, ["g"]).collect()} == {"a": 3, "b": 1}
    lines = spark.createDataFrame([("k", 1, "old"), ("k", 3, "new"), ("k", 2, "mid"), ("j", 1, "")],
                                  "key string, line_no int, value string")
    assert {r.key: r.value for r in latest_per_key(lines, ["key"], ["line_no"], ["value"]).collect()} == {
        "k": "new", "j": ""}


def test_lower_median(spark):
    rows = [("a", v) for v in [5, 1, 3, 3]] + [("b", 7)] + [("c", v) for v in [2, 9, 4]]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: (r.n, r.median) for r in lower_median_by(df, ["g"], "v").collect()}
    assert got == {"a": (4, 3), "b": (1, 7), "c": (3, 4)}


def test_rankings(spark):
    df = spark.createDataFrame([("a", 5), ("b", 5), (None, 5), ("c", 3), ("d", 1)], "label string, score int")
    order = [F.col("score").desc(), F.col("label").asc_nulls_first()]
    assert [tuple(r) for r in top_k(df, order, 3).collect()] == [(1, None, 5), (2, "a", 5), (3, "b", 5)]
    one = [tuple(r) for r in top_k_distinct_scores(df, "score", ["label"], 5).collect()]
    assert one == [(1, None, 5), (2, "c", 3), (3, "d", 1)]
    grouped = spark.createDataFrame([(1, "x", 2), (1, "y", 2), (1, "z", 1), (2, "x", 9)], "m int, c string, n int")
    got = sorted(tuple(r) for r in top_k_per_group(grouped, ["m"], [F.col("n").desc(), F.col("c")], 2)
                 .select("m", "rank", "c").collect())
    assert got == [(1, 1, "x"), (1, 2, "y"), (2, 1, "x")]


def test_union_and_repeats(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x"), (None, None)], "k int, v string")
    b = spark.createDataFrame([("x", 1), (None, None)], "v string, k int")
    both = union_extracts(a, b)
    assert both.count() == 5
    assert sorted(map(tuple, drop_exact_repeats(both).collect()), key=repr) == sorted([(1, "x"), (None, None)], key=repr)
    with pytest.raises(ValueError):
        union_extracts()


def _trips(spark, rows):
    cols = "trip_id bigint, start_ts timestamp_ntz, start_terminal int, end_terminal int, bike_id int"
    return spark.createDataFrame(rows, cols)


def test_relocations_across_midnight(spark):
    from wayfare.plans.trips import bike_relocations
    t = dt.datetime
    rows = [
        (1, t(2022, 1, 1, 23, 50), 1, 2, 7),   # ends at 2
        (2, t(2022, 1, 2, 0, 10), 3, 3, 7),    # starts at 3 after midnight: moved
        (3, t(2022, 1, 2, 8, 0), 3, None, 7),  # starts where the last ended: stayed
        (4, t(2022, 1, 3, 9, 0), 5, 1, 7),     # previous end unknown: not a move
        (6, t(2022, 1, 3, 9, 30), 1, 1, 7),    # tie on start time with trip 5, ordered by id
        (5, t(2022, 1, 3, 9, 30), 2, 1, 7),    # after trip 4 (end 1): moved
        (5, t(2022, 1, 3, 9, 30), 2, 1, 7),    # a copy of trip 5 counts once
        (9, None, 4, 4, 7),                    # no start time: left out
        (8, t(2022, 1, 5, 6, 0), 1, 1, 8),
    ]
    got = {r.bike_id: (r.trips, r.relocations) for r in bike_relocations(_trips(spark, rows)).collect()}
    assert got == {7: (6, 2), 8: (1, 0)}


def test_sessions_gap_rule(spark):
    from wayfare.streaming.sessions import bike_sessions
    t = dt.datetime
    starts = [t(2022, 1, 1, 23, 40), t(2022, 1, 2, 0, 5), t(2022, 1, 2, 0, 34, 59), t(2022, 1, 2, 1, 4, 59),
              t(2022, 1, 2, 1, 4, 59), t(2022, 1, 2, 3, 0)]
    rows = [(i, s, 1, 1, 3) for i, s in enumerate(starts)]
    got = sorted(tuple(r) for r in bike_sessions(_trips(spark, rows)).collect())
    # Gaps of 25 min and 29:59 keep a session (across midnight); exactly 30:00 starts a new one.
    assert got == [
        (3, t(2022, 1, 1, 23, 40), t(2022, 1, 2, 1, 4, 59), 3),
        (3, t(2022, 1, 2, 1, 4, 59), t(2022, 1, 2, 1, 34, 59), 2),
        (3, t(2022, 1, 2, 3, 0), t(2022, 1, 2, 3, 30), 1),
    ]


def test_mean_count_is_exact_beyond_double_precision(spark):
    from wayfare.operators.aggregates import mean_count_per_period
    n = 2 ** 53 + 1
    counts = spark.createDataFrame([("a", n), ("b", n), ("b", n + 1)], "k string, n long")
    assert {r.k: r.avg_n for r in mean_count_per_period(counts, ["k"]).collect()} == {"a": n, "b": n}


def test_large_bin_is_written_to_several_files(spark, tmp_out):
    import glob
    from wayfare.sinks.reports import write_binned
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100KB")
    try:
        rows = spark.range(0, 200_000, 1, 8).selectExpr("if(id % 50 = 0, id div 50 % 4, 9) AS bin", "uuid() AS text")
        got = {r.bin: r.n for r in write_binned(rows, f"{tmp_out}/bins", "bin").collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {0: 1000, 1: 1000, 2: 1000, 3: 1000, 9: 196_000}
    assert len(glob.glob(f"{tmp_out}/bins/bin=9/*.parquet")) > 1
