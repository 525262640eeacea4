"""The line splitter and the trip time parser on many random inputs, against Python's csv
module and calendar. Inputs are generated here with a fixed seed."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random

from pyspark.sql import functions as F

from wayfare.functions.columns import csv_fields, parse_mdy_hm

ALPHABET = ['a', 'Z', '0', ' ', ',', '"', ':', '-', 'é', 'ñ', '\t']


def random_field(rng: random.Random) -> str:
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 8)))


def test_split_matches_csv_module(spark):
    rng = random.Random(20240601)
    rows, want = [], []
    for _ in range(400):
        fields = [random_field(rng) for _ in range(rng.randint(1, 12))]
        out = io.StringIO()
        csv.writer(out, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]), lineterminator="").writerow(fields)
        line = out.getvalue()
        if line == "":
            continue
        rows.append((len(rows), line))
        want.append([f if f != "" else None for f in next(csv.reader([line]))])
    got = dict((r.i, r.f) for r in spark.createDataFrame(rows, "i int, line string")
               .select("i", csv_fields("line").alias("f")).collect())
    for i, expected in enumerate(want):
        assert got[i] == expected, rows[i][1]


def test_trip_times_match_calendar(spark):
    rng = random.Random(7)
    rows, want = [], []
    for i in range(400):
        m, d, y = rng.randint(0, 14), rng.randint(0, 32), rng.choice([2020, 2021, 2022, 2023])
        h, mi = rng.randint(0, 26), rng.randint(0, 61)
        text = f"{m}/{d}/{y} {h}:{mi:02d}" if rng.random() < 0.9 else f"{m:02d}/{d}/{y} {h:02d}:{mi}"
        try:
            value = dt.datetime(y, m, d, h, mi)
        except ValueError:
            value = None
        if len(text.split(":")[1]) != 2:  # the minute must be written with two digits
            value = None
        rows.append((i, text))
        want.append(value)
    got = {r.i: r.t for r in spark.createDataFrame(rows, "i int, text string")
           .select("i", parse_mdy_hm(F.col("text")).alias("t")).collect()}
    for i, expected in enumerate(want):
        assert got[i] == expected, rows[i][1]


def test_fields_of_any_length(spark):
    """A made-up quoted field of 100,000 characters with commas and doubled quotes."""
    field = 'ab,""' * 20_000
    line = spark.createDataFrame([(f'1,"{field}",x',)], "line string")
    assert line.select(csv_fields("line").alias("f")).collect()[0].f == ["1", field.replace('""', '"'), "x"]
