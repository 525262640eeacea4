"""Unreturned bikes over streams cut into files, against a plain look-up. All trips are made up."""

from __future__ import annotations

import datetime as dt
import random

from wayfare.streaming.returns import ARRIVAL_SCHEMA, DEPARTURE_SCHEMA, report_unreturned_bikes

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2021, 3, 27, 20)  # clocks change that night in many places


def trips(n, seed):
    rng = random.Random(seed)
    left = sorted((START + HOUR * rng.uniform(0, 60), i) for i in range(n))
    departures = [(i, i % 7, i % 3, t) for t, i in left]
    stay = [HOUR * h for h in (0, 0.5, 12, 13, 30)] + [12 * HOUR + dt.timedelta(microseconds=1), None]
    arrivals = [(i, t + s) for t, i in left if (s := rng.choice(stay)) is not None]
    return departures, sorted(arrivals, key=lambda a: a[1])


def unreturned(departures, arrivals):
    came = dict(arrivals)
    return sorted(d for d in departures if d[0] not in came or came[d[0]] > d[3] + 12 * HOUR)


def test_reports_as_files_come_and_after_restarts(spark, tmp_path):
    departures, arrivals = trips(300, 3)
    folders = [str(tmp_path / "departures"), str(tmp_path / "arrivals")]

    def deliver(first, last):
        for rows, time, schema, folder in [(departures, 3, DEPARTURE_SCHEMA, folders[0]), (arrivals, 1, ARRIVAL_SCHEMA, folders[1])]:
            part = [r for r in rows if first <= r[time] < last]
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)

    def report(**options):
        return sorted(tuple(r) for r in report_unreturned_bikes(spark, *folders, str(tmp_path / "state"), **options).collect())

    assert report() == []
    noon = START + 30 * HOUR
    deliver(START, noon)
    early = report()
    expected = unreturned(departures, arrivals)
    assert early and set(early) <= set(expected)
    assert {d for d in expected if d[3] < noon - 15 * HOUR} <= set(early)
    assert report() == early
    deliver(noon, START + 1000 * HOUR)
    assert report(ended=True) == expected
