"""Sketch-based estimates and the stratified sample, checked against exact answers and bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from support import data_dir
from wayfare import jobs

FOLDERS = ["sf0.01", "odd"]


def table(folder, name, columns):
    return pq.read_table(f"{data_dir(folder)}/{name}.parquet", columns=columns).to_pylist()


def check_quantile(values, q, v):
    n = len(values)
    assert v in values
    below = sum(1 for x in values if x < v) / n
    at_or_below = sum(1 for x in values if x <= v) / n
    assert below <= q + 0.01 and at_or_below >= q - 0.01


@pytest.mark.parametrize("folder", FOLDERS)
def test_duration_quantiles(spark, folder):
    groups = defaultdict(list)
    for r in table(folder, "bike_trips", ["start_station", "duration_s"]):
        if r["duration_s"] is not None:
            groups[r["start_station"]].append(r["duration_s"])
    got = {r.station: r for r in jobs.approx_duration_quantiles_per_station(spark, data_dir(folder)).collect()}
    assert set(got) == set(groups)
    for s, vals in groups.items():
        assert got[s].n == len(vals)
        check_quantile(vals, 0.5, got[s].p50)
        check_quantile(vals, 0.9, got[s].p90)


@pytest.mark.parametrize("folder", FOLDERS)
def test_delay_quantiles(spark, folder):
    groups = defaultdict(list)
    for r in table(folder, "flight_records", ["origin", "dep_delay_new"]):
        if r["origin"] is not None and r["dep_delay_new"] is not None:
            groups[r["origin"]].append(r["dep_delay_new"])
    got = {r.origin: r for r in jobs.approx_delay_quantiles_per_origin(spark, data_dir(folder)).collect()}
    assert set(got) == set(groups)
    for o, vals in groups.items():
        assert got[o].n == len(vals)
        check_quantile(vals, 0.5, got[o].p50)
        check_quantile(vals, 0.95, got[o].p95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_route_delay_percentiles(spark, folder):
    groups = defaultdict(list)
    for r in table(folder, "flight_records", ["origin", "dest", "month", "dep_delay_new"]):
        if None not in r.values():
            groups[r["origin"], r["dest"], r["month"]].append(r["dep_delay_new"])
    got = {(r.origin, r.dest, r.month): r for r in jobs.route_delay_percentiles(spark, data_dir(folder)).collect()}
    assert set(got) == set(groups)
    for key, vals in groups.items():
        assert got[key].n == len(vals)
        check_quantile(vals, 0.5, got[key].p50)
        check_quantile(vals, 0.95, got[key].p95)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_estimates(spark, folder):
    bikes = defaultdict(set)
    for r in table(folder, "bike_trips", ["start_station", "bike_id"]):
        bikes[r["start_station"]].add(r["bike_id"])
    got = {r.station: r.bikes_est for r in jobs.approx_distinct_bikes_per_station(spark, data_dir(folder)).collect()}
    assert set(got) == set(bikes)
    for s, ids in bikes.items():
        assert abs(got[s] - len(ids)) <= 0.05 * len(ids)
    dests = defaultdict(set)
    for r in table(folder, "flight_records", ["origin", "dest"]):
        if r["origin"] is not None and r["dest"] is not None:
            dests[r["origin"]].add(r["dest"])
    got = {r.origin: r.dests_est for r in
           jobs.approx_distinct_destinations_per_origin(spark, data_dir(folder)).collect()}
    assert set(got) == set(dests)
    for o, ids in dests.items():
        assert abs(got[o] - len(ids)) <= 0.05 * len(ids)


def test_sample_is_stratified_and_repeatable(spark):
    root = data_dir("sf0.1")
    sizes = Counter(r["rider_type"] for r in table("sf0.1", "bike_trips", ["rider_type"]))
    first = jobs.sample_trips_per_rider_type(spark, root)
    taken = Counter(r.rider_type for r in first.collect())
    for stratum, n in sizes.items():
        mean = 0.01 * n
        assert abs(taken.get(stratum, 0) - mean) <= 4 * math.sqrt(mean) + 1
    again = jobs.sample_trips_per_rider_type(spark, root)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, again.collect()))
    source = {tuple(r) for r in spark.read.parquet(f"{root}/bike_trips.parquet").collect()}
    assert all(tuple(r) in source for r in first.collect())
