"""Analyses over time, chains, networks and kept tables against independent answers on small made-up rows."""

from __future__ import annotations

import datetime as dt
import heapq
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from support import data_dir
from wayfare import jobs
from wayfare.operators.graph import earliest_reached, triangles_per_node
from wayfare.operators.timelines import latest_before, most_at_once
from wayfare.plans import demand, layout, totals
from wayfare.plans.chains import frequent_chains
from wayfare.plans.feeds import upsert_trip_corrections
from wayfare.plans.flights import one_stop_connections
from wayfare.sources.tables import read_table


def test_latest_before_with_one_hot_group_and_own_events(spark):
    rng = random.Random(2)
    events = [(rng.choice(["hot"] * 8 + ["a", "b"]), rng.randrange(400), i, float(i)) for i in range(500)]
    moments = [(g, at + rng.choice([-3, 0, 0, 2, 50]), i) for g, at, i, _ in events] + [("none", 5, 900), ("a", -7, 901)]
    want = {}
    for group, at, i in moments:
        earlier = [(t, j, v) for g, t, j, v in events if g == group and t < at and j != i]
        want[i] = max(earlier, default=None)
    for piece in (7, 100, 10_000):
        got = latest_before(spark.createDataFrame(events, "g string, at long, id long, value double"),
                            spark.createDataFrame(moments, "g string, at long, id long"), "g", piece).collect()
        assert {r.id: r.latest and tuple(r.latest) for r in got} == want


def test_most_at_once_counts_minute_by_minute(spark):
    rng = random.Random(3)
    midnight = dt.datetime(2022, 2, 27)
    rides = []
    for _ in range(120):
        start = midnight + dt.timedelta(minutes=rng.choice([0, 1439, rng.randrange(3 * 1440)]))
        rides.append((rng.choice(["x", "x", "x", None]), start, start + dt.timedelta(minutes=rng.choice([1, 30, 60, 1440, 4000]))))
    running = Counter()
    for city, start, end in rides:
        for minute in range(int((end - start).total_seconds() // 60)):
            running[city, start + dt.timedelta(minutes=minute)] += 1
    want = {}
    for (city, at), n in sorted(running.items(), key=lambda item: item[0][1]):
        if n > want.get((city, at.date()), (0,))[0]:
            want[city, at.date()] = n, at
    df = spark.createDataFrame(rides, "city string, start timestamp_ntz, end timestamp_ntz")
    assert {(r.city, r.day): (r.peak, r.peak_at) for r in most_at_once(df, "city").collect()} == want


def test_one_stop_connections_equal_all_meetings(spark):
    # Made-up flights: some come twice, lack a place, a duration or a proper time, or arrive after the last departure.
    rng = random.Random(5)
    airports = [*"HHHHIIABCDEFGJKLM", None]
    rows = [(dt.date(2022, 3, rng.randrange(1, 8)), rng.choice(airports), rng.choice(airports),
             rng.choice(["2400", "0960", "", None, *(f"{rng.randrange(24):02}{rng.choice([0, 15, 30, 45]):02}" for _ in range(40))]),
             rng.choice([None, *range(30, 400, 15)])) for _ in range(130)]
    rows += rows[::7]
    legs = [(day, a, b, int(at[:2]) * 60 + int(at[2:]), took) for day, a, b, at, took in rows
            if a and b and took and at and at < "2400" and at[2:] < "60"]
    nonstop, want = {(a, b) for _, a, b, _, _ in rows}, {}
    for day, a, via, leaves, took in legs:
        for same_day, change, b, onward, then in legs:
            if (same_day, change) == (day, via) and onward >= leaves + took + 45 and a != b and (a, b) not in nonstop:
                want[a, b] = min(want.get((a, b), (9999, "")), (onward + then - leaves, via))
    flights = spark.createDataFrame(rows, "fl_date date, origin string, dest string, crs_dep_time string, crs_elapsed_min int")
    found = one_stop_connections(flights.withColumn("crs_elapsed_min", F.col("crs_elapsed_min").cast("double"))).collect()
    assert len(want) > 10 and {(r.origin, r.dest): (r.minutes, r.via) for r in found} == want
    assert len(found) == len(want) and one_stop_connections(flights.limit(0)).count() == 0


def test_earliest_reached_equals_dijkstra(spark):
    rng = random.Random(4)
    legs = [(rng.choice("SABCDEFG"), rng.choice("SABCDEFG"), leaves := rng.randrange(2000), leaves + rng.randrange(20, 200), i)
            for i in range(150)] + [("Y", "Z", 1900, 1950, 999)]
    best, queue = {}, [(100 - 45, "S")]
    while queue:
        at, node = heapq.heappop(queue)
        if node in best:
            continue
        best[node] = at
        for src, dst, leaves, arrives, _ in legs:
            if src == node and leaves >= at + 45:
                heapq.heappush(queue, (arrives, dst))
    want = {}
    for node, at in best.items():
        if node != "S":
            want[node] = at, min(i for s, d, leaves, a, i in legs if d == node and a == at and s in best and leaves >= best[s] + 45)
    df = spark.createDataFrame(legs, "src string, dst string, leaves long, arrives long, id long")
    assert {r.node: (r.arrives, r.id) for r in earliest_reached(df, "S", 100, 45).collect()} == want


def test_triangles_equal_brute_force_and_a_hub_stays_cheap(spark):
    rng = random.Random(5)
    edges = {tuple(sorted(rng.sample(range(30), 2))) for _ in range(120)}
    near = defaultdict(set)
    for a, b in edges:
        near[a].add(b)
        near[b].add(a)
    want = {n: (len(s), sum(b in near[a] for a, b in combinations(s, 2))) for n, s in near.items()}
    df = spark.createDataFrame([*edges, *[(b, a) for a, b in edges], (3, 3)], "src long, dst long")
    assert {r.node: (r.neighbours, r.triangles) for r in triangles_per_node(df).collect()} == want
    # 100,000 neighbours of one node make five billion pairs, of which none is looked up.
    star = spark.range(1, 100_001).select(F.lit(0).cast("long").alias("src"), F.col("id").alias("dst"))
    assert triangles_per_node(star).agg(F.max("neighbours"), F.sum("triangles")).collect()[0][:] == (100_000, 0)


def test_chains_equal_enumeration(spark):
    rng = random.Random(6)
    paths = {bike: [rng.randrange(4) for _ in range(rng.randrange(1, 12))] for bike in range(40)}
    paths[100] = paths[101] = [9, 9, 9, 1, 2, 3, 9, 9]
    held = Counter()
    for path in paths.values():
        held.update({tuple(path[i:j]) for i in range(len(path)) for j in range(i + 3, len(path) + 1)})
    rows = [(bike, place, station) for bike, path in paths.items() for place, station in enumerate(path, 1)]
    df = spark.createDataFrame(rows, "bike_id int, place long, station int").repartition(3)
    for share in (0.01, 0.1):
        want = {(">".join(map(str, c)), len(c), n) for c, n in held.items() if n >= max(2, share * len(paths))}
        assert {tuple(r) for r in frequent_chains(df, share).collect()} == want
    assert frequent_chains(df.limit(0), 0.01).count() == 0


def test_shifts_are_found_where_planted():
    rng = np.random.default_rng(7)
    assert demand.shifts(np.full(400, 6)) == []
    assert demand.shifts(np.zeros(1, int)) == []
    found = demand.shifts(np.concatenate([rng.poisson(5, 200), rng.poisson(15, 150), rng.poisson(3, 250)]))
    assert len(found) == 2 and abs(found[0] - 200) <= 5 and abs(found[1] - 350) <= 5


def test_station_shifts_cover_days_without_trips(spark):
    first = dt.datetime(2022, 1, 1, 9)
    rows = [(i, first + dt.timedelta(days=i // 4), "busy later", 1) for i in range(240, 480)]
    rows += [(1000 + i, first + dt.timedelta(days=i), "steady", 1) for i in range(120)]
    trips = spark.createDataFrame(rows + rows[:50], "trip_id long, start_ts timestamp_ntz, start_station string, bike_id int")
    assert [tuple(r) for r in demand.station_demand_shifts(trips).collect()] == [("busy later", dt.date(2022, 3, 2), 0.0, 4.0)]


def test_bikes_of_any_period_come_from_the_stored_summaries(spark, tmp_out):
    trips = read_table(spark, data_dir("sf0.01"), "bike_trips").where("start_ts is not null")
    rows = [(r.start_station, r.start_ts.date(), r.bike_id) for r in trips.collect()]
    path = f"{tmp_out}/summaries"
    demand.daily_bike_summaries(trips).write.parquet(path)
    summaries = spark.read.parquet(path)
    for first, last in (("2021-04-01", "2021-04-09"), ("2021-07-01", "2022-12-31")):
        exact = defaultdict(set)
        for station, day, bike in rows:
            if first <= str(day) <= last:
                exact[station].add(bike)
        got = {r.station: r.bikes_est for r in demand.bikes_in_period(summaries, first, last).collect()}
        assert got.keys() == exact.keys() and all(abs(got[s] / len(b) - 1) < 0.05 for s, b in exact.items())
    exact = defaultdict(set)
    present = {(station, day) for station, day, _ in rows}
    for station, day, bike in rows:
        for later in range(30):
            exact[station, day + dt.timedelta(days=later)].add(bike)
    got = {(r.station, r.day): r.bikes_est for r in demand.active_bikes(summaries).collect()}
    assert got.keys() == present and all(abs(got[key] / len(exact[key]) - 1) < 0.05 for key in present)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_totals_stay_equal_to_a_recount(spark, tmp_out, folder):
    feed = read_table(spark, data_dir(folder), "trip_feed").cache()
    deliveries = sorted({(r.received_at, r.feed_file) for r in feed.select("received_at", "feed_file").collect()})

    def recount(lines):
        counted = (upsert_trip_corrections(lines).where("start_ts is not null")
                   .groupBy(F.year("start_ts"), F.month("start_ts")).agg(F.count("*"), F.coalesce(F.sum("duration_s"), F.lit(0))))
        return {(r[0], r[1]): (r[2], r[3]) for r in counted.collect()}

    want, before = [], {}
    for count, (received, name) in enumerate(deliveries, 1):
        loaded = [n for _, n in deliveries[:count]]
        after = recount(feed.where(F.col("feed_file").isin(loaded) & (F.col("received_at") <= F.lit(received))))
        want += [(received, name, *m, *after.get(m, (0, 0))) for m in {**before, **after} if before.get(m) != after.get(m)]
        before = after
    half = deliveries[len(deliveries) // 2][0]
    for target, parts in ((f"{tmp_out}/whole", [feed]), (f"{tmp_out}/parts", [feed.where(F.col("received_at") < F.lit(half)), feed, feed])):
        for part in parts:
            got = totals.monthly_trip_totals_per_delivery(part, target)
        assert sorted(tuple(r) for r in got.collect()) == sorted(want)
        now = {(r.year, r.month): (r.trips, r.ride_s) for r in totals.monthly_totals(spark, target).collect()}
        assert {m: n for m, n in now.items() if n != (0, 0)} == before


def test_a_place_and_a_month_lie_in_few_files(spark, tmp_out):
    root = data_dir("sf0.01")
    rides, stations = read_table(spark, root, "timed_rides"), read_table(spark, root, "bike_stations")
    path = f"{tmp_out}/trips"
    layout.write_by_place_and_time(rides, stations, path)
    stored = spark.read.parquet(path)
    assert stored.select(*rides.columns).exceptAll(rides).isEmpty() and stored.count() == rides.count()
    bounds = stored.groupBy("file").agg(*[f(c).alias(f"{n}_{c}") for c in ("lat", "long", "start_ts")
                                          for n, f in (("lo", F.min), ("hi", F.max))], F.count("*").alias("n")).collect()
    assert max(b.n for b in bounds) <= 2 * rides.count() / 64 and len(bounds) <= 64
    places = stored.where("lat is not null").select("lat", "long").distinct().collect()
    opened = [sum(b.lo_lat is not None and b.lo_lat <= p.lat <= b.hi_lat and b.lo_long <= p.long <= b.hi_long for b in bounds)
              for p in places]
    assert sum(opened) / len(opened) <= 0.35 * 64
    months = {(r[0], r[1]) for r in stored.where("start_ts is not null").select(F.year("start_ts"), F.month("start_ts")).distinct().collect()}
    opened = [sum(b.lo_start_ts is not None and (b.lo_start_ts.year, b.lo_start_ts.month) <= m <= (b.hi_start_ts.year, b.hi_start_ts.month)
                  for b in bounds) for m in months]
    assert sum(opened) / len(opened) <= 0.35 * 64
    some = places[0]
    month = layout.read_place_and_month(stored, some.lat, some.long, 2022, 3)
    assert month.count() == stored.where((F.col("lat") == some.lat) & (F.col("long") == some.long) & (F.year("start_ts") == 2022)
                                         & (F.month("start_ts") == 3)).count() > 0


@pytest.mark.parametrize("name", ["earliest_arrivals", "station_demand_shifts", "frequent_station_chains"])
def test_runs_on_odd_rows(spark, name):
    getattr(jobs, name)(spark, data_dir("odd")).collect()
