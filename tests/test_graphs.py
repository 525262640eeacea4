"""Graph jobs against plain Python power iteration and search over the same edges."""

from __future__ import annotations

from collections import defaultdict, deque

import pyarrow.parquet as pq
import pytest

from support import data_dir
from wayfare import jobs
from wayfare.operators.graph import connected_components

FOLDERS = ["sf0.001", "odd"]


def route_edges(folder):
    rows = pq.read_table(f"{data_dir(folder)}/flight_records.parquet", columns=["origin", "dest"]).to_pylist()
    return {(r["origin"], r["dest"]) for r in rows
            if r["origin"] is not None and r["dest"] is not None and r["origin"] != r["dest"]}


def power_pagerank(weights, d=0.85, rounds=400):
    nodes = sorted({u for u, _ in weights} | {v for _, v in weights})
    n = len(nodes)
    out = defaultdict(float)
    for (u, _), w in weights.items():
        out[u] += w
    r = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        sink = sum(r[v] for v in nodes if out[v] == 0)
        new = {v: (1 - d) / n + d * sink / n for v in nodes}
        for (u, v), w in weights.items():
            new[v] += d * r[u] * w / out[u]
        r = new
    return r


@pytest.mark.parametrize("folder", FOLDERS)
def test_airport_pagerank(spark, folder):
    want = power_pagerank({e: 1.0 for e in route_edges(folder)})
    got = {r.airport: r.rank for r in jobs.airport_pagerank(spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1) < 1e-9
    for a, v in want.items():
        assert abs(got[a] - v) < 1e-10


def test_station_flow_pagerank(spark):
    rows = pq.read_table(f"{data_dir('odd')}/bike_trips.parquet", columns=["start_terminal", "end_terminal"]).to_pylist()
    weights = defaultdict(float)
    for r in rows:
        if r["end_terminal"] is not None:
            weights[(r["start_terminal"], r["end_terminal"])] += 1
    want = power_pagerank(weights)
    got = {r.station_id: r.rank for r in jobs.station_flow_pagerank(spark, data_dir("odd")).collect()}
    assert set(got) == set(want)
    for a, v in want.items():
        assert abs(got[a] - v) < 1e-10


@pytest.mark.parametrize("folder", FOLDERS)
def test_components_and_hops(spark, folder):
    edges = route_edges(folder)
    adj, out = defaultdict(set), defaultdict(set)
    for u, v in edges:
        adj[u].add(v)
        adj[v].add(u)
        out[u].add(v)
    comp = {}
    for start in sorted(adj):
        if start in comp:
            continue
        seen, todo = {start}, [start]
        while todo:
            for y in adj[todo.pop()]:
                if y not in seen:
                    seen.add(y)
                    todo.append(y)
        for x in seen:
            comp[x] = min(seen)
    got = {r.airport: r.component for r in jobs.route_graph_components(spark, data_dir(folder)).collect()}
    assert got == comp
    hops, queue = {"K4M": 0}, deque(["K4M"])
    while queue:
        x = queue.popleft()
        for y in out[x]:
            if y not in hops:
                hops[y] = hops[x] + 1
                queue.append(y)
    if "K4M" not in adj:
        hops = {}
    got = {r.airport: r.hops for r in jobs.hops_from_hub(spark, data_dir(folder)).collect()}
    assert got == hops


def test_components_of_a_small_graph_take_few_tasks(spark):
    """Small links are read by few tasks in every round, however many partitions a shuffle has."""
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    context = spark.sparkContext
    try:
        context.setJobGroup("small-components", "components of a short chain")
        found = connected_components(spark.range(1, 9).selectExpr("id as src", "id + 1 as dst"))
        assert {(r.node, r.component) for r in found.collect()} == {(n, 1) for n in range(1, 10)}
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for name, value in before.items():
            spark.conf.set(name, value)
    tracker = context.statusTracker()
    jobs_run = tracker.getJobIdsForGroup("small-components")
    stages = {s for job in jobs_run for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks < 1500
