"""Bike moves against every possible assignment of single bikes."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

import numpy as np
import pytest

from wayfare.plans.rebalancing import cheapest_moves, great_circle_km, plan_bike_moves


def least_cost(spare, wanted, cost):
    """Smallest cost over all ways to pair single units of both sides."""
    givers = [i for i, n in enumerate(spare) for _ in range(n)]
    takers = [j for j, n in enumerate(wanted) for _ in range(n)]
    if len(givers) > len(takers):
        return min(sum(cost[i][j] for i, j in zip(p, takers)) for p in permutations(givers, len(takers)))
    return min(sum(cost[i][j] for i, j in zip(givers, p)) for p in permutations(takers, len(givers)))


def test_moves_cost_least():
    rng = np.random.default_rng(5)
    for _ in range(150):
        spare, wanted = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        if max(spare.sum(), wanted.sum()) > 7:
            continue
        cost = rng.integers(0, 12, (len(spare), len(wanted)))
        sent = cheapest_moves(spare, wanted, cost)
        assert sent.min() >= 0 and sent.sum() == min(spare.sum(), wanted.sum())
        assert (sent.sum(axis=1) <= spare).all() and (sent.sum(axis=0) <= wanted).all()
        assert (sent * cost).sum() == least_cost(spare, wanted, cost)


def test_moves_stay_within_a_city_and_day(spark):
    monday, tuesday = dt.date(2020, 6, 1), dt.date(2020, 6, 2)
    flow = spark.createDataFrame(
        [(1, monday, 3), (2, monday, -2), (3, monday, -5), (4, monday, -1), (1, tuesday, -4), (9, monday, -7),
         (2, tuesday, 0), (None, tuesday, 4)], "station_id int, day date, net bigint")
    stations = spark.createDataFrame(
        [(1, 1, 50.0, 8.0, "A"), (2, 2, 0.0, 0.0, "B"), (3, 2, 50.0, 8.1, "A"), (4, 3, 50.0, 8.01, "A"),
         (5, 4, 50.0, 8.0, "")], "line_no bigint, station_id int, lat double, long double, city string")
    got = sorted(tuple(r) for r in plan_bike_moves(flow, stations).collect())
    assert [r[:4] for r in got] == [(monday, 1, 3, 3)]
    assert got[0][4] == pytest.approx(great_circle_km(50.0, 8.0, 50.0, 8.01))
    assert plan_bike_moves(flow.limit(0), stations).collect() == []


def test_known_distance():
    assert great_circle_km(0.0, 0.0, 0.0, 90.0) == pytest.approx(6371 * np.pi / 2)
