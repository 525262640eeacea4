"""Station versions from the lists delivered over time. All lines are made up for the test."""

from __future__ import annotations

import datetime as dt

from wayfare.plans import stations as sn
from wayfare.schemas import TABLE_SCHEMAS

MARCH, APRIL, MAY = (dt.datetime(2021, m, 3, 7) for m in (3, 4, 5))
LISTS = {
    MARCH: ["STATION_ID,name,lat,long,docks,city,since", r'1,"The \"Old\" Mill",1.0,2.0,10,Elm,1/1/2019',
            "2,Pier,3.0,4.0,15,Elm,1/1/2019", "3,Gate,5,6,n/a,Elm,1/1/2019", ",Nowhere,5,6,7,Elm,1/1/2019"],
    APRIL: ["station_id,name,lat,long,docks,city,since", '1,"The ""Old"" Mill",1.00,2.00,10,Elm,1/1/2019',
            "2,Pier,3.0,4.0,99,Elm,1/1/2019", "2,Pier,3.0,4.0,20,Elm,1/1/2019"],
    MAY: ["station_id,name,lat,long,docks,city,since", r'1,"A \\ B",1.0,2.0,10,Elm,1/1/2019'],
}


def feed(spark):
    rows = [(i, f"list_{at:%m}.csv", i, at, line) for at, lines in LISTS.items() for i, line in enumerate(lines, 1)]
    return spark.createDataFrame(rows, TABLE_SCHEMAS["station_lists"])


def test_station_history(spark):
    got = {(r.station_id, r.valid_from): (r.valid_to, r["name"], r.dock_count) for r in sn.station_history(feed(spark)).collect()}
    assert got == {(1, MARCH): (MAY, 'The "Old" Mill', 10), (1, MAY): (None, "A \\ B", 10),
                   (2, MARCH): (APRIL, "Pier", 15), (2, APRIL): (None, "Pier", 20)}


def test_departures_per_station_version(spark):
    starts = [(1, MARCH, 2), (1, MARCH, 2), (2, APRIL, 2), (3, MAY, 2), (4, dt.datetime(2021, 1, 1), 2), (5, MAY, 9), (6, None, 2)]
    trips = spark.createDataFrame([(i, None, at, "any", station) + (None,) * 6 for i, at, station in starts],
                                  TABLE_SCHEMAS["bike_trips"])
    got = {(r.station_id, r.valid_from): (r.departures, r.days, r.dock_count)
           for r in sn.departures_per_station_version(trips, feed(spark)).collect()}
    assert got == {(1, MARCH): (0, 0, 10), (1, MAY): (0, 0, 10), (2, MARCH): (1, 1, 15), (2, APRIL): (2, 2, 20),
                   (2, None): (1, 1, None), (9, None): (1, 1, None)}
