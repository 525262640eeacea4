"""Physical plans: lookups broadcast, rankings avoid full sorts, scans read only needed columns,
and no plan evaluates Python."""

from __future__ import annotations

import contextlib
import io

import pytest

from support import data_dir
from wayfare import jobs

BATCH = ["flights_per_carrier", "carrier_performance_summary", "fastest_carrier_per_route_month",
         "longest_routes", "top_destination_cities", "top_destinations_per_month", "cancelled_flights_with_reason",
         "trips_per_station_city", "station_hourly_traffic", "median_duration_per_station", "bike_relocations",
         "station_net_flow_daily", "city_month_pivot", "ingest_flight_feed", "flight_feed_file_audit",
         "upsert_trip_corrections", "approx_delay_quantiles_per_origin", "trips_per_city"]


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_no_python_in_plan(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in text


@pytest.mark.parametrize("name", ["flights_per_carrier", "trips_per_station_city", "cancelled_flights_with_reason",
                                  "carrier_performance_summary", "trips_per_city"])
def test_lookups_are_broadcast(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ["longest_routes", "top_destination_cities", "peak_hours", "busiest_routes"])
def test_top_k_is_not_a_full_sort(spark, name):
    text = plan(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in text


def test_top_k_per_group_is_limited_per_group(spark):
    text = plan(jobs.top_destinations_per_month(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.trips_per_hour(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<start_ts:timestamp_ntz>" in text
    assert "IsNotNull(start_ts)" in text
    text = plan(jobs.delays_per_airport_month(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<month:int,origin:string,dep_delay_new:double>" in text
    assert "GreaterThan(dep_delay_new,0.0)" in text


def test_counts_aggregate_before_the_shuffle(spark):
    text = plan(jobs.flights_per_month_city(spark, data_dir("sf0.001")))
    assert "HashAggregate" in text and "partial_count" in text


def test_pairs_with_a_nonstop_flight_go_before_flights_meet(spark):
    text = plan(jobs.one_stop_connections(spark, data_dir("sf0.001")), "simple")
    meeting = min(i for i, line in enumerate(text.splitlines()) if "Join" in line and "fl_date" in line)
    assert all(i > meeting for i, line in enumerate(text.splitlines()) if "LeftAnti" in line) and "LeftAnti" in text


def test_flights_are_dealt_by_day_only_to_meet(spark):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan(jobs.one_stop_connections(spark, data_dir("sf0.001")), "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert text.count("Exchange hashpartitioning(fl_date") == 4  # two joins with two sides each
