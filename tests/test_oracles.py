"""Each analysis against its DuckDB statement, on sf0.01 and on the table copy with odd rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from wayfare import jobs
from wayfare.plans import flights as fl
from wayfare.plans import graphs as gr
from wayfare.plans import stations as sn
from wayfare.plans import trips as tr
from wayfare.sources import lookups as lk

CASES = {
    "flights_per_carrier": fl.FLIGHTS_PER_CARRIER_SQL,
    "flights_per_carrier_keep_unknown": fl.FLIGHTS_PER_CARRIER_KEEP_UNKNOWN_SQL,
    "carrier_performance_summary": fl.CARRIER_PERFORMANCE_SUMMARY_SQL,
    "cancellation_rate_by_carrier_month": fl.CANCELLATION_RATE_BY_CARRIER_MONTH_SQL,
    "distinct_routes_per_carrier": fl.DISTINCT_ROUTES_PER_CARRIER_SQL,
    "season_carrier_rollup": fl.SEASON_CARRIER_ROLLUP_SQL,
    "fastest_carrier_per_route_month": fl.FASTEST_CARRIER_PER_ROUTE_MONTH_SQL,
    "longest_routes": fl.LONGEST_ROUTES_SQL,
    "longest_routes_distinct_scores": fl.LONGEST_ROUTES_DISTINCT_SCORES_SQL,
    "route_duration_stats": fl.ROUTE_DURATION_STATS_SQL,
    "busiest_routes": fl.BUSIEST_ROUTES_SQL,
    "carrier_route_month_fastest_ranking": fl.CARRIER_ROUTE_MONTH_FASTEST_RANKING_SQL,
    "delays_per_airport_month": fl.DELAYS_PER_AIRPORT_MONTH_SQL,
    "avg_monthly_delays_per_airport": fl.AVG_MONTHLY_DELAYS_PER_AIRPORT_SQL,
    "delay_share_per_origin_month": fl.DELAY_SHARE_PER_ORIGIN_MONTH_SQL,
    "departure_hour_delay_profile": fl.DEPARTURE_HOUR_DELAY_PROFILE_SQL,
    "flights_per_month_city": fl.FLIGHTS_PER_MONTH_CITY_SQL,
    "top_destination_cities": fl.TOP_DESTINATION_CITIES_SQL,
    "top_destination_cities_distinct_scores": fl.TOP_DESTINATION_CITIES_DISTINCT_SCORES_SQL,
    "top_destinations_per_month": fl.TOP_DESTINATIONS_PER_MONTH_SQL,
    "flights_per_season": fl.FLIGHTS_PER_SEASON_SQL,
    "city_month_pivot": fl.CITY_MONTH_PIVOT_SQL,
    "cancelled_flights_with_reason": fl.CANCELLED_FLIGHTS_WITH_REASON_SQL,
    "cancellations_per_reason": fl.CANCELLATIONS_PER_REASON_SQL,
    "dedupe_flight_records": fl.DEDUPE_FLIGHT_RECORDS_SQL,
    "load_carrier_lookup": lk.LOAD_CARRIER_LOOKUP_SQL,
    "load_station_lookup": lk.LOAD_STATION_LOOKUP_SQL,
    "station_lookup_conflicts": lk.STATION_LOOKUP_CONFLICTS_SQL,
    "carrier_name_collisions": lk.CARRIER_NAME_COLLISIONS_SQL,
    "trips_per_year_month": tr.TRIPS_PER_YEAR_MONTH_SQL,
    "avg_trips_per_calendar_month": tr.AVG_TRIPS_PER_CALENDAR_MONTH_SQL,
    "trips_per_year_rider_type": tr.TRIPS_PER_YEAR_RIDER_TYPE_SQL,
    "trips_per_hour": tr.TRIPS_PER_HOUR_SQL,
    "peak_hours": tr.PEAK_HOURS_SQL,
    "peak_hours_distinct_scores": tr.PEAK_HOURS_DISTINCT_SCORES_SQL,
    "rider_type_hourly_profile": tr.RIDER_TYPE_HOURLY_PROFILE_SQL,
    "weekday_weekend_trips": tr.WEEKDAY_WEEKEND_TRIPS_SQL,
    "trip_duration_bands": tr.TRIP_DURATION_BANDS_SQL,
    "trips_per_station": tr.TRIPS_PER_STATION_SQL,
    "trips_per_station_city": tr.TRIPS_PER_STATION_CITY_SQL,
    "trips_per_city": tr.TRIPS_PER_CITY_SQL,
    "station_hourly_traffic": tr.STATION_HOURLY_TRAFFIC_SQL,
    "station_daily_departures": tr.STATION_DAILY_DEPARTURES_SQL,
    "same_station_split": tr.SAME_STATION_SPLIT_SQL,
    "round_trip_share_per_station": tr.ROUND_TRIP_SHARE_PER_STATION_SQL,
    "top_station_pairs": tr.TOP_STATION_PAIRS_SQL,
    "median_duration_per_station": tr.MEDIAN_DURATION_PER_STATION_SQL,
    "station_name_variants": tr.STATION_NAME_VARIANTS_SQL,
    "dedupe_bike_trips": tr.DEDUPE_BIKE_TRIPS_SQL,
    "station_net_flow_daily": tr.STATION_NET_FLOW_DAILY_SQL,
    "bike_daily_utilization": tr.BIKE_DAILY_UTILIZATION_SQL,
    "bike_relocations": tr.BIKE_RELOCATIONS_SQL,
    "station_hourly_report_lines": tr.STATION_HOURLY_REPORT_LINES_SQL,
    "delay_report_round_trip": fl.DELAYS_PER_AIRPORT_MONTH_SQL,
    "carrier_on_time_share_by_hour": fl.CARRIER_ON_TIME_SHARE_BY_HOUR_SQL,
    "late_aircraft_delays": fl.LATE_AIRCRAFT_DELAYS_SQL,
    "one_stop_connections": fl.ONE_STOP_CONNECTIONS_SQL,
    "airport_delay_before_departure": fl.AIRPORT_DELAY_BEFORE_DEPARTURE_SQL,
    "airport_clustering": gr.AIRPORT_CLUSTERING_SQL,
    "peak_bikes_in_use": tr.PEAK_BIKES_IN_USE_SQL,
    "station_dock_pressure": sn.STATION_DOCK_PRESSURE_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, name, folder):
    root = data_dir(folder)
    df = getattr(jobs, name)(spark, root)
    cols, expected = rows_of_duck(duck(root), CASES[name])
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)


ZONE_FREE = ["trips_per_hour", "station_hourly_traffic", "station_daily_departures", "weekday_weekend_trips",
             "bike_relocations", "station_net_flow_daily", "station_hourly_report_lines", "departure_hour_delay_profile"]


@pytest.mark.parametrize("name", ZONE_FREE)
def test_answers_ignore_session_zone_and_ansi(spark, name):
    root = data_dir("odd")
    before = {k: spark.conf.get(k) for k in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        got = rows_of_spark(getattr(jobs, name)(spark, root))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    _, expected = rows_of_duck(duck(root), CASES[name])
    assert_same_rows(got, expected)


def test_answers_ignore_row_order_and_partitions(spark):
    from wayfare.plans.feeds import upsert_trip_corrections
    from wayfare.sources.tables import read_table
    root = data_dir("odd")
    flights, trips = read_table(spark, root, "flight_records"), read_table(spark, root, "bike_trips")
    feed = read_table(spark, root, "trip_feed")
    checks = [
        (fl.fastest_carrier_per_route_month, flights),
        (fl.longest_routes_distinct_scores, flights),
        (lambda f: fl.top_destination_cities(fl.flights_per_month_city(f)), flights),
        (tr.bike_relocations, trips),
        (tr.dedupe_bike_trips, trips),
        (tr.median_duration_per_station, trips),
        (upsert_trip_corrections, feed),
    ]
    for fn, table in checks:
        shuffled = table.repartition(7).sortWithinPartitions(F.rand(3))
        assert sorted(rows_of_spark(fn(table)), key=repr) == sorted(rows_of_spark(fn(shuffled)), key=repr)
