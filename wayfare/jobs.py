"""Every analysis as ``job(spark, tables_dir) -> DataFrame`` over a folder of Parquet tables.

``tables_dir`` holds ``flight_records.parquet``, ``bike_trips.parquet`` and the other
tables named in ``wayfare.schemas``; a ``wayfare.sources.tables.Catalog`` may stand
in for it, to replace tables with rows parsed from delivered files. Each job reads
only the tables it needs, with their declared schemas. Batch analyses return a lazy
DataFrame that runs when the caller writes or collects it; jobs that must write or
iterate first (file-by-file streams, graph rounds, model fitting, report round
trips) do that work when called and return a DataFrame over the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wayfare.plans import chains as ch
from wayfare.plans import demand as dm
from wayfare.plans import feeds as fd
from wayfare.plans import flights as fl
from wayfare.plans import graphs as gr
from wayfare.plans import layout as ly
from wayfare.plans import models as md
from wayfare.plans import publishing as pb
from wayfare.plans import rebalancing as rb
from wayfare.plans import stations as sn
from wayfare.plans import totals as tt
from wayfare.plans import trips as tr
from wayfare.session import scratch_path
from wayfare.sinks import reports as rp
from wayfare.sources import feeds as sf
from wayfare.sources import lookups as lk
from wayfare.sources.tables import Catalog, load, table_path
from wayfare.streaming import feeds as st
from wayfare.streaming import sessions as ss


def _flights(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "flight_records")


def _legs(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "flight_legs")


def _trips(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "bike_trips")


# --- flights --------------------------------------------------------------------------

def flights_per_carrier(spark: SparkSession, root: str) -> DataFrame:
    return fl.flights_per_carrier(_flights(spark, root), load(spark, root, "carrier_codes"))


def flights_per_carrier_keep_unknown(spark: SparkSession, root: str) -> DataFrame:
    return fl.flights_per_carrier(_flights(spark, root), load(spark, root, "carrier_codes"),
                                  keep_unknown=True)


def carrier_performance_summary(spark: SparkSession, root: str) -> DataFrame:
    return fl.carrier_performance_summary(_flights(spark, root), load(spark, root, "carrier_codes"))


def cancellation_rate_by_carrier_month(spark: SparkSession, root: str) -> DataFrame:
    return fl.cancellation_rate_by_carrier_month(_flights(spark, root))


def distinct_routes_per_carrier(spark: SparkSession, root: str) -> DataFrame:
    return fl.distinct_routes_per_carrier(_flights(spark, root))


def season_carrier_rollup(spark: SparkSession, root: str) -> DataFrame:
    return fl.season_carrier_rollup(_flights(spark, root))


def fastest_carrier_per_route_month(spark: SparkSession, root: str) -> DataFrame:
    return fl.fastest_carrier_per_route_month(_flights(spark, root))


def longest_routes(spark: SparkSession, root: str) -> DataFrame:
    return fl.longest_routes(_flights(spark, root))


def longest_routes_distinct_scores(spark: SparkSession, root: str) -> DataFrame:
    return fl.longest_routes_distinct_scores(_flights(spark, root))


def route_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    return fl.route_duration_stats(_flights(spark, root))


def busiest_routes(spark: SparkSession, root: str) -> DataFrame:
    return fl.busiest_routes(_flights(spark, root))


def carrier_route_month_fastest_ranking(spark: SparkSession, root: str) -> DataFrame:
    return fl.carrier_route_month_fastest_ranking(_flights(spark, root))


def delays_per_airport_month(spark: SparkSession, root: str) -> DataFrame:
    return fl.delays_per_airport_month(_flights(spark, root))


def avg_monthly_delays_per_airport(spark: SparkSession, root: str) -> DataFrame:
    return fl.avg_monthly_delays_per_airport(fl.delays_per_airport_month(_flights(spark, root)))


def delay_share_per_origin_month(spark: SparkSession, root: str) -> DataFrame:
    return fl.delay_share_per_origin_month(_flights(spark, root))


def departure_hour_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    return fl.departure_hour_delay_profile(_flights(spark, root))


def approx_delay_quantiles_per_origin(spark: SparkSession, root: str) -> DataFrame:
    return fl.approx_delay_quantiles_per_origin(_flights(spark, root))


def approx_distinct_destinations_per_origin(spark: SparkSession, root: str) -> DataFrame:
    return fl.approx_distinct_destinations_per_origin(_flights(spark, root))


def flights_per_month_city(spark: SparkSession, root: str) -> DataFrame:
    return fl.flights_per_month_city(_flights(spark, root))


def top_destination_cities(spark: SparkSession, root: str) -> DataFrame:
    return fl.top_destination_cities(fl.flights_per_month_city(_flights(spark, root)))


def top_destination_cities_distinct_scores(spark: SparkSession, root: str) -> DataFrame:
    return fl.top_destination_cities_distinct_scores(fl.flights_per_month_city(_flights(spark, root)))


def top_destinations_per_month(spark: SparkSession, root: str) -> DataFrame:
    return fl.top_destinations_per_month(fl.flights_per_month_city(_flights(spark, root)))


def flights_per_season(spark: SparkSession, root: str) -> DataFrame:
    return fl.flights_per_season(_flights(spark, root))


def city_month_pivot(spark: SparkSession, root: str) -> DataFrame:
    return fl.city_month_pivot(_flights(spark, root))


def cancelled_flights_with_reason(spark: SparkSession, root: str) -> DataFrame:
    return fl.cancelled_flights_with_reason(_flights(spark, root), load(spark, root, "cancel_reasons"))


def cancellations_per_reason(spark: SparkSession, root: str) -> DataFrame:
    return fl.cancellations_per_reason(_flights(spark, root), load(spark, root, "cancel_reasons"))


def dedupe_flight_records(spark: SparkSession, root: str) -> DataFrame:
    return fl.dedupe_flight_records(_flights(spark, root))


# --- lookups --------------------------------------------------------------------------

def load_carrier_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lk.carrier_lookup(load(spark, root, "carrier_codes"))


def load_station_lookup(spark: SparkSession, root: str) -> DataFrame:
    return lk.station_lookup(load(spark, root, "bike_stations"))


def station_lookup_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return lk.station_lookup_conflicts(load(spark, root, "bike_stations"))


def carrier_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    return lk.carrier_name_collisions(load(spark, root, "carrier_codes"))


# --- trips ----------------------------------------------------------------------------

def trips_per_year_month(spark: SparkSession, root: str) -> DataFrame:
    return tr.trips_per_year_month(_trips(spark, root))


def avg_trips_per_calendar_month(spark: SparkSession, root: str) -> DataFrame:
    return tr.avg_trips_per_calendar_month(tr.trips_per_year_month(_trips(spark, root)))


def trips_per_year_rider_type(spark: SparkSession, root: str) -> DataFrame:
    return tr.trips_per_year_rider_type(_trips(spark, root))


def trips_per_hour(spark: SparkSession, root: str) -> DataFrame:
    return tr.trips_per_hour(_trips(spark, root))


def peak_hours(spark: SparkSession, root: str) -> DataFrame:
    return tr.peak_hours(tr.trips_per_hour(_trips(spark, root)))


def peak_hours_distinct_scores(spark: SparkSession, root: str) -> DataFrame:
    return tr.peak_hours_distinct_scores(tr.trips_per_hour(_trips(spark, root)))


def rider_type_hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    return tr.rider_type_hourly_profile(_trips(spark, root))


def weekday_weekend_trips(spark: SparkSession, root: str) -> DataFrame:
    return tr.weekday_weekend_trips(_trips(spark, root))


def trip_duration_bands(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_duration_bands(_trips(spark, root))


def trips_per_station(spark: SparkSession, root: str) -> DataFrame:
    return tr.trips_per_station(_trips(spark, root))


def trips_per_station_city(spark: SparkSession, root: str) -> DataFrame:
    return tr.trips_per_station_city(_trips(spark, root), load(spark, root, "bike_stations"))


def trips_per_city(spark: SparkSession, root: str) -> DataFrame:
    return tr.trips_per_city(_trips(spark, root), load(spark, root, "bike_stations"))


def station_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    return tr.station_hourly_traffic(_trips(spark, root))


def station_daily_departures(spark: SparkSession, root: str) -> DataFrame:
    return tr.station_daily_departures(_trips(spark, root))


def same_station_split(spark: SparkSession, root: str) -> DataFrame:
    return tr.same_station_split(_trips(spark, root))


def round_trip_share_per_station(spark: SparkSession, root: str) -> DataFrame:
    return tr.round_trip_share_per_station(_trips(spark, root))


def top_station_pairs(spark: SparkSession, root: str) -> DataFrame:
    return tr.top_station_pairs(_trips(spark, root))


def median_duration_per_station(spark: SparkSession, root: str) -> DataFrame:
    return tr.median_duration_per_station(_trips(spark, root))


def station_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return tr.station_name_variants(_trips(spark, root))


def approx_distinct_bikes_per_station(spark: SparkSession, root: str) -> DataFrame:
    return tr.approx_distinct_bikes_per_station(_trips(spark, root))


def approx_duration_quantiles_per_station(spark: SparkSession, root: str) -> DataFrame:
    return tr.approx_duration_quantiles_per_station(_trips(spark, root))


def dedupe_bike_trips(spark: SparkSession, root: str) -> DataFrame:
    return tr.dedupe_bike_trips(_trips(spark, root))


def station_net_flow_daily(spark: SparkSession, root: str) -> DataFrame:
    return tr.station_net_flow_daily(_trips(spark, root))


def bike_daily_utilization(spark: SparkSession, root: str) -> DataFrame:
    return tr.bike_daily_utilization(_trips(spark, root))


def bike_relocations(spark: SparkSession, root: str) -> DataFrame:
    return tr.bike_relocations(_trips(spark, root))


def sample_trips_per_rider_type(spark: SparkSession, root: str) -> DataFrame:
    return tr.sample_trips_per_rider_type(_trips(spark, root))


# --- delivered feeds ------------------------------------------------------------------

def ingest_flight_feed(spark: SparkSession, root: str) -> DataFrame:
    return sf.ingest_flight_lines(load(spark, root, "flight_feed"))


def quarantine_flight_lines(spark: SparkSession, root: str) -> DataFrame:
    return fd.quarantine_flight_lines(load(spark, root, "flight_feed"))


def ingest_trip_feed(spark: SparkSession, root: str) -> DataFrame:
    return sf.ingest_trip_lines(load(spark, root, "trip_feed"))


def quarantine_trip_lines(spark: SparkSession, root: str) -> DataFrame:
    return fd.quarantine_trip_lines(load(spark, root, "trip_feed"))


def flight_feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return fd.flight_feed_file_audit(load(spark, root, "flight_feed"))


def compact_flight_extracts(spark: SparkSession, root: str) -> DataFrame:
    return fd.compact_flight_extracts(load(spark, root, "flight_feed"))


def upsert_trip_corrections(spark: SparkSession, root: str) -> DataFrame:
    return fd.upsert_trip_corrections(load(spark, root, "trip_feed"))


def trip_correction_audit(spark: SparkSession, root: str) -> DataFrame:
    return fd.trip_correction_audit(load(spark, root, "trip_feed"))


def trip_feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    return fd.trip_feed_file_audit(load(spark, root, "trip_feed"))


def carrier_on_time_share_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return fl.carrier_on_time_share_by_hour(_flights(spark, root))


def route_delay_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return fl.route_delay_percentiles(_flights(spark, root))


def late_aircraft_delays(spark: SparkSession, root: str) -> DataFrame:
    return fl.late_aircraft_delays(load(spark, root, "flight_legs"))


def one_stop_connections(spark: SparkSession, root: str) -> DataFrame:
    return fl.one_stop_connections(_flights(spark, root))


def load_flight_partitions(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Adds the delivered flights to the table at ``target``, or to a new one under the shared folder."""
    return fd.load_flight_partitions(load(spark, root, "flight_feed"), target or scratch_path(spark, "flights"))


def load_station_history(spark: SparkSession, root: str) -> DataFrame:
    return sn.station_history(load(spark, root, "station_lists"))


def departures_per_station_version(spark: SparkSession, root: str) -> DataFrame:
    return sn.departures_per_station_version(_trips(spark, root), load(spark, root, "station_lists"))


def station_dock_pressure(spark: SparkSession, root: str) -> DataFrame:
    return sn.station_dock_pressure(_trips(spark, root), load(spark, root, "bike_stations"))


def unknown_carrier_codes(spark: SparkSession, root: str) -> DataFrame:
    return fd.unknown_carrier_codes(load(spark, root, "flight_feed"), load(spark, root, "carrier_codes"))


# --- reports --------------------------------------------------------------------------

def station_hourly_report_lines(spark: SparkSession, root: str) -> DataFrame:
    return rp.report_lines(tr.station_hourly_traffic(_trips(spark, root)), "station_hourly_traffic")


def trip_reports(spark: SparkSession, root: str, strict: bool = False) -> dict[str, DataFrame]:
    """The bike reports over all delivered trips, by name."""
    return pb.trip_reports(load(spark, root, "trip_feed"), load(spark, root, "bike_stations"),
                           scratch_path(spark, "published-trips"), strict)


def flight_reports(spark: SparkSession, root: str, strict: bool = False) -> dict[str, DataFrame]:
    """The airline reports over all delivered flights, by name."""
    return pb.flight_reports(load(spark, root, "flight_feed"), load(spark, root, "carrier_codes"),
                             load(spark, root, "cancel_reasons"), scratch_path(spark, "published-flights"), strict)


def publish_trip_reports(spark: SparkSession, root: str) -> DataFrame:
    return pb.report_table(trip_reports(spark, root))


def publish_flight_reports(spark: SparkSession, root: str) -> DataFrame:
    return pb.report_table(flight_reports(spark, root))


def delay_report_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Writes the delay counts as report text under the shared folder, then reads them back."""
    path = scratch_path(spark, "delay-report")
    rp.write_report(fl.delays_per_airport_month(_flights(spark, root)), path, "delays_per_airport_month")
    return rp.read_report(spark, path, "delays_per_airport_month")


# --- over time ------------------------------------------------------------------------

def airport_delay_before_departure(spark: SparkSession, root: str) -> DataFrame:
    return fl.airport_delay_before_departure(_legs(spark, root))


def peak_bikes_in_use(spark: SparkSession, root: str) -> DataFrame:
    return tr.peak_bikes_in_use(_trips(spark, root), load(spark, root, "bike_stations"))


def plan_bike_moves(spark: SparkSession, root: str) -> DataFrame:
    return rb.plan_bike_moves(tr.station_net_flow_daily(_trips(spark, root)), load(spark, root, "bike_stations"))


def station_demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    return dm.station_demand_shifts(_trips(spark, root))


def active_bikes_last_30_days(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Stores the daily summaries, at ``target`` if given, and answers from them."""
    path = target or scratch_path(spark, "daily-bikes")
    dm.daily_bike_summaries(_trips(spark, root)).write.parquet(path)
    return dm.active_bikes(spark.read.parquet(path))


def frequent_station_chains(spark: SparkSession, root: str) -> DataFrame:
    return ch.frequent_station_chains(_trips(spark, root))


def monthly_trip_totals_per_delivery(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Loads the delivered files that are new to the totals at ``target``, or to new ones."""
    return tt.monthly_trip_totals_per_delivery(load(spark, root, "trip_feed"), target or scratch_path(spark, "trip-totals"))


def trips_by_place_and_time(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return ly.trips_by_place_and_time(load(spark, root, "timed_rides"), load(spark, root, "bike_stations"),
                                      target or scratch_path(spark, "trips-by-place"))


# --- continuous jobs ------------------------------------------------------------------
# Each run replays the delivered files one per step and returns the final state. With a
# ``state`` folder kept from an earlier run, only files that are new since then are
# processed; without one, a new folder under the shared checkpoint folder is taken.

def resume_trip_ingest_after_stop(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Ingests the trip files, stopping midway and restarting from the checkpoint."""
    return st.resume_trip_ingest(spark, load(spark, root, "trip_feed"),
                                 state or scratch_path(spark, "resume-trip-ingest"), stop_midway=True)


def streaming_station_hourly_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    run = st.WatermarkedTrips(spark, load(spark, root, "trip_feed"), state or scratch_path(spark, "station-hourly"))
    return run.station_hourly_counts()


def streaming_late_trips_per_file(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    run = st.WatermarkedTrips(spark, load(spark, root, "trip_feed"), state or scratch_path(spark, "late-trips"))
    return run.late_trips_per_file()


def streaming_dedup_trip_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return st.dedup_trip_counts(spark, load(spark, root, "trip_feed"), state or scratch_path(spark, "dedup-trips"))


def streaming_flight_daily_counts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return st.streaming_flight_daily_counts(spark, load(spark, root, "flight_feed"),
                                            state or scratch_path(spark, "flight-daily"))


def streaming_peak_hours(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    return st.streaming_peak_hours(spark, load(spark, root, "trip_feed"), state or scratch_path(spark, "peak-hours"))


def streaming_bike_sessions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Streams the trips table. Trips that replace it are stored as files first; as those are
    new on every run, no ``state`` can be kept for them."""
    if isinstance(root, Catalog) and "bike_trips" in root.overrides:
        if state:
            raise ValueError("bike sessions keep state for a trips table only, not for delivered files")
        path = scratch_path(spark, "replaced-trips")
        root.table(spark, "bike_trips").write.parquet(path)
    else:
        path = table_path(root.root if isinstance(root, Catalog) else root, "bike_trips")
    return ss.streaming_bike_sessions(spark, path, state or scratch_path(spark, "bike-sessions"))


# --- networks -------------------------------------------------------------------------

def airport_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return gr.airport_pagerank(_flights(spark, root))


def route_graph_components(spark: SparkSession, root: str) -> DataFrame:
    return gr.route_graph_components(_flights(spark, root))


def hops_from_hub(spark: SparkSession, root: str) -> DataFrame:
    return gr.hops_from_hub(_flights(spark, root))


def airport_clustering(spark: SparkSession, root: str) -> DataFrame:
    return gr.airport_clustering(_flights(spark, root))


def earliest_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return gr.earliest_arrivals(_legs(spark, root))


def station_flow_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return gr.station_flow_pagerank(_trips(spark, root))


# --- models and forecasts -------------------------------------------------------------

def flight_delay_classifier(spark: SparkSession, root: str) -> DataFrame:
    return md.flight_delay_classifier(_flights(spark, root))


def trip_duration_regressor(spark: SparkSession, root: str) -> DataFrame:
    return md.trip_duration_regressor(_trips(spark, root))


def flight_delay_holdout(spark: SparkSession, root: str) -> DataFrame:
    return md.flight_delay_holdout(load(spark, root, "flight_legs"))


def trip_duration_holdout(spark: SparkSession, root: str) -> DataFrame:
    return md.trip_duration_holdout(load(spark, root, "timed_rides"))


def station_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    return md.station_demand_forecast(_trips(spark, root))


def station_location_clusters(spark: SparkSession, root: str) -> DataFrame:
    return md.station_location_clusters(load(spark, root, "bike_stations"), _trips(spark, root))
