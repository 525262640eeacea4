"""Models and forecasts evaluated on held-out rows against simple baselines."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from support import data_dir
from wayfare import jobs
from wayfare.plans import models as md
from wayfare.sources.tables import read_table


def test_delay_classifier_holds_to_the_base_rate(spark):
    # Late departures in the test tables barely depend on carrier, airport, month,
    # weekday or hour (no group is near half late), so the classifier is held to the
    # majority class in accuracy and to a constant rate, fitted on the training
    # flights, in log loss.
    root = data_dir("sf0.01")
    flights = read_table(spark, root, "flight_records").where(
        F.col("dep_delay_new").isNotNull() & F.col("crs_dep_time").rlike("^[0-9]{4}$"))
    train = flights.where(~md.held_out("fl_date", "carrier", "fl_num", "crs_dep_time", "tail_num"))
    rate = train.agg(F.avg((F.col("dep_delay_new") > 15).cast("double"))).collect()[0][0]
    every = jobs.flight_delay_classifier(spark, root).cache()
    assert every.count() == read_table(spark, root, "flight_records").where(
        F.col("crs_dep_time").rlike("^[0-9]{4}$")).count()
    scored = every.where("held_out AND label IS NOT NULL")
    p = F.least(F.greatest(F.col("probability"), F.lit(1e-12)), F.lit(1 - 1e-12))
    y = F.col("label")
    r = scored.agg(F.avg((y == F.col("prediction")).cast("double")).alias("acc"), F.avg(y).alias("pos"),
                   F.count(F.lit(1)).alias("n"), F.min("probability").alias("lo"), F.max("probability").alias("hi"),
                   F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("model_loss"),
                   F.avg(-(y * F.lit(math.log(rate)) + (1 - y) * F.lit(math.log(1 - rate)))).alias("base_loss")
                   ).collect()[0]
    assert r.n > 0 and 0.0 <= r.lo <= r.hi <= 1.0
    assert r.acc >= max(r.pos, 1 - r.pos) - 0.01
    assert r.model_loss <= r.base_loss * 1.02


def test_duration_regressor_holds_to_the_training_mean(spark):
    # The test tables' durations carry no pattern by station pair, hour or rider type
    # (per-pair means do worse than the overall mean on held-out trips), so the model
    # is held to doing no worse than a constant fitted on the training trips.
    trips = read_table(spark, data_dir("sf0.01"), "bike_trips")
    train = (trips.where(F.col("start_ts").isNotNull() & F.col("duration_s").between(1, 86400)
                         & F.col("end_terminal").isNotNull()).dropDuplicates(["trip_id"])
             .where(~md.held_out("trip_id")))
    mean_log = train.agg(F.avg(F.log("duration_s"))).collect()[0][0]
    every = jobs.trip_duration_regressor(spark, data_dir("sf0.01")).cache()
    assert every.count() == trips.where(F.col("start_ts").isNotNull() & F.col("end_terminal").isNotNull()).select(
        "trip_id").distinct().count()
    scored = every.where(F.col("held_out") & F.col("duration_s").between(1, 86400))
    r = scored.agg(F.sqrt(F.avg((F.log("duration_s") - F.log("predicted_s")) ** 2)).alias("model"),
                   F.sqrt(F.avg((F.log("duration_s") - F.lit(mean_log)) ** 2)).alias("base"),
                   F.min("predicted_s").alias("lo")).collect()[0]
    assert r.lo > 0
    assert r.model <= r.base * 1.02


def test_forecast_backtest_beats_zero(spark):
    trips = read_table(spark, data_dir("sf0.1"), "bike_trips")
    last = trips.agg(F.max(F.to_date("start_ts"))).collect()[0][0]
    history = trips.where(F.to_date("start_ts") < F.lit(last.isoformat()).cast("date"))
    forecast = md.station_demand_forecast(history)
    assert {r.day for r in forecast.select("day").distinct().collect()} <= {last}
    actual = (trips.where(F.to_date("start_ts") == F.lit(last.isoformat()).cast("date"))
              .groupBy(F.col("start_station").alias("station"), F.hour("start_ts").alias("hour")).count())
    both = forecast.join(actual, ["station", "hour"], "full").fillna(0, ["expected_n", "count"])
    # A mean forecast minimises squared error; with sparse hourly counts the absolute
    # error would favour forecasting zero everywhere.
    r = both.agg(F.sum((F.col("expected_n") - F.col("count")) ** 2).alias("model"),
                 F.sum(F.col("count") ** 2).alias("zero")).collect()[0]
    assert r.model < r.zero


def test_clusters_assign_nearest_center(spark):
    rows = jobs.station_location_clusters(spark, data_dir("sf0.01")).collect()
    stations = read_table(spark, data_dir("sf0.01"), "bike_stations").select("name").distinct().count()
    assert len(rows) == stations
    centers = {r.cluster: (r.center_lat, r.center_long) for r in rows}
    assert len(centers) == 5
    for r in rows:
        d = {c: math.dist((r.lat, r.long), xy) for c, xy in centers.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
    assert all(isinstance(r.trips, int) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_delays_of_a_later_year_beat_a_constant(spark, folder):
    root = data_dir(folder)
    legs = read_table(spark, root, "flight_legs").where("dep_delay_new IS NOT NULL")
    rate = legs.where("fl_date < '2023-01-01'").agg(F.avg((F.col("dep_delay_new") > 15).cast("double"))).collect()[0][0]
    scored = jobs.flight_delay_holdout(spark, root)
    late = F.col("late").cast("double")
    r = scored.agg(F.count("p_late").alias("n"), F.avg((F.col("p_late") - late) ** 2).alias("model"),
                   F.avg((F.lit(rate) - late) ** 2).alias("constant")).collect()[0]
    assert r.n == legs.where("fl_date >= '2023-01-01'").count()
    assert r.model <= 0.95 * r.constant, r


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_durations_of_later_trips_beat_the_median(spark, folder):
    root = data_dir(folder)
    trips = read_table(spark, root, "timed_rides").where("start_ts IS NOT NULL AND duration_s > 0")
    start = F.lit("2022-09-01 00:00:00").cast("timestamp_ntz")
    median = trips.where(F.col("start_ts") < start).agg(F.median("duration_s")).collect()[0][0]
    scored = jobs.trip_duration_holdout(spark, root)
    r = scored.agg(F.count("predicted_s").alias("n"), F.avg(F.abs(F.col("predicted_s") - F.col("duration_s"))).alias("model"),
                   F.avg(F.abs(F.lit(median) - F.col("duration_s"))).alias("constant")).collect()[0]
    assert r.n == trips.where(F.col("start_ts") >= start).count()
    assert r.model <= 0.9 * r.constant, r
