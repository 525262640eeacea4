"""Learned and forecast views: delay classifier, duration regressor, demand forecast, clusters.

Models are Spark MLlib pipelines, trained and applied on the executors. Every row
with usable features is scored; a ``held_out`` column marks the rows kept out of
training, chosen by a hash of stable row fields (so the split does not depend on
partitioning and reruns give the same sets), which is where the model is evaluated.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def held_out(*cols: str, share_pct: int = 20) -> Column:
    """True for about ``share_pct`` percent of rows, chosen by a hash of ``cols``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(100)) < share_pct


def _categorical(names: list[str]) -> list:
    stages = []
    for c in names:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in names], outputCols=[f"{c}_oh" for c in names],
                                handleInvalid="keep"))
    return stages


def flight_delay_classifier(flights: DataFrame, threshold_min: float = 15.0, reg_param: float = 0.1) -> DataFrame:
    """Logistic regression for "departs more than ``threshold_min`` minutes late".

    Features: carrier, origin, destination, month, weekday and scheduled hour. Trained
    on flights with a known delay outside the held-out share; returns every flight
    (one without a scheduled hour has an hour class of its own), its label (null when the delay is unknown), probability,
    prediction and whether it was held out.
    """
    hour = F.when(F.col("crs_dep_time").rlike("^[0-9]{4}$"), F.substring("crs_dep_time", 1, 2)).otherwise("?")
    rows = (flights
            .select("fl_date", "carrier", "fl_num", "tail_num", "crs_dep_time",
                    F.coalesce("origin", F.lit("?")).alias("origin"), F.coalesce("dest", F.lit("?")).alias("dest"),
                    F.col("month").cast("string").alias("month_s"), F.col("day_of_week").cast("string").alias("dow_s"),
                    hour.alias("hour_s"),
                    (F.col("dep_delay_new") > threshold_min).cast("double").alias("label")))
    rows = rows.withColumn("held_out", held_out("fl_date", "carrier", "fl_num", "crs_dep_time", "tail_num"))
    cats = ["carrier", "origin", "dest", "month_s", "dow_s", "hour_s"]
    pipeline = Pipeline(stages=_categorical(cats) + [
        VectorAssembler(inputCols=[f"{c}_oh" for c in cats], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=reg_param)])
    model = pipeline.fit(rows.where(~F.col("held_out") & F.col("label").isNotNull()))
    scored = model.transform(rows)
    return scored.select("fl_date", "carrier", "fl_num", "origin", "dest", "label",
                         vector_to_array("probability")[1].alias("probability"), "prediction", "held_out")


def trip_duration_regressor(trips: DataFrame) -> DataFrame:
    """Gradient-boosted trees for log trip duration from station pair, hour, weekday and rider type.

    Trips of a positive duration outside the held-out share train the model; every
    trip with a start time and an end station is scored, with its actual duration
    (which may be missing), the predicted seconds and whether it was held out.
    """
    rows = (trips.where(F.col("start_ts").isNotNull() & F.col("end_terminal").isNotNull())
            .select("trip_id", "start_terminal", "end_terminal", "duration_s",
                    F.hour("start_ts").alias("hour"), F.dayofweek("start_ts").alias("dow"),
                    F.coalesce("rider_type", F.lit("?")).alias("rider_type"),
                    (F.col("start_terminal") == F.col("end_terminal")).cast("double").alias("round_trip"),
                    F.when(F.col("duration_s") > 0, F.log("duration_s")).alias("label"))
            .dropDuplicates(["trip_id"])
            .withColumn("held_out", held_out("trip_id")))
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="rider_type", outputCol="rider_ix", handleInvalid="keep"),
        VectorAssembler(inputCols=["start_terminal", "end_terminal", "hour", "dow", "rider_ix", "round_trip"],
                        outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="label", maxIter=40, maxDepth=3, stepSize=0.05,
                     minInstancesPerNode=50, subsamplingRate=0.8, maxBins=128, seed=7)])
    model = pipeline.fit(rows.where(~F.col("held_out") & F.col("label").isNotNull()))
    scored = model.transform(rows)
    return scored.select("trip_id", "start_terminal", "end_terminal", "hour", "dow", "rider_type", "duration_s",
                         F.exp("prediction").alias("predicted_s"), "held_out")


def _report(what: str, scored: DataFrame, model, constant) -> None:
    """Log a model's mean error on later rows beside that of a constant."""
    row = scored.agg(F.avg(model).alias("model"), F.avg(constant).alias("constant")).collect()[0]
    if row["model"] is not None:
        log.warning("%s: mean error %.5f, of a constant %.5f", what, row["model"], row["constant"])


def flight_delay_holdout(legs: DataFrame, since: dt.date = dt.date(2023, 1, 1), threshold_min: float = 15.0,
                         effect_variance: float = 0.1) -> DataFrame:
    """Probability of a late departure for flights from ``since`` on, learned from earlier ones.

    Only what is known before the day is used: carrier, airports, month, hour, and how many flights
    the aircraft is scheduled for earlier that day, as delays pass on from leg to leg. Effects
    are held back by a normal prior of variance ``effect_variance``, so that few flights do not
    mislead. The squared error is logged beside that of the earlier share of late flights.
    """
    alone = F.when(F.col("tail_num").isNull(), F.col("flight_id"))
    turn = Window.partitionBy("tail_num", "fl_date", alone).orderBy("crs_dep_time", "flight_id")
    rows = (legs.withColumn("leg", F.row_number().over(turn))
            .where(F.col("dep_delay_new").isNotNull() & F.col("fl_date").isNotNull())
            .select("flight_id", "fl_date", (F.col("dep_delay_new") > threshold_min).alias("late"),
                    *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c)
                      for c in ("carrier", "origin", "dest", "month", "leg")],
                    F.coalesce(F.substring("crs_dep_time", 1, 2), F.lit("?")).alias("hour"))
            .withColumn("label", F.col("late").cast("double")))
    known = ["carrier", "origin", "dest", "month", "hour", "leg"]
    start = F.lit(since.isoformat()).cast("date")
    train, later = rows.where(F.col("fl_date") < start), rows.where(F.col("fl_date") >= start)
    rate, n = train.agg(F.avg("label"), F.count("label")).collect()[0]
    if rate is None or rate in (0.0, 1.0):  # nothing to tell apart
        return later.select("flight_id", "late", F.lit(rate or 0.0).alias("p_late"))
    model = Pipeline(stages=_categorical(known) + [
        VectorAssembler(inputCols=[f"{c}_oh" for c in known], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, standardization=False,
                           regParam=1 / (n * effect_variance))]).fit(train)
    scored = model.transform(later).select("flight_id", "late", vector_to_array("probability")[1].alias("p_late"))
    label = F.col("late").cast("double")
    _report("late departures", scored, (F.col("p_late") - label) ** 2, (F.lit(rate) - label) ** 2)
    return scored


def trip_duration_holdout(trips: DataFrame, since: dt.datetime = dt.datetime(2022, 9, 1)) -> DataFrame:
    """Predicted seconds of trips that start from ``since`` on, learned from earlier ones.

    A linear model of the log duration from both stations, rider type and hour, robust to
    the few very long trips. The absolute error is logged beside that of the earlier median.
    """
    known = ["start_terminal", "end_terminal", "rider_type", "hour"]
    rows = (trips.where(F.col("start_ts").isNotNull() & (F.col("duration_s") > 0))
            .withColumn("hour", F.hour("start_ts"))
            .select("trip_id", "start_ts", "duration_s", F.log("duration_s").alias("label"),
                    (F.col("start_terminal").eqNullSafe(F.col("end_terminal"))).cast("double").alias("round_trip"),
                    *[F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in known]))
    start = F.lit(since.isoformat(sep=" ")).cast("timestamp_ntz")
    train, later = rows.where(F.col("start_ts") < start), rows.where(F.col("start_ts") >= start)
    median = train.agg(F.percentile_approx("duration_s", 0.5, 10000)).collect()[0][0]
    if median is None:
        return later.select("trip_id", "duration_s", F.lit(1.0).alias("predicted_s"))
    model = Pipeline(stages=_categorical(known) + [
        VectorAssembler(inputCols=[*[f"{c}_oh" for c in known], "round_trip"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="label", loss="huber", regParam=0.001, maxIter=100)]).fit(train)
    scored = model.transform(later).select("trip_id", "duration_s", F.exp("prediction").alias("predicted_s"))
    _report("trip durations", scored, F.abs(F.col("predicted_s") - F.col("duration_s")),
            F.abs(F.lit(median) - F.col("duration_s")))
    return scored


def station_demand_forecast(trips: DataFrame, recent_days: int = 28) -> DataFrame:
    """Departures per start station and hour expected on the day after the last trip day.

    The forecast blends, half and half, the station-hour mean over the last
    ``recent_days`` days and its mean over every earlier day of the same weekday
    as the forecast day; days without departures count as zero. The first and
    last trip days are the only values brought to the driver.
    """
    started = trips.where(F.col("start_ts").isNotNull()).select(
        F.col("start_station").alias("station"), F.to_date("start_ts").alias("day"), F.hour("start_ts").alias("hour"))
    first, last = started.agg(F.min("day"), F.max("day")).collect()[0]
    if last is None:
        return started.select("station", "day", "hour", F.lit(0.0).alias("expected_n")).limit(0)
    target = last + dt.timedelta(days=1)
    span = (last - first).days + 1
    recent = min(recent_days, span)
    same_weekdays = sum(1 for i in range(span) if (first + dt.timedelta(days=i)).weekday() == target.weekday())
    cutoff = F.lit((last - dt.timedelta(days=recent)).isoformat()).cast("date")
    counts = started.groupBy("station", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    same_day = F.dayofweek("day") == F.dayofweek(F.lit(target.isoformat()).cast("date"))
    agg = counts.groupBy("station", "hour").agg(
        F.sum(F.when(F.col("day") > cutoff, F.col("n")).otherwise(0)).alias("_recent"),
        F.sum(F.when(same_day, F.col("n")).otherwise(0)).alias("_same"))
    same_mean = F.col("_same") / F.lit(same_weekdays) if same_weekdays else F.col("_recent") / F.lit(recent)
    return agg.select("station", F.lit(target.isoformat()).cast("date").alias("day"), "hour",
                      (0.5 * F.col("_recent") / F.lit(recent) + 0.5 * same_mean).alias("expected_n"))


def station_location_clusters(bike_stations: DataFrame, trips: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """k-means of station coordinates, each station weighted by the trips that start there.

    Stations come from the station file (last line per name); returns each station
    with its trip count, cluster and that cluster's center.
    """
    latest = Window.partitionBy("name").orderBy(F.col("line_no").desc())
    stations = (bike_stations.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
                .select("name", "station_id", "city", "lat", "long"))
    volume = trips.groupBy(F.col("start_station").alias("name")).agg(F.count(F.lit(1)).alias("trips"))
    rows = stations.join(volume, "name", "left").withColumn("trips", F.coalesce("trips", F.lit(0)))
    rows = rows.withColumn("weight", F.col("trips").cast("double") + F.lit(1.0))
    features = VectorAssembler(inputCols=["lat", "long"], outputCol="features").transform(rows)
    model = KMeans(k=k, seed=seed, weightCol="weight", featuresCol="features", predictionCol="cluster").fit(features)
    centers = model.clusterCenters()
    center_rows = features.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)], "cluster int, center_lat double, center_long double")
    return (model.transform(features).join(F.broadcast(center_rows), "cluster")
            .select("station_id", "name", "city", "lat", "long", "trips", "cluster", "center_lat", "center_long"))
