"""Monthly trip totals kept current as files and corrections are delivered.

A target folder holds one folder per load and the table ``loads``, which names those that
were completed. A load reads the newest state, not earlier files: each trip that a delivery
changes takes its old values out of the old month and adds the new ones to the new month.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.plans.feeds import VERSION_ORDER, trip_versions
from wayfare.schemas import TRIP_LINE
from wayfare.sources.feeds import classify_lines, rejects

DELIVERY = ["received_at", "feed_file"]
MONTH = ["year", "month"]
_VALUES = ["start_ts", "duration_s"]


def _completed(spark: SparkSession, target: str) -> list[str]:
    """Folders of the completed loads, oldest first."""
    try:
        return [row["folder"] for row in spark.read.parquet(f"{target}/loads").orderBy("number").collect()]
    except AnalysisException:  # nothing loaded yet
        return []


def month_changes(versions: DataFrame, current: DataFrame | None) -> DataFrame:
    """What each delivery adds to the totals of each month: ``trips`` and ``ride_s``, possibly negative.

    ``versions`` are the delivered rows, ``current`` the latest row of every trip before them.
    """
    lines = versions.groupBy("trip_id", *DELIVERY).agg(F.max(F.struct(*VERSION_ORDER, *_VALUES)).alias("row"))
    if current is not None:
        known = current.join(versions.select("trip_id").distinct(), "trip_id", "left_semi")
        lines = lines.unionByName(known.select("trip_id", F.struct(*VERSION_ORDER, *_VALUES).alias("row")),
                                  allowMissingColumns=True)
    # The row known before any delivery has none of its own and comes first.
    in_order = Window.partitionBy("trip_id").orderBy(F.col("received_at").asc_nulls_first(), "feed_file")
    steps = (lines.withColumn("after", F.max("row").over(in_order)).withColumn("before", F.lag("after").over(in_order))
             .where("received_at is not null and (before is null or before <> after)"))

    def part(row: str, sign: int):
        return F.struct(F.year(f"{row}.start_ts").alias("year"), F.month(f"{row}.start_ts").alias("month"),
                        F.lit(sign).alias("trips"), (sign * F.coalesce(f"{row}.duration_s", F.lit(0))).cast("bigint").alias("ride_s"))

    return (steps.select(*DELIVERY, F.explode(F.array(part("before", -1), part("after", 1))).alias("change"))
            .select(*DELIVERY, "change.*").where("year is not null")
            .groupBy(*DELIVERY, *MONTH).agg(F.sum("trips").alias("trips"), F.sum("ride_s").alias("ride_s"))
            .where("trips <> 0 or ride_s <> 0"))


def load_trip_deliveries(trip_feed: DataFrame, target: str) -> None:
    """Load the deliveries of ``trip_feed`` that ``target`` lacks, in the order of their arrival.

    Malformed lines are set aside in the load's ``quarantine``. A load that fails leaves the
    totals as they were, and loading the same files again changes nothing.
    """
    spark, target = trip_feed.sparkSession, target.rstrip("/")
    done = _completed(spark, target)
    if done:
        known = spark.read.parquet(*[f"{folder}/deliveries" for folder in done])
        trip_feed = trip_feed.join(known, DELIVERY, "left_anti")
    if trip_feed.isEmpty():
        return
    folder = f"{target}/load-{len(done) + 1:06d}-{uuid.uuid4().hex[:8]}"

    def newest(name: str) -> DataFrame | None:
        return spark.read.parquet(f"{done[-1]}/{name}") if done else None

    trip_feed.select(*DELIVERY).distinct().write.parquet(f"{folder}/deliveries")
    rejects(classify_lines(trip_feed, TRIP_LINE)).write.parquet(f"{folder}/quarantine")
    trip_versions(trip_feed).select("trip_id", *VERSION_ORDER, *_VALUES).write.parquet(f"{folder}/versions")
    versions, current, totals = spark.read.parquet(f"{folder}/versions"), newest("trips"), newest("totals")
    month_changes(versions, current).write.parquet(f"{folder}/changes")
    changes = spark.read.parquet(f"{folder}/changes")

    both = versions if current is None else versions.unionByName(current)
    (both.groupBy("trip_id").agg(F.max(F.struct(*VERSION_ORDER, *_VALUES)).alias("row")).select("trip_id", "row.*")
     .write.parquet(f"{folder}/trips"))
    # The totals before the load come first in each month and have no delivery.
    steps = changes if totals is None else changes.unionByName(totals, allowMissingColumns=True)
    so_far = Window.partitionBy(*MONTH).orderBy(F.col("received_at").asc_nulls_first(), "feed_file")
    (steps.withColumns({"trips": F.sum("trips").over(so_far), "ride_s": F.sum("ride_s").over(so_far)})
     .where("received_at is not null").write.parquet(f"{folder}/history"))
    (steps.groupBy(*MONTH).agg(F.sum("trips").alias("trips"), F.sum("ride_s").alias("ride_s"))
     .write.parquet(f"{folder}/totals"))
    spark.createDataFrame([(len(done) + 1, folder)], "number int, folder string").write.mode("append").parquet(f"{target}/loads")


def monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    """The current totals of every month: ``year``, ``month``, ``trips`` and ``ride_s``."""
    return spark.read.parquet(f"{_completed(spark, target.rstrip('/'))[-1]}/totals")


def monthly_trip_totals_per_delivery(trip_feed: DataFrame, target: str) -> DataFrame:
    """Load what is new in ``trip_feed`` and list every monthly total that a delivery changed, with its value after it."""
    load_trip_deliveries(trip_feed, target)
    spark = trip_feed.sparkSession
    return (spark.read.parquet(*[f"{folder}/history" for folder in _completed(spark, target.rstrip("/"))])
            .select(*DELIVERY, *MONTH, "trips", "ride_s"))
