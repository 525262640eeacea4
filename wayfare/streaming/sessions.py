"""Bike sessions: runs of trip starts less than a gap apart, kept up to date over a stream.

A session is a maximal run of one bike's start times in which each start is less
than ``gap`` after the previous one; it ends ``gap`` after its last start. Sessions
are held as intervals (first start, last start, rows), which merge exactly: two
intervals of a bike join when the later one starts less than ``gap`` after the
latest start seen before it.

Rows are first grouped into sessions within (bike, day) buckets in parallel, so a
bike with a large share of all trips is not ordered in one task; only the few
intervals per bucket are then merged per bike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.schemas import TABLE_SCHEMAS, struct
from wayfare.streaming.filestream import step_path

INTERVAL_SCHEMA = struct([("bike_id", "int"), ("first_start", "timestamp_ntz"),
                          ("last_start", "timestamp_ntz"), ("n", "bigint")])


def _gap(gap: dt.timedelta):
    return F.make_dt_interval(secs=F.lit(int(gap.total_seconds())))


def session_intervals(trips: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Sessions of the rows of ``trips`` with a start time, as intervals."""
    rows = trips.select("bike_id", "start_ts").where(F.col("start_ts").isNotNull())
    in_day = Window.partitionBy("bike_id", "_day").orderBy("start_ts")
    prev = F.lag("start_ts").over(in_day)
    flagged = (rows.withColumn("_day", F.to_date("start_ts"))
               .withColumn("_new", (prev.isNull() | (F.col("start_ts") >= prev + _gap(gap))).cast("int")))
    grouped = flagged.withColumn("_g", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0)))
    per_day = grouped.groupBy("bike_id", "_day", "_g").agg(
        F.min("start_ts").alias("first_start"), F.max("start_ts").alias("last_start"),
        F.count(F.lit(1)).alias("n"))
    return merge_intervals(per_day.select("bike_id", "first_start", "last_start", "n"), gap)


def merge_intervals(intervals: DataFrame, gap: dt.timedelta) -> DataFrame:
    """Merge a bike's intervals that lie less than ``gap`` apart (or overlap)."""
    w = Window.partitionBy("bike_id").orderBy("first_start", "last_start")
    reach = F.max("last_start").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = intervals.withColumn(
        "_new", (reach.isNull() | (F.col("first_start") >= reach + _gap(gap))).cast("int"))
    grouped = flagged.withColumn("_g", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return grouped.groupBy("bike_id", "_g").agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"),
        F.sum("n").cast("bigint").alias("n")).drop("_g")


def as_sessions(intervals: DataFrame, gap: dt.timedelta) -> DataFrame:
    return intervals.select("bike_id", F.col("first_start").alias("session_start"),
                            (F.col("last_start") + _gap(gap)).alias("session_end"), "n")


def bike_sessions(trips: DataFrame, gap: dt.timedelta = dt.timedelta(minutes=30)) -> DataFrame:
    """Batch form: one row per (bike_id, session_start) with session_end and rows."""
    return as_sessions(session_intervals(trips, gap), gap)


BIKE_SESSIONS_SQL = """
WITH r AS (SELECT bike_id, start_ts FROM bike_trips WHERE start_ts IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(start_ts) OVER w IS NULL
                       OR start_ts >= lag(start_ts) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new
      FROM r WINDOW w AS (PARTITION BY bike_id ORDER BY start_ts)),
g AS (SELECT *, sum(new) OVER (PARTITION BY bike_id ORDER BY start_ts
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS grp FROM f)
SELECT bike_id, min(start_ts) AS session_start, max(start_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS n
FROM g GROUP BY bike_id, grp
"""


def streaming_bike_sessions(spark: SparkSession, trips_path: str, state_dir: str,
                            gap: dt.timedelta = dt.timedelta(minutes=30),
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions over a stream of trip files, with the session state checkpointed per batch.

    Each batch's rows become intervals, which are added as ``intervals/step=<batch>``; no
    batch reads or rewrites what earlier ones left. Intervals of different batches merge
    exactly, so that is done once, when the sessions are read. The query's checkpoint
    records which files are done, so a restart resumes cleanly.
    """
    state = state_dir.rstrip("/")
    reader = spark.readStream.schema(TABLE_SCHEMAS["bike_trips"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The source takes a folder or a pattern; this pattern fits the one name, be it a file or a folder.
    path = trips_path.rstrip("/")
    stream = reader.parquet(f"{path[:-1]}[{path[-1]}]")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session_intervals(batch, gap).select(*INTERVAL_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
            step_path(state, "intervals", batch_id))

    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{state}/_progress").trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        intervals = spark.read.schema(INTERVAL_SCHEMA).parquet(f"{state}/intervals")
    except AnalysisException:  # no file has come yet
        intervals = spark.createDataFrame([], INTERVAL_SCHEMA)
    return as_sessions(merge_intervals(intervals.select(*INTERVAL_SCHEMA.fieldNames()), gap), gap)
