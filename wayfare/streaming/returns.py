"""Bikes that left a station and did not arrive anywhere in time, from two running streams.

Departures and arrivals come as files in two folders, each roughly in order of time. They
are joined as streams: a departure waits until its arrival comes or its time is over,
and an arrival until no departure can need it any more, so the state holds the trips
of the last hours only. For many open trips, set
``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider, which keeps them on disk.

Spark keeps the progress, the waiting trips and the list of finished output files in the state
folder. After a stop the next run goes on where the last one ended, and no bike is reported twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfare.schemas import struct

DEPARTURE_SCHEMA = struct([("trip_id", "bigint"), ("bike_id", "int"), ("start_terminal", "int"),
                           ("start_ts", "timestamp_ntz")])
ARRIVAL_SCHEMA = struct([("trip_id", "bigint"), ("end_ts", "timestamp_ntz")])
END_OF_TIME = dt.datetime(9999, 1, 1)


def _moment(column: str) -> Column:
    """A wall-clock time as the moment it names in UTC: watermarks need moments, and here no
    session's time zone can shift them."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(column)))


def _files(spark: SparkSession, folder: str, schema, max_files: int | None) -> DataFrame:
    """A folder as a stream; it may still be missing, which only a pattern allows."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = folder.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def report_unreturned_bikes(spark: SparkSession, departures: str, arrivals: str, state_dir: str,
                            within: dt.timedelta = dt.timedelta(hours=12),
                            disorder: dt.timedelta = dt.timedelta(hours=1), ended: bool = False,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files that are new in both folders and return every departure reported so far.

    A departure is settled by an arrival with its ``trip_id`` from its start to ``within``
    later, both ends included. It is reported once both streams are past that time and ``disorder``,
    by which files may come out of order; rows later than that are not considered. With ``ended``
    nothing more will come, and the departures that still wait are judged too. Rows
    without a trip id or time take no part.
    """
    state = state_dir.rstrip("/")
    slack = f"{int(disorder.total_seconds() * 1000)} milliseconds"

    def stream(folder: str, schema, time: str) -> DataFrame:
        end_marks = _files(spark, f"{state}/end_marks", struct([("mark", "timestamp_ntz")]), None)
        rows = _files(spark, folder, schema, max_files_per_trigger)
        rows = rows.where(F.col("trip_id").isNotNull() & F.col(time).isNotNull())
        # A mark needs an id, as rows without one are dropped before they move the watermark. The
        # marks of both streams settle each other. No filter on times may follow the join: Spark
        # would apply it before the watermark, to the marks too.
        marks = end_marks.select(F.lit(0).cast("bigint").alias("trip_id"), F.col("mark").alias(time))
        return (rows.unionByName(marks, allowMissingColumns=True)
                .withColumn("_at", _moment(time)).withWatermark("_at", slack))

    if ended:
        spark.createDataFrame([(END_OF_TIME,)], "mark timestamp_ntz").write.mode("overwrite").parquet(f"{state}/end_marks")
    left = stream(departures, DEPARTURE_SCHEMA, "start_ts").alias("d")
    came = stream(arrivals, ARRIVAL_SCHEMA, "end_ts").alias("a")
    in_time = ((F.col("d.trip_id") == F.col("a.trip_id")) & (F.col("a._at") >= F.col("d._at"))
               & (F.col("a._at") <= F.col("d._at") + F.expr(f"INTERVAL '{int(within.total_seconds())}' SECOND")))
    missing = (left.join(came, in_time, "left_outer")
               .where(F.col("a.trip_id").isNull())
               .select(*[F.col(f"d.{name}") for name in DEPARTURE_SCHEMA.fieldNames()]))
    query = (missing.writeStream.format("parquet").outputMode("append").option("path", f"{state}/unreturned")
             .option("checkpointLocation", f"{state}/_progress").trigger(availableNow=True).start())
    query.awaitTermination()
    try:
        return spark.read.schema(DEPARTURE_SCHEMA).parquet(f"{state}/unreturned")
    except AnalysisException:  # nothing has come yet
        return spark.createDataFrame([], DEPARTURE_SCHEMA)
