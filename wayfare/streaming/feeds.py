"""Continuous jobs over delivered trip and on-time files, in arrival order.

A step takes the files from ``first`` to ``last``: one that arrived alone, or many of a
backlog. It writes all it produces in one write, ``out/step=first/kind=.../``, where
``kind`` names the part (typed rows, rejects, window counts, the files' audit rows, ...).
A rerun of a step replaces its folder, and later steps read only what earlier steps wrote,
so a stop and restart neither loses nor repeats a file. Running values that a step needs
from the previous one (such as the latest start time seen) are read from what that one
wrote. What depends on the order of the files, such as the watermark before each, is
worked out for each file, so the results do not depend on how many files a step takes.

Event-time rules follow the files' arrival: the watermark before a file is the
latest start time among all earlier files' well-formed rows minus the allowed
delay, and a row is late when its start time is missing or earlier than that.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.schemas import FLIGHT_LINE, TRIP_LINE, struct
from wayfare.sources.feeds import BAD, GOOD, HEADER, classify_lines
from wayfare.streaming.filestream import run_file_stream, stage_by_arrival, step_path

TRIP_FIELDS = [name for name, _ in TRIP_LINE.columns]
TRIP_OUT = ["line_id", "received_at"] + TRIP_FIELDS
TRIP_OUT_SCHEMA = struct([("line_id", "bigint"), ("received_at", "timestamp_ntz")] + list(TRIP_LINE.columns))
REJECT_COLUMNS = ["line_id", "feed_file", "line_no", "line", "reason"]


def wall_clock(value: dt.datetime):
    """A zone-free timestamp literal: built from text, so no session or process zone applies."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def parsed_trips(*fields: str) -> Callable[[DataFrame], DataFrame]:
    """What to stage of trip lines: their place and kind, and these typed fields."""
    return lambda lines: classify_lines(lines, TRIP_LINE).select("step", "feed_file", "line_id", "line_no", "kind", *fields)


class FileStreamJob:
    """A feed staged by arrival plus a state folder; ``run`` processes the files not yet done.

    With ``parse``, steps get the lines as it returns them. A state folder that already holds
    unparsed lines goes on with them, and they are parsed in each step.
    """

    def __init__(self, spark: SparkSession, feed: DataFrame, state_dir: str,
                 parse: Callable[[DataFrame], DataFrame] | None = None):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.staged = f"{self.state}/_staged"
        try:
            unparsed = "line" in spark.read.parquet(self.staged).columns
        except AnalysisException:  # nothing staged yet
            unparsed = parse is None
        self.parse = parse if unparsed else None
        self.n_steps = stage_by_arrival(feed, self.staged, None if unparsed else parse)

    def run(self, step_fn, stop_after: int | None = None) -> int:
        def parsed_step(first: int, last: int, lines: DataFrame) -> None:
            step_fn(first, last, self.parse(lines) if self.parse else lines)
        return run_file_stream(self.spark, self.staged, self.n_steps, self.state, parsed_step, stop_after)

    def put(self, df: DataFrame, step: int) -> None:
        """The one write of the step that begins at file ``step``: its parts, by ``kind``; replaces an earlier run of it."""
        df.write.mode("overwrite").partitionBy("kind").parquet(step_path(self.state, "out", step))

    def part(self, kind: str, before: int | None = None) -> DataFrame | None:
        """Rows of part ``kind`` of all steps, or of those that began before file ``before``."""
        try:
            rows = self.spark.read.parquet(f"{self.state}/out").where(F.col("kind") == kind)
        except AnalysisException:
            return None
        if before is not None:
            rows = rows.where(F.col("step") < before)
        return rows.drop("kind", "step")

    def last_part(self, kind: str, before: int | None = None) -> DataFrame | None:
        """Rows of part ``kind`` of the last step, or of the last that began before file ``before``."""
        try:
            rows = self.spark.read.parquet(f"{self.state}/out")
        except AnalysisException:
            return None
        if before is not None:
            rows = rows.where(F.col("step") < before)
        last = rows.agg(F.max("step")).collect()[0][0]
        return None if last is None else rows.where((F.col("step") == last) & (F.col("kind") == kind)).drop("kind", "step")

    def rows(self, kind: str, schema) -> DataFrame:
        found = self.part(kind)
        return found if found is not None else self.spark.createDataFrame([], schema)


# --- ingestion that survives restarts --------------------------------------------------

def ingest_trip_step(job: FileStreamJob):
    """Per step: the files' typed rows (``good``) and malformed lines (``bad``) in one write."""
    def step_fn(first: int, last: int, lines: DataFrame) -> None:
        classified = classify_lines(lines, TRIP_LINE).where(F.col("kind") != HEADER)
        job.put(classified.select("kind", *TRIP_OUT, *[c for c in REJECT_COLUMNS if c not in TRIP_OUT]), first)
    return step_fn


def resume_trip_ingest(spark: SparkSession, trip_feed: DataFrame, state_dir: str,
                       stop_after: int | None = None, stop_midway: bool = False) -> DataFrame:
    """Ingest trip files in arrival order: typed rows and quarantined lines per file.

    With ``stop_after`` (or ``stop_midway``, half the files) the run is stopped before
    that file and then restarted from its checkpoint, as after an operator's stop;
    the result is the same as one uninterrupted run.
    """
    job = FileStreamJob(spark, trip_feed, state_dir)
    if stop_midway and stop_after is None:
        stop_after = max(1, job.n_steps // 2)
    if stop_after is not None:
        job.run(ingest_trip_step(job), stop_after=stop_after)
    job.run(ingest_trip_step(job))
    return ingested_trips(job)


def ingested_trips(job: FileStreamJob) -> DataFrame:
    return job.rows(GOOD, TRIP_OUT_SCHEMA).select(*TRIP_OUT)


def quarantined_lines(job: FileStreamJob) -> DataFrame:
    schema = struct([("line_id", "bigint"), ("feed_file", "string"), ("line_no", "int"), ("line", "string"),
                     ("reason", "string")])
    return job.rows(BAD, schema).select(*REJECT_COLUMNS)


# --- event-time windows with a watermark ----------------------------------------------

COUNT_SCHEMA = struct([("window_start", "timestamp_ntz"), ("station", "string"), ("n", "bigint")])
AUDIT_SCHEMA = struct([("feed_file", "string"), ("lines", "bigint"), ("bad_n", "bigint"), ("late_n", "bigint"),
                       ("latest_start", "timestamp_ntz")])


def watermarked_trip_step(job: FileStreamJob, delay: dt.timedelta, window: dt.timedelta):
    """Per step: audit each file's lines, drop its late rows, add the rest to the open windows,
    and close the windows the new watermark has passed.

    Parts per step: ``audit`` (each file's line counts and the latest start time up to it),
    ``emitted`` (windows closed at this step) and ``open`` (windows still open). A window
    gets no more rows once the watermark has passed its end, as these are late, so windows
    close with the same counts whichever file of the step closed them.
    """
    window_s = int(window.total_seconds())

    def step_fn(first: int, last: int, lines: DataFrame) -> None:
        audited = job.last_part("audit", before=first)
        latest = audited.agg(F.max("latest_start")).collect()[0][0] if audited is not None else None
        known = F.lit(None).cast("timestamp_ntz") if latest is None else wall_clock(latest)
        good = F.col("kind") == GOOD
        files = lines.groupBy("step").agg(F.max(F.when(good, F.col("start_ts"))).alias("newest")).cache()
        order = Window.orderBy("step")  # one row per file of the step
        earlier = F.max("newest").over(order.rowsBetween(Window.unboundedPreceding, -1))
        marks = files.select("step", (F.greatest(known, earlier) - F.lit(delay)).alias("mark"),
                             F.greatest(known, F.max("newest").over(order)).alias("latest_start"))
        late = F.col("start_ts").isNull() | F.coalesce(F.col("start_ts") < F.col("mark"), F.lit(False))
        marked = lines.join(F.broadcast(marks), "step").withColumn("late", late)
        audit = marked.groupBy("step", "feed_file").agg(
            F.count_if(F.col("kind") != HEADER).alias("lines"), F.count_if(F.col("kind") == BAD).alias("bad_n"),
            F.count_if(good & F.col("late")).alias("late_n"), F.first("latest_start").alias("latest_start"))
        start = F.window("start_ts", f"{window_s} seconds").start
        totals = (marked.where(good & ~F.col("late"))
                  .groupBy(start.alias("window_start"), F.col("start_station").alias("station"))
                  .agg(F.count(F.lit(1)).alias("n")))
        before = job.last_part("open", before=first)
        if before is not None:
            totals = (before.select("window_start", "station", "n").unionByName(totals)
                      .groupBy("window_start", "station").agg(F.sum("n").cast("bigint").alias("n")))
        newest = files.agg(F.greatest(known, F.max("newest"))).collect()[0][0]
        closed = F.lit(False) if newest is None else (
            F.col("window_start") + F.make_dt_interval(secs=F.lit(window_s)) <= wall_clock(newest - delay))
        windows = totals.select(F.when(closed, "emitted").otherwise("open").alias("kind"), "*")
        job.put(windows.unionByName(audit.drop("step").withColumn("kind", F.lit("audit")), allowMissingColumns=True), first)
        files.unpersist()
    return step_fn


class WatermarkedTrips:
    """Runs the watermarked hourly counts over a trip feed once; both results read its state."""

    def __init__(self, spark: SparkSession, trip_feed: DataFrame, state_dir: str,
                 delay: dt.timedelta = dt.timedelta(hours=2), window: dt.timedelta = dt.timedelta(hours=1)):
        self.job = FileStreamJob(spark, trip_feed, state_dir, parsed_trips("start_ts", "start_station"))
        self.job.run(watermarked_trip_step(self.job, delay, window))

    def station_hourly_counts(self) -> DataFrame:
        """Final state: every emitted window plus those still open after the last file."""
        emitted = self.job.rows("emitted", COUNT_SCHEMA).select("window_start", "station", "n")
        still_open = self.job.last_part("open")
        if still_open is None:
            return emitted
        return emitted.unionByName(still_open.select("window_start", "station", "n"))

    def late_trips_per_file(self) -> DataFrame:
        return self.job.rows("audit", AUDIT_SCHEMA).select("feed_file", "lines", "bad_n", "late_n")


# --- de-duplication across files ------------------------------------------------------

DAY_COUNT_SCHEMA = struct([("day", "date"), ("n", "bigint")])


def dedup_trip_step(job: FileStreamJob):
    """Per step: keep each trip id's first line, by file and line, unless an earlier step had the
    id; write the new ids (``seen``) and the kept trips per start day (``days``) together."""
    def step_fn(first: int, last: int, lines: DataFrame) -> None:
        good = lines.where((F.col("kind") == GOOD) & F.col("trip_id").isNotNull())
        kept = (good.groupBy("trip_id").agg(F.min(F.struct("step", "line_no", "start_ts")).alias("_f"))
                .select("trip_id", F.col("_f.start_ts").alias("start_ts")))
        seen = job.part("seen", before=first)
        if seen is not None:
            kept = kept.join(seen.select("trip_id"), "trip_id", "left_anti")
        kept = kept.cache()
        ids = kept.select(F.lit("seen").alias("kind"), "trip_id")
        days = (kept.where(F.col("start_ts").isNotNull()).groupBy(F.to_date("start_ts").alias("day"))
                .agg(F.count(F.lit(1)).alias("n")).select(F.lit("days").alias("kind"), "day", "n"))
        job.put(ids.unionByName(days, allowMissingColumns=True), first)
        kept.unpersist()
    return step_fn


def dedup_trip_counts(spark: SparkSession, trip_feed: DataFrame, state_dir: str) -> DataFrame:
    job = FileStreamJob(spark, trip_feed, state_dir, parsed_trips("trip_id", "start_ts"))
    job.run(dedup_trip_step(job))
    return (job.rows("days", DAY_COUNT_SCHEMA).groupBy("day")
            .agg(F.sum("n").cast("bigint").alias("n")))


# --- running rankings and counts ------------------------------------------------------

RANK_SCHEMA = struct([("rank", "int"), ("hour", "int"), ("n", "bigint")])


def peak_hour_step(job: FileStreamJob, k: int):
    """Per step: add each file's starts to the per-hour totals and write the top k after every
    file (``ranking``, with the file's number) and the totals after the last (``hours``)."""
    def step_fn(first: int, last: int, lines: DataFrame) -> None:
        before = job.last_part("hours", before=first)
        known = {r.hour: r.n for r in before.collect()} if before is not None else {}  # 24 rows at most
        starts = lines.select("step", F.when(F.col("kind") == GOOD, F.hour("start_ts")).alias("hour"))
        files = starts.groupBy("step").agg(*[F.count_if(F.col("hour") == h).alias(f"starts_{h}") for h in range(24)])
        so_far = Window.orderBy("step")  # one row per file of the step
        hours = [F.struct((F.sum(f"starts_{h}").over(so_far) + known.get(h, 0)).alias("n"), F.lit(-h).alias("early"))
                 for h in range(24)]
        totals = files.select(F.col("step").alias("file"), F.sort_array(F.array(*hours), asc=False).alias("hours"))
        totals = (totals.select("file", F.posexplode("hours").alias("place", "of"))
                  .select("file", (F.col("place") + 1).alias("rank"), (-F.col("of.early")).alias("hour"), "of.n")
                  .where("n > 0").cache())
        job.put(totals.where(F.col("file") == last).select(F.lit("hours").alias("kind"), "hour", "n").unionByName(
            totals.where(F.col("rank") <= k).select(F.lit("ranking").alias("kind"), "file", "rank", "hour", "n"),
            allowMissingColumns=True), first)
        totals.unpersist()
    return step_fn


def streaming_peak_hours(spark: SparkSession, trip_feed: DataFrame, state_dir: str, k: int = 5) -> DataFrame:
    job = FileStreamJob(spark, trip_feed, state_dir, parsed_trips("start_ts"))
    job.run(peak_hour_step(job, k))
    last = job.last_part("ranking")
    if last is None:
        return spark.createDataFrame([], RANK_SCHEMA)
    return last.where(F.col("file") == job.n_steps - 1).select(F.col("rank").cast("int").alias("rank"), "hour", "n")


FLIGHT_DAY_SCHEMA = struct([("fl_date", "date"), ("carrier", "string"), ("n", "bigint")])


def flight_daily_step(job: FileStreamJob):
    """Per step: well-formed rows per flight date and carrier (``days``) and the malformed lines
    (``bad``) of its on-time files, in one write."""
    def step_fn(first: int, last: int, lines: DataFrame) -> None:
        classified = classify_lines(lines, FLIGHT_LINE)
        counts = (classified.where((F.col("kind") == GOOD) & F.col("fl_date").isNotNull())
                  .groupBy("fl_date", "carrier").agg(F.count(F.lit(1)).alias("n"))
                  .select(F.lit("days").alias("kind"), "fl_date", "carrier", "n"))
        bad = classified.where(F.col("kind") == BAD).select("kind", *REJECT_COLUMNS)
        job.put(counts.unionByName(bad, allowMissingColumns=True), first)
    return step_fn


def streaming_flight_daily_counts(spark: SparkSession, flight_feed: DataFrame, state_dir: str) -> DataFrame:
    job = FileStreamJob(spark, flight_feed, state_dir)
    job.run(flight_daily_step(job))
    return (job.rows("days", FLIGHT_DAY_SCHEMA).groupBy("fl_date", "carrier")
            .agg(F.sum("n").cast("bigint").alias("n")))
