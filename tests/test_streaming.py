"""File-by-file jobs against a plain Python replay of the same files in arrival order."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from support import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark
from test_feeds import expected
from wayfare import jobs
from wayfare.schemas import FLIGHT_LINE, TRIP_LINE
from wayfare.session import scratch_path
from wayfare.sources.tables import read_table
from wayfare.streaming import feeds as st
from wayfare.streaming.sessions import BIKE_SESSIONS_SQL

FOLDERS = ["sf0.001", "odd"]
NAMES = [n for n, _ in TRIP_LINE.columns]
BACKLOG_JOBS = ["resume_trip_ingest_after_stop", "streaming_flight_daily_counts",
                "streaming_dedup_trip_counts", "streaming_late_trips_per_file", "streaming_peak_hours",
                "streaming_station_hourly_counts"]


def files_in_order(folder, table, layout):
    """[(feed_file, [(line_no, kind, values)])] in arrival order."""
    per = defaultdict(list)
    arrived = {}
    for r in pq.read_table(f"{data_dir(folder)}/{table}.parquet").to_pylist():
        kind, values = expected(r["line"], layout)
        per[r["feed_file"]].append((r["line_no"], kind, values))
        arrived[r["feed_file"]] = min(arrived.get(r["feed_file"], r["received_at"]), r["received_at"])
    return [(f, sorted(per[f], key=lambda x: x[0])) for f in sorted(per, key=lambda f: (arrived[f], f))]


def replay_watermark(folder, delay=dt.timedelta(hours=2)):
    latest, counts, audit = None, Counter(), {}
    for f, lines in files_in_order(folder, "trip_feed", TRIP_LINE):
        mark = latest - delay if latest else None
        data = [x for x in lines if x[1] != "header"]
        good = [v for _, k, v in data if k == "good"]
        late = [v for v in good if v[2] is None or (mark is not None and v[2] < mark)]
        audit[f] = (len(data), sum(1 for x in data if x[1] not in ("good", "header")), len(late))
        for v in good:
            if not (v[2] is None or (mark is not None and v[2] < mark)):
                counts[(v[2].replace(minute=0, second=0), v[3])] += 1
        starts = [v[2] for v in good if v[2] is not None]
        if starts:
            latest = max([latest, *starts]) if latest else max(starts)
    return counts, audit


@pytest.mark.parametrize("folder", FOLDERS)
def test_watermarked_counts_and_audit(spark, folder):
    counts, audit = replay_watermark(folder)
    run = st.WatermarkedTrips(spark, read_table(spark, data_dir(folder), "trip_feed"), scratch_path(spark, "t-wm"))
    got = {(r.window_start, r.station): r.n for r in run.station_hourly_counts().collect()}
    assert got == dict(counts)
    got_audit = {r.feed_file: (r.lines, r.bad_n, r.late_n) for r in run.late_trips_per_file().collect()}
    assert got_audit == audit


@pytest.mark.parametrize("folder", FOLDERS)
def test_dedup_counts(spark, folder):
    seen, days = set(), Counter()
    for _, lines in files_in_order(folder, "trip_feed", TRIP_LINE):
        for _, kind, v in lines:
            if kind == "good" and v[0] is not None and v[0] not in seen:
                seen.add(v[0])
                if v[2] is not None:
                    days[v[2].date()] += 1
    got = {r.day: r.n for r in jobs.streaming_dedup_trip_counts(spark, data_dir(folder)).collect()}
    assert got == dict(days)


@pytest.mark.parametrize("folder", FOLDERS)
def test_flight_daily_counts(spark, folder):
    want = Counter()
    for _, lines in files_in_order(folder, "flight_feed", FLIGHT_LINE):
        for _, kind, v in lines:
            if kind == "good" and v[5] is not None:
                want[(v[5], v[6])] += 1
    got = {(r.fl_date, r.carrier): r.n for r in jobs.streaming_flight_daily_counts(spark, data_dir(folder)).collect()}
    assert got == dict(want)


def test_peak_hours_after_last_file(spark):
    hours = Counter()
    for _, lines in files_in_order("odd", "trip_feed", TRIP_LINE):
        for _, kind, v in lines:
            if kind == "good" and v[2] is not None:
                hours[v[2].hour] += 1
    want = [(i + 1, h, n) for i, (h, n) in enumerate(sorted(hours.items(), key=lambda x: (-x[1], x[0]))[:5])]
    got = [tuple(r) for r in jobs.streaming_peak_hours(spark, data_dir("odd")).orderBy("rank").collect()]
    assert got == want


def test_restart_neither_loses_nor_repeats(spark):
    root = data_dir("odd")
    feed = read_table(spark, root, "trip_feed")
    state = scratch_path(spark, "t-resume")
    job = st.FileStreamJob(spark, feed, state)
    assert job.run(st.ingest_trip_step(job), stop_after=2) == 2
    partial = st.ingested_trips(job).count()
    job.run(st.ingest_trip_step(job))
    job.run(st.ingest_trip_step(job))
    resumed = st.ingested_trips(job)
    once = jobs.ingest_trip_feed(spark, root)
    assert 0 < partial < once.count()
    assert resumed.count() == once.count() == resumed.select("line_id").distinct().count()
    assert sorted(map(tuple, resumed.collect())) == sorted(map(tuple, once.collect()))
    rejected = {r.line_id: r.reason for r in st.quarantined_lines(job).collect()}
    assert rejected == {r.line_id: r.reason for r in jobs.quarantine_trip_lines(spark, root).collect()}


def test_new_run_on_kept_state_adds_only_new_files(spark):
    feed = read_table(spark, data_dir("odd"), "trip_feed")
    # A made-up last delivery that holds nothing but a header line.
    header = feed.where("line_no = 1").orderBy(F.desc("received_at")).limit(1).select(
        (F.col("line_id") + 10**9).alias("line_id"), F.lit("zz_header_only.csv").alias("feed_file"), "line_no",
        (F.col("received_at") + F.expr("interval 1 day")).alias("received_at"), F.lit("Trip ID,Duration").alias("line"))
    feed = feed.union(header.select(feed.columns))
    files = [r.feed_file for r in feed.groupBy("feed_file").agg(F.min("received_at").alias("at"))
             .orderBy("at", "feed_file").collect()]
    state = scratch_path(spark, "t-kept")
    st.WatermarkedTrips(spark, feed.where(F.col("feed_file").isin(files[:2])), state)
    later = st.WatermarkedTrips(spark, feed, state)
    once = st.WatermarkedTrips(spark, feed, scratch_path(spark, "t-once"))
    assert later.job.n_steps == once.job.n_steps == len(files)
    for result in ("station_hourly_counts", "late_trips_per_file"):
        assert_same_rows(rows_of_spark(getattr(later, result)()), rows_of_spark(getattr(once, result)()))
    assert {r.feed_file: r.lines for r in later.late_trips_per_file().collect()}["zz_header_only.csv"] == 0


def test_backlog_takes_few_batches(spark):
    """A first file, then all others at once; the ranking still follows every file."""
    feed, state = read_table(spark, data_dir("odd"), "trip_feed"), scratch_path(spark, "t-backlog")
    st.streaming_peak_hours(spark, feed, state)
    written = spark.read.parquet(f"{state}/out").where("kind = 'ranking'")
    assert {r.step for r in written.select("step").distinct().collect()} == {0, 1}
    hours, want = Counter(), {}
    for number, (_, lines) in enumerate(files_in_order("odd", "trip_feed", TRIP_LINE)):
        hours.update(v[2].hour for _, kind, v in lines if kind == "good" and v[2] is not None)
        want.update({(number, i): top for i, top in enumerate(sorted(hours.items(), key=lambda x: (-x[1], x[0]))[:5], 1)})
    assert {(r.file, r["rank"]): (r.hour, r.n) for r in written.collect()} == want


@pytest.mark.parametrize("name", BACKLOG_JOBS)
def test_many_files_take_few_writes(spark, name):
    state = scratch_path(spark, "t-few")
    getattr(jobs, name)(spark, data_dir("sf0.1"), state)
    assert spark.read.parquet(f"{state}/out").select("step").distinct().count() <= 4


@pytest.mark.parametrize("table, run", [
    ("flight_feed", st.streaming_flight_daily_counts),
    ("trip_feed", st.dedup_trip_counts),
    ("trip_feed", lambda *args: st.WatermarkedTrips(*args).late_trips_per_file()),
    ("trip_feed", st.streaming_peak_hours),
    ("trip_feed", lambda *args: st.WatermarkedTrips(*args).station_hourly_counts()),
])
def test_hundreds_of_waiting_files_take_one_batch(spark, table, run):
    """600 made-up files that all hold the same line: the first, then all others at once."""
    line = read_table(spark, data_dir("sf0.001"), table).where("line_no = 2").limit(1).drop("line_id", "feed_file")
    feed = line.crossJoin(spark.range(600).select(F.col("id").alias("line_id"), F.col("id").cast("string").alias("feed_file")))
    state = scratch_path(spark, "t-hundreds")
    assert run(spark, feed, state).count() > 0
    assert {r.step for r in spark.read.parquet(f"{state}/out").select("step").distinct().collect()} <= {0, 1}


TRIP_STREAMS = [st.dedup_trip_counts,
                st.streaming_peak_hours,
                lambda *args: st.WatermarkedTrips(*args).late_trips_per_file(),
                lambda *args: st.WatermarkedTrips(*args).station_hourly_counts()]


@pytest.mark.parametrize("run", TRIP_STREAMS)
def test_trip_lines_are_parsed_once(spark, run):
    """They are staged parsed; a state folder that holds unparsed lines goes on with them."""
    feed = read_table(spark, data_dir("odd"), "trip_feed")
    state, unparsed = scratch_path(spark, "t-parsed"), scratch_path(spark, "t-unparsed")
    want = rows_of_spark(run(spark, feed, state))
    assert "line" not in spark.read.parquet(f"{state}/_staged").columns
    first = feed.orderBy("received_at", "feed_file").first().feed_file
    st.FileStreamJob(spark, feed.where(F.col("feed_file") == first), unparsed)
    assert_same_rows(rows_of_spark(run(spark, feed, unparsed)), want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_bike_sessions(spark, folder):
    root = data_dir(folder)
    cols, want = rows_of_duck(duck(root), BIKE_SESSIONS_SQL)
    df = jobs.streaming_bike_sessions(spark, root)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), want)


def test_bike_sessions_merge_across_batches(spark, tmp_out):
    import os

    from wayfare.streaming.sessions import streaming_bike_sessions
    root = data_dir("odd")
    trips = read_table(spark, root, "bike_trips")
    folder = os.path.join(tmp_out, "trips")
    # Three files whose start times interleave, so sessions span batches and must merge.
    for part in range(3):
        rows = trips.where((F.minute("start_ts") % 3 == part) | (F.col("start_ts").isNull() & F.lit(part == 0)))
        rows.coalesce(1).write.mode("append").parquet(folder)
    state = scratch_path(spark, "t-sessions")
    got = streaming_bike_sessions(spark, folder, state, max_files_per_trigger=1)
    assert spark.read.parquet(f"{state}/intervals").select("step").distinct().count() == 3
    cols, want = rows_of_duck(duck(root), BIKE_SESSIONS_SQL)
    assert_same_rows(rows_of_spark(got), want)
