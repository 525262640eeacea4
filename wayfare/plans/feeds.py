"""Jobs over the raw delivered feeds: audits, compaction, corrections and unknown codes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.operators.aggregates import latest_per_key
from wayfare.schemas import FLIGHT_LINE, TABLE_SCHEMAS, TRIP_COLUMNS, TRIP_LINE, LineLayout
from wayfare.sources.feeds import (BAD, GOOD, HEADER, checked_rows, classify_lines, good_rows, is_header_line,
                                   read_delivered_files, rejects)
from wayfare.sources.lookups import carrier_lookup

TRIP_FIELDS = [name for name, _ in TRIP_COLUMNS]


def quarantine_flight_lines(flight_feed: DataFrame) -> DataFrame:
    """Malformed on-time lines with reason too_few_fields or bad_value."""
    return rejects(classify_lines(flight_feed, FLIGHT_LINE))


def quarantine_trip_lines(trip_feed: DataFrame) -> DataFrame:
    """Malformed trip lines with reason too_few_fields or bad_value."""
    return rejects(classify_lines(trip_feed, TRIP_LINE))


def flight_feed_file_audit(flight_feed: DataFrame) -> DataFrame:
    """Per delivered file: lines, headers, good and bad lines, and repeats of earlier lines.

    A repeat is a non-header line whose exact text occurs in an earlier line of the
    feed, ordered by (received_at, feed_file, line_no). Lines are parsed once and
    counted per (file, text, kind), so a text delivered millions of times is one row
    per file; the first delivery of each text is found over those rows, and one
    aggregate per file gives every count. (Equal texts always have the same kind.) Texts
    are shuffled and sorted as their SHA-256 digests.
    """
    classified = (classify_lines(flight_feed, FLIGHT_LINE)
                  .select("feed_file", "received_at", "line_no", "kind", F.sha2("line", 256).alias("text")))
    counted = classified.groupBy("feed_file", "text", "kind").agg(
        F.count(F.lit(1)).alias("_n"), F.max("received_at").alias("_received"),
        F.min(F.struct("received_at", "feed_file", "line_no")).alias("_first_here"))
    first_anywhere = F.min("_first_here").over(Window.partitionBy("text"))
    later = F.col("_n") - F.col("_first_here").eqNullSafe(F.col("_first")).cast("bigint")

    def of_kind(kind: str):
        return F.sum(F.when(F.col("kind") == kind, F.col("_n")).otherwise(0)).cast("bigint")

    return (counted.withColumn("_first", first_anywhere)
            .groupBy("feed_file").agg(
                F.max("_received").alias("received_at"), F.sum("_n").cast("bigint").alias("lines"),
                of_kind(HEADER).alias("headers"), of_kind(GOOD).alias("good_n"), of_kind(BAD).alias("bad_n"),
                F.sum(F.when(F.col("kind") != HEADER, later).otherwise(0)).cast("bigint").alias("repeat_n")))


def files_over_bad_share(audit: DataFrame, max_share: float) -> DataFrame:
    """Audit rows of files whose malformed lines exceed ``max_share`` of their lines."""
    return audit.where(F.col("bad_n") > F.col("lines") * F.lit(max_share))


def enforce_bad_share(audit: DataFrame, max_share: float) -> None:
    """Fail the load when any file has more malformed lines than ``max_share`` allows."""
    worst = files_over_bad_share(audit, max_share).select("feed_file").limit(5).collect()
    if worst:
        names = ", ".join(r.feed_file for r in worst)
        raise ValueError(f"malformed lines exceed {max_share:.2%} in: {names}")


def compact_flight_extracts(flight_feed: DataFrame) -> DataFrame:
    """All non-header lines, malformed ones and repeats included, unchanged."""
    lines = flight_feed.select("line_id", "feed_file", "line_no", "line")
    return lines.where(~is_header_line(F.col("line"), FLIGHT_LINE))


def write_compacted(lines: DataFrame, path: str, n_files: int, fmt: str = "parquet") -> None:
    """Write ``lines`` as ``n_files`` files, in line_id order; fails if ``path`` exists.

    Range partitioning on line_id gives files of similar size with lines in delivery
    order; ``text`` writes only the line, ``parquet`` keeps its provenance columns.
    """
    ordered = lines.repartitionByRange(n_files, "line_id").sortWithinPartitions("line_id")
    if fmt == "text":
        ordered.select("line").write.mode("errorifexists").text(path)
    else:
        ordered.write.mode("errorifexists").parquet(path)


def compact_files(spark: SparkSession, src: str | list[str], dst: str, layout: LineLayout, n_files: int,
                  fmt: str = "text") -> None:
    """Merge a folder of delivered extracts into ``n_files`` files without header lines.

    Malformed lines and repeats are kept; only headers, wherever they occur, go.
    """
    feed = read_delivered_files(spark, src)
    lines = feed.where(~is_header_line(F.col("line"), layout))
    write_compacted(lines, dst, n_files, fmt)


def trip_versions(trip_feed: DataFrame, strict: bool = False) -> DataFrame:
    """Well-formed trip rows with a trip_id and the columns that order their deliveries.
    With ``strict`` a malformed line fails the job."""
    classified = classify_lines(trip_feed, TRIP_LINE)
    rows = (checked_rows(classified) if strict else good_rows(classified)).where(F.col("trip_id").isNotNull())
    return rows.select("received_at", "feed_file", "line_no", *TRIP_FIELDS)


VERSION_ORDER = ["received_at", "feed_file", "line_no"]


def latest_trip_versions(versions: DataFrame) -> DataFrame:
    """Per trip_id, the delivery latest by received_at, then feed_file, then line_no."""
    return latest_per_key(versions, ["trip_id"], VERSION_ORDER,
                          VERSION_ORDER + [c for c in TRIP_FIELDS if c != "trip_id"])


def merge_trip_versions(target: DataFrame | None, deliveries: DataFrame) -> DataFrame:
    """Merge delivered versions into a trips table that keeps its version columns.

    New trip ids are inserted and older versions replaced; because the latest version
    wins by its own delivery order, merging the same files again, or in another
    order, gives the same table.
    """
    incoming = latest_trip_versions(deliveries)
    if target is None:
        return incoming.select(*VERSION_ORDER, *TRIP_FIELDS)
    both = target.select(*VERSION_ORDER, *TRIP_FIELDS).unionByName(incoming.select(*VERSION_ORDER, *TRIP_FIELDS))
    return latest_trip_versions(both).select(*VERSION_ORDER, *TRIP_FIELDS)


def latest_table_version(spark: SparkSession, target: str) -> tuple[int, DataFrame | None]:
    """(newest version number, its rows) of a table kept as ``target/version=N`` folders."""
    try:
        versions = spark.read.parquet(target).select("version").distinct()
    except AnalysisException:
        return 0, None
    top = versions.agg(F.max("version")).collect()[0][0]
    if top is None:
        return 0, None
    return int(top), spark.read.parquet(f"{target.rstrip('/')}/version={top}")


def merge_into_trips_table(spark: SparkSession, target: str, deliveries: DataFrame) -> int:
    """Merge delivered trip versions into the trips table at ``target``; returns the new version.

    The table keeps each trip's delivery order columns, so the merge is order-free and
    a re-run with the same deliveries writes an identical version. Each merge writes
    a new ``version=N+1`` folder and never touches older ones; readers take the newest.
    """
    version, current = latest_table_version(spark, target)
    merged = merge_trip_versions(current, deliveries)
    merged.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/version={version + 1}")
    return version + 1


def upsert_trip_corrections(trip_feed: DataFrame, strict: bool = False) -> DataFrame:
    """The latest version of every delivered trip, as the 11 trip columns."""
    return merge_trip_versions(None, trip_versions(trip_feed, strict)).select(*TRIP_FIELDS)


def trip_correction_audit(trip_feed: DataFrame) -> DataFrame:
    """Trips delivered at least twice: deliveries, first and last arrival, and whether values changed.

    Values changed when the smallest and greatest row of the trip differ; the
    null-safe comparison treats nulls as equal.
    """
    values = F.struct(*[F.col(c) for c in TRIP_FIELDS])
    agg = trip_versions(trip_feed).groupBy("trip_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"), F.min(values).alias("_lo"), F.max(values).alias("_hi"))
    return agg.where(F.col("deliveries") >= 2).select(
        "trip_id", "deliveries", "first_received", "last_received",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("changed"))


def trip_feed_file_audit(trip_feed: DataFrame) -> DataFrame:
    """Per delivered trip file: lines, headers, good and bad lines, re-deliveries, corrections.

    A re-delivery is a well-formed line whose trip id already came in an earlier line
    (by received_at, feed_file, line_no); it is a correction when its 11 trip values
    differ from the trip's first delivery (nulls equal to nulls). The first delivery
    of each trip is an aggregate, so a trip delivered many times costs one row there,
    and the join back to every delivery is a many-to-one join on trip id.
    """
    classified = classify_lines(trip_feed, TRIP_LINE)
    per_file = classified.groupBy("feed_file").agg(
        F.max("received_at").alias("received_at"), F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("kind") == HEADER).alias("headers"),
        F.count_if(F.col("kind") == GOOD).alias("good_n"), F.count_if(F.col("kind") == BAD).alias("bad_n"))
    values = F.struct(*[F.col(c) for c in TRIP_FIELDS])
    order = F.struct("received_at", "feed_file", "line_no")
    versions = (good_rows(classified).where(F.col("trip_id").isNotNull())
                .select("feed_file", "trip_id", order.alias("_order"), values.alias("_values")))
    first = versions.groupBy("trip_id").agg(F.min(F.struct("_order", "_values")).alias("_first"))
    again = (versions.join(first, "trip_id")
             .where(~F.col("_order").eqNullSafe(F.col("_first._order")))
             .groupBy("feed_file").agg(
                 F.count(F.lit(1)).alias("redelivered_n"),
                 F.count_if(~F.col("_values").eqNullSafe(F.col("_first._values"))).alias("corrected_n")))
    return (per_file.join(again, "feed_file", "left")
            .select("feed_file", "received_at", "lines", "headers", "good_n", "bad_n",
                    F.coalesce("redelivered_n", F.lit(0)).cast("bigint").alias("redelivered_n"),
                    F.coalesce("corrected_n", F.lit(0)).cast("bigint").alias("corrected_n")))


FLIGHT_FIELDS = [name for name, _ in FLIGHT_LINE.columns]


def add_to_flight_table(flight_feed: DataFrame, path: str) -> DataFrame:
    """Add delivered flights to the table at ``path``, which has one folder per year and month.

    Flights equal in all values are stored once, however often and in whichever files they
    are delivered; loading a file again adds nothing. Only stored years that the delivery
    touches are read. Returns the stored table.
    """
    spark = flight_feed.sparkSession
    delivered = good_rows(classify_lines(flight_feed, FLIGHT_LINE)).select(*FLIGHT_FIELDS)

    def stored() -> DataFrame:
        return spark.read.schema(TABLE_SCHEMAS["flight_records"]).parquet(path).select(*FLIGHT_FIELDS)

    try:
        current = stored()
    except AnalysisException:  # nothing stored yet
        new = delivered.distinct()
    else:
        first, last = delivered.agg(F.min("year"), F.max("year")).collect()[0]
        new = delivered.subtract(current.where(F.col("year").isNull() | F.col("year").between(first, last)))
    new.write.mode("append").partitionBy("year", "month").parquet(path)
    return stored()


def load_flight_partitions(flight_feed: DataFrame, path: str) -> DataFrame:
    """Load the feed into the flight table at ``path``; per year and month, the files and
    well-formed lines of this delivery and all flights stored."""
    stored = add_to_flight_table(flight_feed, path).groupBy("year", "month").agg(F.count(F.lit(1)).alias("flights"))
    lines = (good_rows(classify_lines(flight_feed, FLIGHT_LINE)).groupBy("year", "month", "feed_file")
             .agg(F.count(F.lit(1)).alias("lines")))
    none = F.lit(0).cast("bigint")
    both = (lines.select("year", "month", F.lit(1).cast("bigint").alias("files"), "lines", none.alias("flights"))
            .unionByName(stored.select("year", "month", none.alias("files"), none.alias("lines"), "flights")))
    return both.groupBy("year", "month").agg(*[F.sum(c).alias(c) for c in ("files", "lines", "flights")])


def unknown_carrier_codes(flight_feed: DataFrame, carrier_codes: DataFrame) -> DataFrame:
    """Carrier codes of well-formed delivered lines that the carrier lookup lacks, with row counts."""
    rows = good_rows(classify_lines(flight_feed, FLIGHT_LINE)).where(F.col("carrier").isNotNull())
    per_code = rows.groupBy("carrier").agg(F.count(F.lit(1)).alias("n"))
    known = carrier_lookup(carrier_codes).select("carrier")
    return per_code.join(known, "carrier", "left_anti")
