"""Delivered CSV lines: classify, type and set aside malformed lines.

A feed is a table of raw lines, one row per line of a delivered file:
``line_id, feed_file, line_no, received_at, line``. Lines are split with a quote-aware
pattern and fields are typed by position from a ``LineLayout``; all of it runs as
built-in expressions on the executors, one pass over the lines.

Rules:

* A header line has field 0 equal to the layout's marker, trimmed, in any case.
  Headers may occur anywhere and are dropped.
* A data line is malformed (``bad``) when it has fewer fields than the layout, or
  when a non-empty field at a typed position does not parse as its type; the
  reason is ``too_few_fields`` or ``bad_value``. So is one without a value that the layout
  requires (``missing_value``).
* Other lines are ``good`` and become one typed row each; an empty field is null.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import csv_fields, parse_field
from wayfare.operators.filters import is_header
from wayfare.schemas import FLIGHT_LINE, TRIP_LINE, LineLayout

HEADER, GOOD, BAD = "header", "good", "bad"
FIELDS_A_STEP = 8


def classify_lines(feed: DataFrame, layout: LineLayout) -> DataFrame:
    """Feed rows plus ``kind`` (header/good/bad), ``reason`` and the typed fields.

    The line is split once and each field parsed once. The steps sit behind
    one-element generators (``explode`` / ``inline``), which filters on the result
    cannot be pushed through; otherwise the optimizer would substitute the whole
    split-and-parse expression into every later filter and run it once per use.
    A step parses a few fields only: the JVM does not compile very long methods, and a
    step for all fields would run several times slower.
    """
    def step(rows: DataFrame, *columns: Column) -> DataFrame:
        return rows.select("*", F.inline(F.array(F.struct(*columns))))

    parsed = feed.select(*feed.columns, F.explode(F.array(csv_fields("line", layout.backslash_quotes))).alias("_fields"))
    raw = [F.get(F.col("_fields"), i) for i in range(layout.width)]
    fields = [parse_field(r, kind, layout.datetime).alias(name) for r, (name, kind) in zip(raw, layout.columns)]
    for i in range(0, layout.width, FIELDS_A_STEP):
        parsed = step(parsed, *fields[i:i + FIELDS_A_STEP])
    invalid = [r.isNotNull() & F.col(name).isNull() for r, (name, kind) in zip(raw, layout.columns) if kind != "string"]
    missing = reduce(lambda a, b: a | b, [F.col(name).isNull() for name in layout.required], F.lit(False))
    reason = (F.when(is_header(raw[0], layout.header_marker), HEADER).when(F.size("_fields") < layout.width, "too_few_fields")
              .when(reduce(lambda a, b: a | b, invalid), "bad_value").when(missing, "missing_value"))
    judged = step(parsed, reason.alias("_reason"))
    kind = F.when(F.col("_reason").isNull(), GOOD).when(F.col("_reason") == HEADER, HEADER).otherwise(BAD)
    names = [name for name, _ in layout.columns]
    return judged.select(*feed.columns, kind.alias("kind"), F.when(kind == BAD, F.col("_reason")).alias("reason"), *names)


def is_header_line(line: Column, layout: LineLayout) -> Column:
    """True for a header line: only field 0 is looked at."""
    return is_header(F.get(csv_fields(line, layout.backslash_quotes), 0), layout.header_marker)


def good_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("kind") == GOOD)


def checked_rows(classified: DataFrame) -> DataFrame:
    """The well-formed rows; a malformed line fails the job when its row is read."""
    message = F.concat(F.lit("malformed line in "), "feed_file", F.lit(" ("), "reason", F.lit("): "), "line")
    return classified.where(F.when(F.col("kind") == BAD, F.raise_error(message).cast("boolean"))
                            .otherwise(F.col("kind") == GOOD))


def rejects(classified: DataFrame) -> DataFrame:
    """Malformed lines as received, with the reason."""
    return classified.where(F.col("kind") == BAD).select("line_id", "feed_file", "line_no", "line", "reason")


def ingest_flight_lines(feed: DataFrame) -> DataFrame:
    """Typed flight rows of the well-formed lines: line_id and the 31 flight columns."""
    classified = classify_lines(feed, FLIGHT_LINE)
    return good_rows(classified).select("line_id", *[name for name, _ in FLIGHT_LINE.columns])


def ingest_trip_lines(feed: DataFrame) -> DataFrame:
    """Typed trip rows of the well-formed lines: line_id, received_at and the 11 trip columns."""
    classified = classify_lines(feed, TRIP_LINE)
    return good_rows(classified).select("line_id", "received_at", *[name for name, _ in TRIP_LINE.columns])


def read_delivered_files(spark: SparkSession, paths: str | list[str], numbered: bool = False) -> DataFrame:
    """Raw lines of delivered text files as a feed table.

    ``feed_file`` is the file's full path and ``received_at`` its modification time;
    ``line_id`` is unique but not dense. ``line_no`` is null unless ``numbered``, which
    reads the files once more: lines are counted per file split, so a large file is still
    read by many tasks. A byte-order mark opening a file is removed, so the header behind
    it is still recognised.
    """
    lines = spark.read.text(paths if isinstance(paths, list) else [paths]).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("feed_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        F.regexp_replace("value", "^\ufeff", "").alias("line"))
    line_no = F.lit(None)
    if numbered:
        earlier = Window.partitionBy("feed_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
        splits = (lines.groupBy("feed_file", "_split").agg(F.min("line_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                  .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))))
        lines = lines.join(splits, ["feed_file", "_split"])
        line_no = F.col("line_id") - F.col("_first") + F.col("_before") + 1
    return lines.select("line_id", "feed_file", line_no.cast("int").alias("line_no"), "received_at", "line")


def split_malformed(feed: DataFrame, layout: LineLayout) -> tuple[DataFrame, DataFrame]:
    """(typed well-formed rows, rejected lines with reason); header lines are in neither."""
    classified = classify_lines(feed, layout)
    typed = good_rows(classified).select("line_id", *[name for name, _ in layout.columns])
    return typed, rejects(classified)


def read_positional_csv(spark: SparkSession, paths: str | list[str], layout: LineLayout) -> DataFrame:
    """Typed rows of delivered CSV files (files or folders, read as one input), with
    headers dropped wherever they occur.

    A malformed line fails the job when its row is read; ``split_malformed`` sets such lines aside.
    """
    classified = classify_lines(read_delivered_files(spark, paths), layout)
    return checked_rows(classified).select(*[name for name, _ in layout.columns])
