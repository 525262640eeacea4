"""Report text: render result rows as lines, write them, and read them back.

A report is one line of text per result row. Keyed results are ordered by the
rendered key text (so month 10 sorts before 2, as in the original reports) and
ranked results by rank. A null prints as empty text, except a station's missing
city, which prints as ``null``. Writers fail if the output path already exists.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _txt(name: str) -> Column:
    """A column as report text; null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _minutes() -> Column:
    """Minutes with one decimal, never in scientific notation."""
    return F.coalesce(F.col("minutes").cast("decimal(20,1)").cast("string"), F.lit(""))


@dataclass(frozen=True)
class ReportLayout:
    """``key`` renders the part a line is ordered by, ``line`` the whole line; ``ranked``
    layouts are ordered by the ``rank`` column instead."""

    key: object
    line: object
    ranked: bool = False


def _key_count(key: str, count: str = "n") -> ReportLayout:
    return ReportLayout(lambda: _txt(key), lambda: F.concat(_txt(key), F.lit("\t"), _txt(count)))


def _joined(parts: list[str], sep: str):
    return lambda: F.concat_ws(sep, *[_txt(p) for p in parts])


def _station_hourly_key() -> Column:
    return F.concat(_txt("station"), F.lit("   "), _txt("station_id"), F.lit("   "), _txt("hour"))


LAYOUTS: dict[str, ReportLayout] = {
    "flights_per_carrier": _key_count("carrier_name"),
    "flights_per_carrier_keep_unknown": _key_count("carrier_name"),
    "flights_per_season": _key_count("season"),
    "same_station_split": _key_count("kind"),
    "trip_duration_bands": _key_count("band"),
    "trips_per_station": _key_count("station"),
    "trips_per_hour": _key_count("hour"),
    "avg_monthly_delays_per_airport": _key_count("origin", "avg_n"),
    "fastest_carrier_per_route_month": ReportLayout(
        _joined(["origin", "dest", "month"], ","),
        lambda: F.concat(_joined(["origin", "dest", "month"], ",")(), F.lit("\t"), _txt("carrier"), F.lit(" "),
                         _minutes())),
    "delays_per_airport_month": ReportLayout(
        _joined(["origin", "month"], ","),
        lambda: F.concat(_joined(["origin", "month"], ",")(), F.lit("\t"), _txt("n"))),
    "flights_per_month_city": ReportLayout(
        lambda: F.concat(_txt("month"), F.lit(":"), _txt("dest_city")),
        lambda: F.concat(_txt("month"), F.lit(":"), _txt("dest_city"), F.lit("\t"), _txt("n"))),
    "top_destination_cities": ReportLayout(
        None, lambda: F.concat(_txt("n"), F.lit("::"), _txt("dest_city")), ranked=True),
    "longest_routes": ReportLayout(
        None, lambda: F.concat(_txt("origin"), F.lit("--"), _txt("dest"), F.lit(" "), _minutes(),
                               F.lit(" minutes")), ranked=True),
    "cancelled_flights_with_reason": ReportLayout(
        lambda: F.concat(_txt("origin"), F.lit("::"), _txt("dest")),
        lambda: F.concat(_txt("origin"), F.lit("::"), _txt("dest"), F.lit("\t"), _txt("reason"))),
    "trips_per_year_month": ReportLayout(
        lambda: F.concat(_txt("month"), F.lit(" "), _txt("year")),
        lambda: F.concat(_txt("month"), F.lit(" "), _txt("year"), F.lit("\t"), _txt("n"))),
    "avg_trips_per_calendar_month": ReportLayout(
        lambda: F.rpad(_txt("month"), 2, " "),
        lambda: F.concat(F.rpad(_txt("month"), 2, " "), F.lit("\t"), _txt("avg_n"))),
    "trips_per_year_rider_type": ReportLayout(
        lambda: F.concat(_txt("year"), F.lit(" "), _txt("rider_type")),
        lambda: F.concat(_txt("year"), F.lit(" "), _txt("rider_type"), F.lit("\t"), _txt("n"))),
    "station_hourly_traffic": ReportLayout(
        _station_hourly_key, lambda: F.concat(_station_hourly_key(), F.lit("\t"), _txt("n"))),
    "trips_per_station_city": ReportLayout(
        lambda: F.concat(_txt("station"), F.lit(" "), F.coalesce(F.col("city"), F.lit("null"))),
        lambda: F.concat(_txt("station"), F.lit(" "), F.coalesce(F.col("city"), F.lit("null")), F.lit("\t"),
                         _txt("n"))),
    "peak_hours": ReportLayout(None, lambda: F.concat(_txt("n"), F.lit(" "), _txt("hour")), ranked=True),
}
LAYOUTS["top_destination_cities_distinct_scores"] = LAYOUTS["top_destination_cities"]
LAYOUTS["longest_routes_distinct_scores"] = LAYOUTS["longest_routes"]
LAYOUTS["peak_hours_distinct_scores"] = LAYOUTS["peak_hours"]


def render(df: DataFrame, layout: ReportLayout) -> DataFrame:
    """One ``line`` per row, plus the ``_order`` column the report is sorted by."""
    order = F.col("rank") if layout.ranked else layout.key()
    return df.select(layout.line().alias("line"), order.alias("_order"))


def report_lines(df: DataFrame, name: str) -> DataFrame:
    """The report of result ``name`` as ordered lines."""
    return render(df, LAYOUTS[name]).orderBy("_order", "line").select("line")


def write_report(df: DataFrame, path: str, name: str) -> None:
    """Write the report of result ``name`` as text files in line order; fails if ``path`` exists."""
    report_lines(df, name).write.mode("errorifexists").text(path)


def write_binned(df: DataFrame, path: str, by: str, name: str | None = None) -> DataFrame:
    """Write rows into one folder per value of ``by`` (``by=value/``); fails if ``path`` exists.

    With ``name`` the files hold report lines, otherwise Parquet rows. A bin larger than the
    session's advisory partition size is written by several tasks, small ones share a task.
    Returns the number of rows written per bin, read back from the folders.
    """
    spark = df.sparkSession
    binned = df.hint("rebalance", F.col(by))
    if name:
        lines = binned.select(by, LAYOUTS[name].line().alias("line"))
        lines.sortWithinPartitions(by, "line").write.mode("errorifexists").partitionBy(by).text(path)
        back = spark.read.text(path)
    else:
        binned.write.mode("errorifexists").partitionBy(by).parquet(path)
        back = spark.read.parquet(path)
    return bin_counts(back, by)


def bin_counts(df: DataFrame, by: str) -> DataFrame:
    """Rows per bin."""
    return df.groupBy(by).agg(F.count(F.lit(1)).alias("n"))


# --- reading reports back -------------------------------------------------------------

def _split_tab(col: str = "value") -> tuple[Column, Column]:
    """(text before the last tab, text after it)."""
    key = F.regexp_extract(F.col(col), r"^(.*)\t([^\t]*)$", 1)
    value = F.regexp_extract(F.col(col), r"^(.*)\t([^\t]*)$", 2)
    return key, value


def parse_report(lines: DataFrame, name: str) -> DataFrame:
    """Typed rows from report lines (a ``value`` column) of the keyed layouts."""
    key, value = _split_tab()
    if name == "delays_per_airport_month":
        return lines.select(F.regexp_extract(key, r"^(.*),([^,]*)$", 1).alias("origin"),
                            F.regexp_extract(key, r"^(.*),([^,]*)$", 2).try_cast("int").alias("month"),
                            value.try_cast("bigint").alias("n"))
    if name == "flights_per_month_city":
        return lines.select(F.regexp_extract(key, r"^([^:]*):(.*)$", 1).try_cast("int").alias("month"),
                            F.regexp_extract(key, r"^([^:]*):(.*)$", 2).alias("dest_city"),
                            value.try_cast("bigint").alias("n"))
    if name == "trips_per_year_month":
        return lines.select(F.regexp_extract(key, r"^(\S*) (\S*)$", 2).try_cast("int").alias("year"),
                            F.regexp_extract(key, r"^(\S*) (\S*)$", 1).try_cast("int").alias("month"),
                            value.try_cast("bigint").alias("n"))
    if name == "trips_per_hour":
        return lines.select(key.try_cast("int").alias("hour"), value.try_cast("bigint").alias("n"))
    raise ValueError(f"no reader for the {name} report")


def read_report(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a written report back into typed columns."""
    return parse_report(spark.read.text(path), name)
