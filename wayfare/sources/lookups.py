"""Lookup tables loaded from the lines of their files.

Each lookup file is a list of lines with a line number. A later line for the same
key replaces an earlier one, and a blank value is still a value, not a miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfare.functions.columns import csv_fields, parse_field
from wayfare.operators.aggregates import latest_per_key


def read_lookup_file(spark: SparkSession, path: str, names: list[str],
                     types: dict[str, str] | None = None) -> DataFrame:
    """A lookup file as ``line_no`` plus named fields, in the shape of the lookup tables.

    Lookup files are small and fixed, so their lines are numbered in file order over
    one ordered window. Empty fields stay empty strings (a blank name is a value).
    """
    lines = spark.read.text(path).withColumn("_pos", F.monotonically_increasing_id())
    numbered = lines.withColumn("line_no", F.row_number().over(Window.orderBy("_pos")).cast("bigint"))
    fields = numbered.withColumn("_f", csv_fields("value"))
    cols = []
    for i, name in enumerate(names):
        raw = F.get(F.col("_f"), i)
        kind = (types or {}).get(name, "string")
        cols.append((F.coalesce(raw, F.lit("")) if kind == "string" else parse_field(raw, kind, "")).alias(name))
    return fields.select("line_no", *cols)


def read_lookup(spark: SparkSession, path: str, key: str, value: str, header: bool = True) -> DataFrame:
    """A two-column lookup from a CSV file: ``key -> value``, the last line winning per key.

    With ``header`` the first line is skipped. Blank values stay empty strings.
    """
    lines = read_lookup_file(spark, path, [key, value])
    if header:
        lines = lines.where(F.col("line_no") != 1)
    return latest_per_key(lines, [key], ["line_no"], [value])


def carrier_lookup(carrier_codes: DataFrame) -> DataFrame:
    """carrier -> carrier_name; line 1 is the header, the greatest line_no wins per code."""
    lines = carrier_codes.where(F.col("line_no") != 1)
    return latest_per_key(lines, ["carrier"], ["line_no"], ["carrier_name"])


LOAD_CARRIER_LOOKUP_SQL = """
SELECT carrier, arg_max(carrier_name, line_no) AS carrier_name
FROM carrier_codes WHERE line_no <> 1 GROUP BY carrier
"""


def station_lookup(bike_stations: DataFrame) -> DataFrame:
    """name -> (station_id, city); every line is data, the greatest line_no wins per name."""
    return latest_per_key(bike_stations, ["name"], ["line_no"], ["station_id", "city"])


LOAD_STATION_LOOKUP_SQL = """
SELECT name, arg_max(station_id, line_no) AS station_id, arg_max(city, line_no) AS city
FROM bike_stations GROUP BY name
"""


def cancel_reason_lines(cancel_reasons: DataFrame) -> DataFrame:
    """(cancel_code, reason) for every line after the header; a code may have several reasons."""
    return cancel_reasons.where(F.col("line_no") != 1).select("cancel_code", "reason")


def station_lookup_conflicts(bike_stations: DataFrame) -> DataFrame:
    """Names on two or more lines: line count, distinct cities sorted, and the winning city."""
    return (bike_stations.groupBy("name")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.array_sort(F.collect_set("city")).alias("cities"),
                 F.max(F.struct("line_no", "city")).alias("_top"))
            .where(F.col("lines") >= 2)
            .select("name", "lines", "cities", F.col("_top.city").alias("winner_city")))


STATION_LOOKUP_CONFLICTS_SQL = """
SELECT name, count(*)::BIGINT AS lines, list_sort(list_distinct(list(city))) AS cities,
       arg_max(city, line_no) AS winner_city
FROM bike_stations GROUP BY name HAVING count(*) >= 2
"""


def carrier_name_collisions(carrier_codes: DataFrame) -> DataFrame:
    """Names held by two or more codes of the lookup, with those codes sorted."""
    lookup = carrier_lookup(carrier_codes)
    return (lookup.groupBy("carrier_name")
            .agg(F.count(F.lit(1)).alias("n_codes"), F.array_sort(F.collect_list("carrier")).alias("codes"))
            .where(F.col("n_codes") >= 2))


CARRIER_NAME_COLLISIONS_SQL = """
WITH lookup AS (
  SELECT carrier, arg_max(carrier_name, line_no) AS carrier_name
  FROM carrier_codes WHERE line_no <> 1 GROUP BY carrier)
SELECT carrier_name, count(*)::BIGINT AS n_codes, list_sort(list(carrier)) AS codes
FROM lookup GROUP BY carrier_name HAVING count(*) >= 2
"""
