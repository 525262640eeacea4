"""Typed schemas of the tables and positional layouts of the delivered CSV lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "boolean": T.BooleanType(),
}


def struct(columns: list[tuple[str, str]]) -> T.StructType:
    """A StructType from (name, type name) pairs."""
    return T.StructType([T.StructField(name, _TYPES[kind], True) for name, kind in columns])


# On-time flight record, in the order of the fields of a delivered line.
FLIGHT_COLUMNS: list[tuple[str, str]] = [
    ("year", "int"), ("quarter", "int"), ("month", "int"), ("day_of_month", "int"),
    ("day_of_week", "int"), ("fl_date", "date"), ("carrier", "string"), ("tail_num", "string"),
    ("fl_num", "int"), ("origin", "string"), ("origin_city", "string"), ("origin_state", "string"),
    ("dest_airport_id", "int"), ("dest", "string"), ("dest_city", "string"), ("dest_state", "string"),
    ("crs_dep_time", "string"), ("dep_time", "string"), ("dep_delay", "double"),
    ("dep_delay_new", "double"), ("taxi_out", "double"), ("wheels_off", "string"),
    ("wheels_on", "string"), ("taxi_in", "double"), ("crs_arr_time", "string"),
    ("arr_time", "string"), ("cancelled", "double"), ("cancel_code", "string"),
    ("diverted", "double"), ("crs_elapsed_min", "double"), ("actual_elapsed_min", "double"),
]

# Bike trip, in the order of the fields of a delivered line.
TRIP_COLUMNS: list[tuple[str, str]] = [
    ("trip_id", "bigint"), ("duration_s", "int"), ("start_ts", "timestamp_ntz"),
    ("start_station", "string"), ("start_terminal", "int"), ("end_ts", "timestamp_ntz"),
    ("end_station", "string"), ("end_terminal", "int"), ("bike_id", "int"),
    ("rider_type", "string"), ("zip_code", "string"),
]

FEED_COLUMNS = [("line_id", "bigint"), ("feed_file", "string"), ("line_no", "int"),
                ("received_at", "timestamp_ntz"), ("line", "string")]


def _retyped(columns: list[tuple[str, str]], kind: str, *names: str) -> list[tuple[str, str]]:
    return [(name, kind if name in names else old) for name, old in columns]


# Station list line, in the order of the fields of a delivered line.
STATION_COLUMNS: list[tuple[str, str]] = [
    ("station_id", "int"), ("name", "string"), ("lat", "double"), ("long", "double"),
    ("dock_count", "int"), ("city", "string"), ("installation", "string"),
]

TABLE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "flight_records": FLIGHT_COLUMNS,
    "bike_trips": TRIP_COLUMNS,
    "flight_feed": FEED_COLUMNS,
    "trip_feed": FEED_COLUMNS,
    "carrier_codes": [("line_no", "bigint"), ("carrier", "string"), ("carrier_name", "string")],
    "cancel_reasons": [("line_no", "bigint"), ("cancel_code", "string"), ("reason", "string")],
    "bike_stations": [("line_no", "bigint"), ("station_id", "int"), ("name", "string"),
                      ("lat", "double"), ("long", "double"), ("dock_count", "int"),
                      ("city", "string"), ("installation", "string")],
    "station_lists": FEED_COLUMNS,
    "flight_legs": [("flight_id", "bigint"), *_retyped(FLIGHT_COLUMNS, "bigint", "fl_num", "dest_airport_id")],
    "timed_rides": _retyped(TRIP_COLUMNS, "bigint", "start_terminal", "end_terminal", "bike_id"),
}

TABLE_SCHEMAS: dict[str, T.StructType] = {name: struct(cols) for name, cols in TABLE_COLUMNS.items()}


@dataclass(frozen=True)
class LineLayout:
    """How to read one kind of delivered CSV line.

    ``columns`` are the typed fields by position; ``header_marker`` is the text of
    field 0 on a header line (compared trimmed and ignoring case); ``datetime`` says
    how date-time fields are written: ``"iso_date"`` for yyyy-MM-dd dates or
    ``"mdy_hm"`` for M/d/yyyy H:mm wall-clock times. With ``backslash_quotes``, a
    quote or backslash inside a quoted field may be written with a backslash before it.
    A line without a value in one of the ``required`` columns is malformed.
    """

    name: str
    columns: tuple[tuple[str, str], ...]
    header_marker: str
    datetime: str
    backslash_quotes: bool = False
    required: tuple[str, ...] = ()

    @property
    def width(self) -> int:
        return len(self.columns)


FLIGHT_LINE = LineLayout("flight", tuple(FLIGHT_COLUMNS), "year", "iso_date")
TRIP_LINE = LineLayout("trip", tuple(TRIP_COLUMNS), "trip id", "mdy_hm")
STATION_LINE = LineLayout("station", tuple(STATION_COLUMNS), "station_id", "", backslash_quotes=True,
                          required=("station_id",))
