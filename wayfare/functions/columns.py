"""Column expressions used by the analyses: range labels, CSV fields, strict parsing.

Everything here is a built-in Spark expression, so it runs inside whole-stage code
generation on the executors; none of it calls back into Python per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def label_ranges(column: Column | str, upper_edges: Sequence, labels: Sequence[str],
                 lower=None) -> Column:
    """Label ranges whose upper edges are inclusive.

    ``labels`` has one entry per edge, plus one more for values above the last edge
    when the ranges are open-ended. With ``lower`` set, values below it get null, and
    with as many labels as edges, values above the last edge get null too. A null
    input gives null.
    """
    c = _col(column)
    if len(labels) not in (len(upper_edges), len(upper_edges) + 1):
        raise ValueError("labels must match the edges, plus one for an open top range")
    expr = None
    for edge, label in zip(upper_edges, labels):
        cond = c <= F.lit(edge)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if len(labels) > len(upper_edges):
        expr = expr.when(c > F.lit(upper_edges[-1]), F.lit(labels[-1]))
    if lower is not None:
        expr = F.when(c < F.lit(lower), F.lit(None).cast("string")).otherwise(expr)
    return expr


def label_equality(a: Column | str, b: Column | str, same: str, different: str) -> Column:
    """``same`` where the two columns are equal, ``different`` where they differ, else null."""
    a, b = _col(a), _col(b)
    return F.when(a == b, F.lit(same)).when(a != b, F.lit(different))


# One CSV field after a separator: a double-quoted field ("" stands for a quote) that
# is followed by a separator or the end, or else any run of non-separators. The
# possessive quantifiers keep the matcher from recursing, so fields may be of any length.
_FIELD_PATTERN = ',("[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*)'
_BACKSLASH_FIELD_PATTERN = r',("[^"\\]*+(?:(?:""|\\["\\]?+)[^"\\]*+)*+"(?=,|$)|[^,]*)'


def csv_fields(line: Column | str, backslash_quotes: bool = False) -> Column:
    """Split a comma-separated line into its fields, as array<string>.

    Quotes around a field are removed and ``""`` inside becomes ``"``; text is kept
    exactly, spaces included. With ``backslash_quotes``, a backslash before a quote or another
    backslash inside goes too. An empty field (``,,`` or ``""``) becomes null. The array holds every
    field, so its size is the line's field count.
    """
    pattern = _BACKSLASH_FIELD_PATTERN if backslash_quotes else _FIELD_PATTERN
    raw = F.regexp_extract_all(F.concat(F.lit(","), _col(line)), F.lit(pattern), 1)

    def unquote(x: Column) -> Column:
        quoted = (F.length(x) >= 2) & x.startswith('"') & x.endswith('"')
        inner = x.substr(F.lit(2), F.length(x) - F.lit(2))
        inner = F.regexp_replace(inner, r'["\\](["\\])', "$1") if backslash_quotes else F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(x.isin("", '""'), F.lit(None).cast("string")).when(quoted, inner).otherwise(x)

    return F.transform(raw, unquote)


INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MDY_HM_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}$"


def parse_integer(text: Column, kind: str = "int") -> Column:
    """Strict integer: optional sign and digits only, in range; else null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def parse_decimal(text: Column) -> Column:
    """Strict decimal number (no NaN or Infinity words) as double; else null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_iso_date(text: Column) -> Column:
    """A real calendar date written yyyy-MM-dd; else null."""
    def part(start: int, length: int) -> Column:
        return F.substring(text, start, length).try_cast("int")
    ts = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), F.lit(0), F.lit(0), F.lit(0))
    return F.when(text.rlike(ISO_DATE_PATTERN), ts.cast("date"))


def parse_mdy_hm(text: Column) -> Column:
    """Wall-clock time written M/d/yyyy H:mm as timestamp_ntz; null if not a real time.

    Built from its parts, so no session time zone or daylight-saving gap applies:
    '3/9/2022 2:30' is 02:30 on 9 March 2022 in every session.
    """
    month_day, rest = F.substring_index(text, "/", 2), F.substring_index(text, "/", -1)
    parts = (F.substring(rest, 1, 4), F.substring_index(month_day, "/", 1), F.substring_index(month_day, "/", -1),
             F.substring_index(F.substring(rest, 6, 2), ":", 1), F.substring(F.substring_index(rest, ":", -1), 1, 2))
    ts = F.try_make_timestamp_ntz(*[part.try_cast("int") for part in parts], F.lit(0))
    return F.when(text.rlike(MDY_HM_PATTERN), ts)


def parse_field(text: Column, kind: str, datetime: str) -> Column:
    """Parse one text field to ``kind``; null when empty or not valid."""
    if kind == "string":
        return text
    if kind in ("int", "bigint"):
        return parse_integer(text, kind)
    if kind == "double":
        return parse_decimal(text)
    if kind == "date":
        return parse_iso_date(text)
    if kind == "timestamp_ntz":
        if datetime == "mdy_hm":
            return parse_mdy_hm(text)
        raise ValueError(f"no timestamp format for {datetime}")
    raise ValueError(f"unsupported field type {kind}")


HHMM_PATTERN = "^([01][0-9]|2[0-3])[0-5][0-9]$"


def seconds_at(date: Column | str, hhmm: Column | str) -> Column:
    """Seconds from 1970 to a wall-clock time written HHMM on ``date``; null if not a real time."""
    text = _col(hhmm)
    of_day = F.substring(text, 1, 2).try_cast("int") * 3600 + F.substring(text, 3, 2).try_cast("int") * 60
    return F.when(text.rlike(HHMM_PATTERN), F.unix_date(_col(date)).cast("bigint") * 86400 + of_day)


def wall_clock(micros: Column) -> Column:
    """The wall-clock time that lies ``micros`` microseconds after the start of 1970."""
    start = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    day = 86_400_000_000
    return start + F.make_dt_interval(days=F.floor(micros / day).cast("int"),
                                      secs=(F.pmod(micros, F.lit(day)) / F.lit(1_000_000)).cast("decimal(18,6)"))


def season_of_month(month: Column | str) -> Column:
    """Spring for months 1-4, Summer for 5-8, Fall for 9-12; null otherwise."""
    return label_ranges(month, [4, 8, 12], ["Spring", "Summer", "Fall"], lower=1)


TRIP_DURATION_EDGES = [3600, 10800, 21600, 32400]
TRIP_DURATION_LABELS = ["0-1 Hr", "1-3 Hrs", "3-6 Hrs", "6-9 Hrs", "More than 9 hrs"]


def duration_band(seconds: Column | str) -> Column:
    """Five duration bands with inclusive upper edges at 1, 3, 6 and 9 hours."""
    return label_ranges(seconds, TRIP_DURATION_EDGES, TRIP_DURATION_LABELS)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, null when the denominator is 0 or null."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))
