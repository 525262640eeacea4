"""Trips stored by place and time, so that a read of one place or month opens few files."""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.operators.aggregates import latest_per_key

TRIP_FILES = 64
Place = tuple[float, float, int]


def split_places(places: list[Place], parts: int) -> list[list[Place]]:
    """Cut places ``(lat, long, trips)`` into up to ``parts`` boxes that don't overlap, with about equal trips.

    The box with the most trips is halved next, across its longer side.
    """
    boxes = [places] if places else []
    while len(boxes) < parts:
        boxes.sort(key=lambda box: (len({p[:2] for p in box}) > 1, sum(p[2] for p in box)))
        box = boxes[-1]
        sides = [sorted({p[axis] for p in box}) for axis in (0, 1)]
        if max(map(len, sides)) < 2:
            break
        axis = max((0, 1), key=lambda a: (len(sides[a]) > 1, sides[a][-1] - sides[a][0]))
        half = sum(p[2] for p in box) / 2
        edge = min(sides[axis][1:], key=lambda e: abs(sum(p[2] for p in box if p[axis] < e) - half))
        boxes[-1:] = [[p for p in box if p[axis] < edge], [p for p in box if p[axis] >= edge]]
    return boxes


def share_files(sizes: list[int], files: int) -> list[int]:
    """How many of ``files`` each group gets, at least one each, so that the fullest file is as small as possible."""
    counts = [1] * len(sizes)
    fullest = [(-size, group) for group, size in enumerate(sizes)]
    heapq.heapify(fullest)
    for _ in range(files - len(sizes)):
        _, group = heapq.heappop(fullest)
        counts[group] += 1
        heapq.heappush(fullest, (-sizes[group] / counts[group], group))
    return counts


def with_file(trips: DataFrame, bike_stations: DataFrame, files: int = TRIP_FILES) -> DataFrame:
    """``trips`` with the ``lat`` and ``long`` of their start station and the number of their ``file``.

    Stations are grouped into boxes, and the trips of a box are cut by start time. Trips
    without a known place form a group of their own; those without a start time lie in any
    file of their group, as neither changes a file's bounds. Only one row per place and the
    cuts in time reach the driver.
    """
    places = latest_per_key(bike_stations, ["station_id"], ["line_no"], ["lat", "long"])
    placed = trips.join(places.withColumnRenamed("station_id", "start_terminal"), "start_terminal", "left")
    counts = placed.groupBy("lat", "long").agg(F.count("*").alias("n")).collect()  # one row per place
    known = [(r["lat"], r["long"], r["n"]) for r in counts if r["lat"] is not None and r["long"] is not None]
    boxes = split_places(sorted(known), max(1, round(files ** 0.5)))
    of_place = [(lat, long, group) for group, box in enumerate(boxes) for lat, long, _ in box]
    groups = trips.sparkSession.createDataFrame(of_place, "lat double, long double, box int")
    sizes = [sum(p[2] for p in box) for box in boxes]
    lost = sum(r["n"] for r in counts) - sum(sizes)
    shares = share_files(sizes + [lost] * (lost > 0), files) if counts else []

    second = F.unix_date(F.to_date("start_ts")).cast("bigint") * 86400 + F.hour("start_ts") * 3600 + F.minute("start_ts") * 60
    boxed = (placed.join(groups, ["lat", "long"], "left")
             .withColumns({"box": F.coalesce("box", F.lit(len(boxes))), "second": second}))
    # A thousand evenly spaced cuts of each box; every file ends at one of them.
    steps = [i / 1000 for i in range(1, 1000)]
    quantiles = {r["box"]: r["cuts"] for r in boxed.groupBy("box")
                 .agg(F.percentile_approx("second", steps, 20000).alias("cuts")).collect()}
    first, rows = 0, []
    for box, share in enumerate(shares):
        cuts = quantiles.get(box) or []
        rows.append((box, first, share, [cuts[min(998, round(1000 * i / share) - 1)] for i in range(1, share)] if cuts else []))
        first += share
    layout = trips.sparkSession.createDataFrame(rows, "box int, first long, share int, cuts array<bigint>")
    part = F.when(F.col("second").isNull(), F.pmod(F.xxhash64("trip_id"), F.col("share"))).otherwise(
        F.size(F.filter("cuts", lambda cut: cut < F.col("second"))))
    return (boxed.join(layout, "box").withColumn("file", F.col("first") + part)
            .select(*trips.columns, "lat", "long", "file"))


def write_by_place_and_time(trips: DataFrame, bike_stations: DataFrame, path: str, files: int = TRIP_FILES) -> None:
    """Write ``trips`` to ``path`` with one Parquet file in each folder ``file=N``."""
    with_file(trips, bike_stations, files).repartition(files, "file").write.partitionBy("file").parquet(path)


def read_place_and_month(stored: DataFrame, lat: float, long: float, year: int, month: int) -> DataFrame:
    """The trips that start at one place in one month; files whose bounds exclude them are skipped."""
    first = F.make_timestamp_ntz(F.lit(year), F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return stored.where((F.col("lat") == lat) & (F.col("long") == long) & (F.col("start_ts") >= first)
                        & (F.col("start_ts") < first + F.make_ym_interval(F.lit(0), F.lit(1))))


def trips_by_place_and_time(trips: DataFrame, bike_stations: DataFrame, path: str, files: int = TRIP_FILES) -> DataFrame:
    """Stores the trips at ``path`` and names the file of each."""
    write_by_place_and_time(trips, bike_stations, path, files)
    return trips.sparkSession.read.parquet(path).select("trip_id", F.col("file").cast("bigint").alias("file"))
