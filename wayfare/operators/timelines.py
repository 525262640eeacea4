"""Operators over time: the latest event before a moment, and the most intervals at once.

Both cut time into pieces, work within each piece in parallel and pass on one summary row
per piece, so a group that holds most rows does not meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(events: DataFrame, moments: DataFrame, group: str, piece: int) -> DataFrame:
    """``moments`` with ``latest``, the last other event of their group strictly before them.

    Both tables have ``group``, ``at`` (an integer time) and ``id``; events also have
    ``value``. An event with a moment's own id does not count for it. Of several events at one
    time the greatest id is taken. ``latest`` is a struct (at, id, value), null if there is
    none. ``piece`` is the length of the pieces that time is cut into.
    """
    event = F.struct("at", "id", "value")
    rows = (events.select(group, "at", "id", "value", F.lit(True).alias("is_event"))
            .unionByName(moments.select(group, "at", "id", F.lit(False).alias("is_event")), allowMissingColumns=True)
            .withColumns({"piece": F.floor(F.col("at") / piece), "event": F.when(F.col("is_event"), event)}))
    # Moments come before events of the same time. The second latest stands in for a moment's own event.
    before = (Window.partitionBy(group, "piece").orderBy("at", "is_event", "id")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("last", F.last("event", True).over(before))
    rows = rows.withColumn("second", F.last(F.when(F.col("is_event"), F.col("last")), True).over(before))

    earlier = Window.partitionBy(group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = (rows.groupBy(group, "piece")
              .agg(F.max("event").alias("top"), F.max(F.when(F.col("is_event"), F.col("last"))).alias("next"))
              .withColumn("carried", F.last("top", True).over(earlier)))
    next_top = F.when(F.col("top").isNotNull(), F.coalesce("next", "carried"))
    pieces = pieces.withColumn("carried_next", F.last(next_top, True).over(earlier)).drop("top", "next")
    found = F.filter(F.array("last", "second", "carried", "carried_next"), lambda e: e["id"] != F.col("id"))
    return (rows.where(~F.col("is_event")).join(pieces, [group, "piece"])
            .select(group, "at", "id", F.get(found, F.lit(0)).alias("latest")))


def most_at_once(intervals: DataFrame, group: str) -> DataFrame:
    """Per group and day: ``peak``, the most intervals under way at once, and ``peak_at``, when first.

    ``intervals`` has ``group``, ``start`` and a later ``end``, which is no longer part of
    it. Days on which none is under way have no row. Changes are summed per moment first, so
    a day's running sum covers its distinct moments, not its intervals.
    """
    def change(time: str, by: int):
        return F.struct(F.col(time).alias("at"), F.lit(by).alias("by"))

    def midnight(time: str):
        return F.struct(F.to_date(time).cast("timestamp_ntz").alias("at"), F.lit(0).alias("by"))

    moments = (intervals.select(group, F.explode(F.array(change("start", 1), change("end", -1), midnight("start"),
                                                         midnight("end"))).alias("change"))
               .groupBy(group, "change.at").agg(F.sum("change.by").alias("by")).withColumn("day", F.to_date("at")))
    within = Window.partitionBy(group, "day").orderBy("at")
    days = (moments.withColumn("running", F.sum("by").over(within)).groupBy(group, "day")
            .agg(F.sum("by").alias("net"), F.min(F.struct(-F.col("running"), "at")).alias("top")))
    by_day = Window.partitionBy(group).orderBy("day")
    days = (days.withColumn("after", F.sum("net").over(by_day))
            .withColumn("peak", F.col("after") - F.col("net") - F.col("top.col1"))
            .withColumn("until", F.date_sub(F.lead("day").over(by_day), 1)))
    # Days without a change, through which intervals run on.
    quiet = (days.where((F.col("after") > 0) & (F.col("until") > F.col("day")))
             .select(group, F.explode(F.sequence(F.date_add("day", 1), "until")).alias("day"), F.col("after").alias("peak"))
             .withColumn("peak_at", F.col("day").cast("timestamp_ntz")))
    return days.select(group, "day", "peak", F.col("top.at").alias("peak_at")).union(quiet).where("peak > 0")
