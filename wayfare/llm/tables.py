"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wayfare.session import stored


def numbered(rows: DataFrame, *order: Column | str) -> DataFrame:
    """``rows`` with ``number``, their place in ``order`` from 0, however many there are.

    They are sorted by ranges over all tasks; only one count per task meets the others.
    """
    placed = stored(rows.orderBy(*order).withColumn("placed", F.monotonically_increasing_id()), "in-order")
    task = F.shiftright("placed", 33)  # the upper bits name the task, the others count its rows
    before = (placed.groupBy(task.alias("task")).agg(F.count("*").alias("rows"))
              .select("task", (F.sum("rows").over(Window.orderBy("task")) - F.col("rows")).alias("before")))
    within = F.col("placed").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.withColumn("task", task).join(F.broadcast(before), "task")  # one row per task
            .withColumn("number", F.col("before") + within).drop("placed", "task", "before"))
