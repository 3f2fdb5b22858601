"""Rows of a group that follow each other closely, also where one group has very many rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_trips(rows: DataFrame, group: str, at: str, gap_hours: int) -> DataFrame:
    """Add ``trip`` and ``ended``, the first and last ``at`` of the row's trip in its group.

    A row at most ``gap_hours`` after the one before it belongs to the same
    trip.  Neither column holds NULLs.  Trips are found within each week, so
    that a task gets no more than a week of a group, and the rows are shuffled
    once.  Only trips near the turn of a week are then compared with those of
    other weeks.
    """
    gap, week = F.expr(f"INTERVAL {gap_hours} HOURS"), F.expr("INTERVAL 7 DAYS")
    in_week = Window.partitionBy(group, "_week").orderBy(at)
    before = F.lag(at).over(in_week)
    local = (
        rows.withColumn("_week", F.date_trunc("week", at))
        .withColumn("_starts", before.isNull() | (F.col(at) > before + gap))
        # Rows of one instant are in the frame of each other, so their order does not matter.
        .withColumn("trip", F.max(F.when(F.col("_starts"), F.col(at))).over(in_week))
        .withColumn("ended", F.max(at).over(Window.partitionBy(group, "_week", "trip")))
        .withColumn("_near", (F.col("trip") <= F.col("_week") + gap) | (F.col("ended") + gap >= F.col("_week") + week))
        .drop("_week", "_starts")
        .checkpoint()
    )
    near = local.where("_near").withColumnRenamed("trip", "_part")
    in_order = Window.partitionBy(group).orderBy("_part")
    parts = near.groupBy(group, "_part").agg(F.max("ended").alias("_until"))
    follows = F.col("_part") <= F.lag("_until").over(in_order) + gap
    whole = (
        parts.withColumn("_follows", F.coalesce(follows, F.lit(False)))
        .withColumn("trip", F.max(F.when(~F.col("_follows"), F.col("_part"))).over(in_order))
        .withColumn("ended", F.max("_until").over(Window.partitionBy(group, "trip")))
        .drop("_until", "_follows")
    )
    return local.where("NOT _near").unionByName(near.drop("ended").join(whole, [group, "_part"]).drop("_part")).drop("_near")
