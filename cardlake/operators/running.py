"""Running sums within groups, spread over many tasks.

A window partitioned by group puts all of a group's rows in one task, so a
group holding a third of the data sorts in one place.  Here the rows are
range-partitioned on (group, order), so a large group spans many
partitions; each partition's segment of a group gets its local running sum,
and a small table of segment totals supplies the offset (the sum of the
earlier segments of the same group).  The row before each row is found in the
same way.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    sums: dict[str, str],
    partitions: int | None = None,
) -> DataFrame:
    """Add, for each ``out: value`` in ``sums``, the sum of ``value`` over the group's rows up to this one.

    ``order`` must be a total order within each group (ties would be summed in
    arbitrary order).  NULL group values form their own group.  The
    range-partitioned rows are checkpointed once to the shared folder, so the
    segment totals and the running sums see the same segments even if a task
    is recomputed.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *[F.col(g) for g in group_cols], *order)
        .withColumn("_seg", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    upto = Window.partitionBy(*group_cols, "_seg").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumns({f"_local_{o}": F.sum(v).over(upto) for o, v in sums.items()})
    segments = ranged.groupBy(*group_cols, "_seg").agg(*[F.sum(v).alias(f"_total_{o}") for o, v in sums.items()])
    before = Window.partitionBy(*group_cols).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    offsets = segments.select(
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        F.col("_seg").alias("_o_seg"),
        *[F.coalesce(F.sum(f"_total_{o}").over(before), F.lit(0)).alias(f"_offset_{o}") for o in sums],
    )
    cond = local["_seg"] == offsets["_o_seg"]
    for g in group_cols:
        cond = cond & local[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = local.join(offsets, cond, "left")
    result = joined.withColumns(
        {o: F.col(f"_local_{o}") + F.coalesce(F.col(f"_offset_{o}"), F.lit(0)) for o in sums}
    )
    helper = ["_seg", "_o_seg", *[f"_o_{g}" for g in group_cols]]
    helper += [f"_{kind}_{o}" for o in sums for kind in ("local", "offset")]
    return result.drop(*helper)


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    value: str,
    out: str,
    partitions: int | None = None,
) -> DataFrame:
    """``running_sums`` for one value column."""
    return running_sums(df, group_cols, order, {out: value}, partitions)


def previous_rows(df: DataFrame, group: str, order: Sequence[str], values: Sequence[str], out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out``: a struct of ``values`` from the row before this one in its group, NULL for the first.

    ``order`` names columns that order each group totally, ascending.
    ``group`` and the first of ``order`` hold no NULLs.  As above, a large
    group spans many partitions.  Each passes its last row on to the next, so
    only one row per partition is shared.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, group, *order).withColumn("_seg", F.spark_partition_id()).checkpoint(eager=True)
    row = F.struct(*values)
    local = ranged.withColumn("_local", F.lag(row).over(Window.partitionBy("_seg", group).orderBy(*order)))
    last = ranged.groupBy("_seg").agg(F.max(F.struct(group, *order, row.alias("_row"))).alias("_last"))
    segments = ranged.sparkSession.range(n).select(F.col("id").cast("int").alias("_seg")).join(last, "_seg", "left")
    before = Window.orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carried = segments.select("_seg", F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    joined = local.join(F.broadcast(carried), "_seg", "left")
    same = F.when(F.col(f"_carried.{group}") == F.col(group), F.col("_carried._row"))
    return joined.withColumn(out, F.coalesce("_local", same)).drop("_seg", "_local", "_carried")
