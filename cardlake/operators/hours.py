"""Shortest run of consecutive hours covering a share of purchases.

Hourly counts of one group are folded into a 24-slot array (bounded size,
whatever the data volume), and every (start, length) candidate is scored
with array expressions inside the JVM.  Nothing is joined or exploded per
row, and each group is handled independently, so it scales with the number
of groups.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hourly_count_array(counts: DataFrame, group_cols: list[str], hour_col: str, count_col: str) -> DataFrame:
    """Fold (group, hour, count) rows into one 24-slot count array per group; absent hours are 0."""
    per_group = counts.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col(hour_col).cast("int"), F.col(count_col).cast("bigint")))).alias("_by_hour")
    )
    slots = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.element_at(F.col("_by_hour"), h), F.lit(0).cast("bigint")))
    return per_group.select(*group_cols, slots.alias("hour_counts"))


def best_window(hour_counts: Column, coverage: float) -> Column:
    """Struct (length, neg_count, start, count, total) of the best window for a 24-slot array.

    The best window is the shortest whose count reaches ``coverage`` of the
    total; among those the one with the most purchases, then the earliest
    start.  The coverage test is done in decimal so that, e.g., 0.8 means
    exactly four fifths.
    """
    cov = F.lit(Decimal(str(coverage))).cast("decimal(10,6)")
    doubled = F.concat(hour_counts, hour_counts)
    total = F.aggregate(hour_counts, F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    def window_count(s: Column, length: Column) -> Column:
        return F.aggregate(F.slice(doubled, s + 1, length), F.lit(0).cast("bigint"), lambda acc, x: acc + x)

    candidates = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.lit(24)),
            lambda length: F.transform(
                F.sequence(F.lit(0), F.lit(23)),
                lambda s: F.struct(
                    length.alias("length"),
                    (-window_count(s, length)).alias("neg_count"),
                    s.alias("start"),
                ),
            ),
        )
    )
    reaching = F.filter(candidates, lambda c: (-c["neg_count"]).cast("decimal(38,6)") >= total.cast("decimal(38,6)") * cov)
    best = F.array_min(reaching)
    return F.struct(
        best["length"].alias("length"),
        best["start"].alias("start"),
        (-best["neg_count"]).alias("count"),
        total.alias("total"),
    )


def opening_window(counts: DataFrame, group_cols: list[str], hour_col: str, count_col: str, coverage: float) -> DataFrame:
    """Per group: open_hour, close_hour (exclusive, modulo 24) and the window's share of purchases."""
    arrays = hourly_count_array(counts, group_cols, hour_col, count_col)
    scored = arrays.select(*group_cols, best_window(F.col("hour_counts"), coverage).alias("_w"))
    return scored.where(F.col("_w.total") > 0).select(
        *group_cols,
        F.col("_w.start").alias("open_hour"),
        F.pmod(F.col("_w.start") + F.col("_w.length"), F.lit(24)).alias("close_hour"),
        (F.col("_w.count") / F.col("_w.total")).alias("share"),
    )
