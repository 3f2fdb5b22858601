"""Top-k and share-of-parent building blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Number rows 1, 2, ... per partition in ``order_by`` order and keep the first ``k``.

    The ``rank <= k`` filter on a ``row_number`` lets Catalyst insert a
    group limit on both sides of the shuffle, so at most ``k`` rows per
    partition and task cross the network.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= F.lit(k))


def attach_parent_totals(
    cells: DataFrame,
    count_col: str,
    parents: dict[str, Sequence[str]],
) -> DataFrame:
    """Attach, for each named parent level, the sum of ``count_col`` over that level.

    ``parents`` maps an output column to the keys of its level.  Each level
    is a re-aggregation of ``cells`` joined back on its keys.  The joins are
    NULL-safe, so every branch reads the same aggregated ``cells`` and Spark
    computes it once (the exchange is reused); a NULL key is a level of its
    own here, and callers mask it when NULL must not match.  Totals are few
    rows per level, so adaptive execution broadcasts them at run time and a
    level holding most of the cells never lands in a single task, as a
    window over that level would.
    """
    out = cells
    for name, keys in parents.items():
        totals = cells.groupBy(*keys).agg(F.sum(count_col).alias(name))
        renamed = totals.select(*[F.col(k).alias(f"_p_{k}") for k in keys], name)
        cond = None
        for k in keys:
            c = out[k].eqNullSafe(renamed[f"_p_{k}"])
            cond = c if cond is None else cond & c
        out = out.join(renamed, on=cond, how="left").drop(*[f"_p_{k}" for k in keys])
    return out
