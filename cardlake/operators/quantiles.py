"""Exact quantiles per group without collecting a group's values.

Values are first counted per (group, value), which shrinks repeated
amounts, then a running count per group in value order locates the ranks
each quantile needs.  The running count is a distributed prefix sum (see
``running.running_sum``), so a group holding a third of all rows is spread
over many tasks instead of being sorted in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.running import running_sum


def _null_safe_keys(df: DataFrame, group_cols: Sequence[str]) -> Column:
    cond = None
    for g in group_cols:
        c = df[g].eqNullSafe(F.col(f"_s_{g}"))
        cond = c if cond is None else cond & c
    return cond


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: dict[str, float],
    count_col: str = "n",
    times: str | None = None,
) -> DataFrame:
    """Per group: ``count_col`` (non-NULL values) and one column per named probability.

    The p-quantile of sorted values x1 <= ... <= xn is the linear
    interpolation at position 1 + p * (n - 1); for p = 0.5 and even n this is
    the mean of the two middle values.  ``times`` names a column that tells
    how often a row's value counts; by default each counts once.
    """
    values = df.where(F.col(value_col).isNotNull())
    counted = values.groupBy(*group_cols, value_col).agg((F.sum(times) if times else F.count(F.lit(1))).alias("_c"))
    cumulative = running_sum(counted, group_cols, [F.col(value_col)], "_c", "_cum")
    sizes = cumulative.groupBy(*group_cols).agg(F.max("_cum").alias("_n"))  # from rows already saved
    ranked = cumulative.join(
        sizes.select(*[F.col(g).alias(f"_s_{g}") for g in group_cols], "_n"),
        _null_safe_keys(cumulative, group_cols),
        "inner",
    ).drop(*[f"_s_{g}" for g in group_cols])
    aggs = [F.first("_n").alias(count_col)]
    for name, p in probs.items():
        pos = F.lit(1.0) + F.lit(float(p)) * (F.col("_n") - 1)
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs += [
            F.min(F.when(F.col("_cum") >= lo, F.col(value_col))).alias(f"_{name}_lo"),
            F.min(F.when(F.col("_cum") >= hi, F.col(value_col))).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_f"),
        ]
    per_group = ranked.groupBy(*group_cols).agg(*aggs)
    outs = [F.col(c) for c in group_cols] + [F.col(count_col).cast("bigint").alias(count_col)]
    for name in probs:
        lo_v, hi_v, frac = F.col(f"_{name}_lo"), F.col(f"_{name}_hi"), F.col(f"_{name}_f")
        outs.append(F.when(frac == 0, lo_v).otherwise(lo_v + frac * (hi_v - lo_v)).alias(name))
    return per_group.select(*outs)
