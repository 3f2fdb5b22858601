"""Summaries for full-scale data: heavy hitters and stratified samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlake.session import shared_dir


def heavy_hitters(df: DataFrame, key: str, support: float) -> DataFrame:
    """Values of ``key`` holding at least ``support`` of all non-NULL rows, with their counts.

    Rows are counted before they are shuffled.  The counts are saved to the
    shared folder once, so the total costs no second scan.
    """
    shared_dir(df.sparkSession)
    value = F.col(key).cast("string").alias(key)
    counts = df.where(F.col(key).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("count_estimate")).checkpoint()
    total = counts.agg(F.sum("count_estimate")).first()[0] or 0
    return counts.where(F.col("count_estimate") >= F.lit(support * total))


def _uniform(cols: list[str], seed: int) -> F.Column:
    """A pseudo-random number in [0, 1) derived from the row's identity columns.

    Unlike ``rand()``, it does not depend on the order rows reach a task, so
    a task recomputed after an executor loss draws the same numbers.
    """
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed))
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(
    df: DataFrame, stratum: str, fraction: float, seed: int = 17, identity: list[str] | None = None
) -> DataFrame:
    """A uniform sample of about ``fraction`` of each stratum's rows, at least one per stratum.

    Each stratum keeps exactly max(1, round(fraction * n)) rows.  Rows are
    first Bernoulli-sampled at a slightly higher rate (all rows of small
    strata), then the pre-sample is ranked by a second random key within each
    stratum and cut to size.  Only the pre-sample, about ``fraction`` of the
    data, is sorted, so a stratum holding a third of all rows never sorts in
    one task.  Random keys are hashes of the ``identity`` columns (all
    columns by default), so reruns and recomputed tasks draw the same sample.
    """
    ident = identity or df.columns
    sizes = df.groupBy(stratum).agg(F.count(F.lit(1)).alias("_n"))
    target = F.greatest(F.lit(1), F.round(F.lit(fraction) * F.col("_n"))).cast("bigint")
    margin = target + F.lit(6.0) * F.sqrt(target.cast("double")) + F.lit(20.0)
    plan = sizes.select(F.col(stratum).alias("_s"), target.alias("_k"), F.least(F.lit(1.0), margin / F.col("_n")).alias("_p"))
    keyed = df.withColumn("_u", _uniform(ident, seed))
    joined = keyed.join(plan, keyed[stratum].eqNullSafe(plan["_s"]), "inner")
    pre = joined.where(F.col("_u") < F.col("_p")).withColumn("_r", _uniform(ident, seed + 1))
    w = Window.partitionBy(stratum).orderBy("_r", *ident)
    ranked = pre.withColumn("_i", F.row_number().over(w))
    return ranked.where(F.col("_i") <= F.col("_k")).select(*df.columns)
