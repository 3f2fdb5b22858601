"""Approximate answers that stay cheap at full scale, and sampling for exploration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.functions import buckets
from cardlake.operators.sketches import heavy_hitters, stratified_sample
from cardlake.plans import layers
from cardlake.session import use_utc
from cardlake.sources import tables


def distinct_cards_estimate_from(normalized: DataFrame, lg_registers: int = 14) -> DataFrame:
    """Purchases and a HyperLogLog estimate of distinct cards per merchant id and month.

    Sketches start small, so months with a few cards stay cheap to shuffle.
    """
    rows = normalized.where(F.col("merchant_id").isNotNull() & F.col("purchase_date").isNotNull())
    return rows.groupBy("merchant_id", buckets.year_month("purchase_date").alias("year_month")).agg(
        F.count(F.lit(1)).alias("purchases"),
        F.hll_sketch_estimate(F.hll_sketch_agg("card_id", F.lit(lg_registers))).alias("cards_estimate"),
    )


def amount_quantiles_estimate_from(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile amounts per category from a mergeable quantile sketch."""
    rows = silver.where(F.col("purchase_amount").isNotNull())
    q = F.percentile_approx("purchase_amount", [0.5, 0.9, 0.99], accuracy)
    per_category = rows.groupBy("category").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per_category.select(
        "category", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


# Jobs --------------------------------------------------------------------

def approx_distinct_cards_merchant_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct paying cards per merchant and month."""
    return distinct_cards_estimate_from(layers.load_normalized(spark, data_dir))


def approx_amount_quantiles_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 purchase amounts per category."""
    return amount_quantiles_estimate_from(layers.load_sales(spark, data_dir))


def approx_heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchant ids taking at least 1% of purchase rows, with their counts."""
    use_utc(spark)
    return heavy_hitters(tables.read_purchases(spark, data_dir), "merchant_id", 0.01)


def sample_purchases_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 1% sample of raw purchases stratified by city."""
    use_utc(spark)
    return stratified_sample(tables.read_purchases(spark, data_dir), "city_id", 0.01)
