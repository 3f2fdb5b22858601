"""Laws the gold tables obey, and independence from how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from cardlake.plans import gold, layers


@pytest.fixture(scope="module")
def silver(spark, data_root):
    return layers.load_silver(spark, f"{data_root}/sf0.01").cache()


def test_counts_and_shares(silver):
    n = silver.count()
    q4 = gold.city_category_shares(silver)
    assert q4.agg(F.sum("tx_count")).first()[0] == n
    assert gold.sales_cube(silver).agg(F.sum("sales_count")).first()[0] == n
    per_city = (
        q4.where(F.col("city_id").isNotNull())
        .select("city_id", "category", "category_share").distinct()
        .groupBy("city_id").agg(F.sum("category_share").alias("s"))
    )
    assert per_city.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_results_do_not_depend_on_partitioning(silver):
    def rows(df):
        return sorted(tuple(str(v) for v in r) for r in df.collect())

    one = silver.repartition(1)
    many = silver.repartition(13, "purchase_id")
    for analysis in (gold.top_merchants_by_month_city, gold.avg_sale_by_merchant_state, gold.sales_cube):
        assert rows(analysis(one)) == rows(analysis(many))
