"""Gold jobs give the same rows whether merchant names are broadcast to every
purchase or joined to pre-aggregated cells."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlake.operators import cleaning
from cardlake.plans import advice, gold, layers, market, quality, trends
from tests.compare import assert_same_rows, duckdb_result

CASES = {
    "top_merchants_month_city": (gold.top_merchants_month_city, gold.TOP_MERCHANTS_MONTH_CITY_SQL),
    "avg_sale_merchant_state": (gold.avg_sale_merchant_state, gold.AVG_SALE_MERCHANT_STATE_SQL),
    "top_hours_category": (gold.top_hours_category, gold.TOP_HOURS_CATEGORY_SQL),
    "city_category_share": (gold.city_category_share, gold.CITY_CATEGORY_SHARE_SQL),
    "sales_cube": (gold.sales_cube_job, gold.SALES_CUBE_SQL),
    "top_merchants_month_city_report": (gold.top_merchants_month_city_report, gold.TOP_MERCHANTS_MONTH_CITY_REPORT_SQL),
    "avg_sale_merchant_state_report": (gold.avg_sale_merchant_state_report, gold.AVG_SALE_MERCHANT_STATE_REPORT_SQL),
    "top_hours_category_report": (gold.top_hours_category_report, gold.TOP_HOURS_CATEGORY_REPORT_SQL),
    "sales_cube_report": (gold.sales_cube_report, gold.SALES_CUBE_REPORT_SQL),
    "popular_merchant_cities": (advice.popular_merchant_cities, advice.POPULAR_MERCHANT_CITIES_SQL),
    "market_concentration_city_category": (market.market_concentration_city_category, market.MARKET_CONCENTRATION_CITY_CATEGORY_SQL),
    "pareto_merchants_by_city": (market.pareto_merchants_by_city, market.PARETO_MERCHANTS_BY_CITY_SQL),
    "merchant_rank_movement": (market.merchant_rank_movement, market.MERCHANT_RANK_MOVEMENT_SQL),
    "shared_merchant_names": (quality.shared_merchant_names, quality.SHARED_MERCHANT_NAMES_SQL),
}


@pytest.fixture
def cells_first(spark):
    spark.conf.set("spark.cardlake.broadcastMerchantRows", "0")
    yield
    spark.conf.unset("spark.cardlake.broadcastMerchantRows")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_cells_first_matches_reference(spark, data_root, cells_first, name, scale):
    query, sql = CASES[name]
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(query(spark, data_dir).collect(), duckdb_result(data_dir, sql))


def test_cells_first_plan_joins_cells(spark, data_root, cells_first):
    import contextlib
    import io

    df = gold.top_merchants_month_city(spark, f"{data_root}/sf0.001")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    plan = out.getvalue()
    # purchases are aggregated (partial and final) before the join with the merchant list
    join_at = plan.index("Join")
    assert plan.count("HashAggregate", join_at) >= 2


NAMELESS = {
    "category_mix_by_state": (market.category_mix_by_state, market.CATEGORY_MIX_BY_STATE_SQL),
    "median_amount_by_city": (market.median_amount_by_city, market.MEDIAN_AMOUNT_BY_CITY_SQL),
    "cumulative_city_sales": (trends.cumulative_city_sales, trends.CUMULATIVE_CITY_SALES_SQL),
    "opening_hours_by_city": (advice.opening_hours_by_city, advice.OPENING_HOURS_BY_CITY_SQL),
}


@pytest.mark.parametrize("name", sorted(NAMELESS))
def test_nameless_analyses_count_purchases_as_often_as_listed(spark, data_root, cells_first, name):
    query, sql = NAMELESS[name]
    assert_same_rows(query(spark, f"{data_root}/odd").collect(), duckdb_result(f"{data_root}/odd", sql))


def test_nameless_analyses_do_not_shuffle_purchases_by_merchant(spark, tmp_path, data_root):
    # A list beyond the bound whose ids are listed once, but for one.
    purchases = spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet")
    purchases.write.parquet(f"{tmp_path}/purchases.parquet")
    names = [(f"m{i}", f"name {i}") for i in range(100)] + [("m1", "other name")]
    spark.createDataFrame(names, "merchant_id string, merchant_name string").write.parquet(f"{tmp_path}/merchants.parquet")
    spark.conf.set("spark.cardlake.broadcastMerchantRows", "50")
    try:
        plan = market.category_mix_by_state(spark, str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.cardlake.broadcastMerchantRows")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("hashpartitioning(merchant_id") == 1  # of the merchant list


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_shuffled_names_match_reference(spark, data_root, cells_first, scale):
    data_dir = f"{data_root}/{scale}"
    assert_same_rows(layers.load_bronze(spark, data_dir).collect(), duckdb_result(data_dir, layers.INGEST_BRONZE_SQL))


def test_purchases_of_a_hot_merchant_are_dealt_to_many_tasks(spark):
    purchases = spark.range(2000).selectExpr("cast(id as string) AS purchase_id", "if(id < 1990, 'hot', 'cold') AS merchant_id")
    listed = spark.createDataFrame([("hot", "Hot"), ("hot", "Hotter")], "merchant_id string, merchant_name string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        rows = cleaning.attach_merchant_names(purchases, listed).withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert Counter(r.merchant_name for r in rows) == {"Hot": 1990, "Hotter": 1990, "cold": 10}
    assert max(Counter(r.task for r in rows).values()) < len(rows) / 2
