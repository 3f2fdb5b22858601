"""Physical plan shape of the headline analyses."""

import contextlib
import io

import pytest

from cardlake.plans import customers, gold, layers, market, trends


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def final_plan(df) -> str:
    """The adaptive plan as finally executed (without its initial-plan section)."""
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().split("== Initial Plan ==")[0]


def test_q4_reads_purchases_once(spark, data_dir):
    plan = final_plan(gold.city_category_share(spark, data_dir))
    assert plan.count("purchases.parquet") == 1
    assert "ReusedExchange" in plan


def test_top_k_limits_before_the_shuffle(spark, data_dir):
    for df in (gold.top_merchants_month_city(spark, data_dir), gold.top_hours_category(spark, data_dir)):
        plan = final_plan(df)
        assert plan.count("WindowGroupLimit") >= 2


def test_no_python_in_gold_plans(spark, data_dir):
    for df in (
        gold.top_merchants_month_city(spark, data_dir),
        gold.avg_sale_merchant_state(spark, data_dir),
        gold.top_hours_category(spark, data_dir),
        gold.city_category_share(spark, data_dir),
        gold.sales_cube_job(spark, data_dir),
        trends.merchant_monthly_summary(spark, data_dir),
    ):
        plan = final_plan(df)
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    plan = final_plan(gold.top_hours_category(spark, data_dir))
    scan = [line for line in plan.splitlines() if "purchases.parquet" in line][0]
    assert "card_id" not in scan and "received_at" not in scan and "installments" not in scan


def test_filters_reach_the_scan(spark, data_dir):
    df = layers.load_normalized(spark, data_dir).where("city_id = 17")
    plan = final_plan(df)
    assert "PushedFilters: [IsNotNull(city_id), EqualTo(city_id,17)]" in plan


@pytest.mark.parametrize("query", [trends.dormant_merchants, customers.market_entry_outcomes])
def test_purchases_are_not_scanned_again_for_the_result(spark, data_root, query):
    plan = query(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan


def test_refunds_are_added_up_before_merchants_are_named(spark, data_root):
    plan = market.refund_share_by_merchant(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    join = plan.index("Join")
    assert "Aggregate [merchant_id" in plan[join:]
