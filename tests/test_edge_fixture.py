"""Hand-computed answers over an 11-row fixture covering NULL keys, shared names,
unreadable text, offsets, rounding and ties."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardlake.plans import gold, layers
from cardlake.session import use_utc
from tests.fixtures import edge_frames


@pytest.fixture(scope="module")
def silver(spark):
    use_utc(spark)
    purchases, merchants = edge_frames(spark)
    return layers.silver(layers.bronze(purchases, merchants)).cache()


@pytest.fixture(scope="module")
def report(spark):
    use_utc(spark)
    purchases, merchants = edge_frames(spark)
    return layers.report_frame(layers.bronze(purchases, merchants)).cache()


def _q1_key(r):
    return (r[0] or "", r[1] or 0, r[2])


def rows(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_silver(silver):
    got = [
        (r.merchant_name or "", r.purchase_amount, r.installments, r.category, r.year_month, r.hour, r.is_installment)
        for r in silver.collect()
    ]
    expected = sorted([
        ("Acme", 100.0, 1, "A", "2017-01", "1200", 0),
        ("Acme", 50.0, 3, "A", "2017-01", "1200", 1),
        ("Acme", 30.0, 0, "A", "2017-01", "1300", 0),
        ("m3", 80.0, 2, "Unknown category", "2017-01", "0000", 1),
        ("m4", 80.0, 0, "B", "2017-01", "1400", 0),
        ("Bolt", 40.0, -1, "A", "2017-01", "1500", 0),
        ("Cove", 20.0, 2, "A", "2017-01", "1600", 1),
        ("Dune", 20.0, 0, "B", "2017-01", "1700", 0),
        ("Bolt", 1.005, 1, "B", "2017-02", "0100", 0),
        ("Cove", None, 1, "B", "2017-02", "0100", 0),
        ("", 5.0, 1, "A", None, None, 0),
    ], key=str)
    assert sorted(got, key=str) == expected


def test_q1_top_merchants(silver):
    q1 = gold.top_merchants_by_month_city(silver)
    got = rows(q1, "year_month", "city_id", "rank", "merchant_name", "purchase_total", "sales_count")
    key = _q1_key
    assert sorted(got, key=key) == sorted([
        ("2017-01", 1, 1, "Acme", 180.0, 3),
        ("2017-01", 1, 2, "m3", 80.0, 1),
        ("2017-01", 1, 3, "m4", 80.0, 1),
        ("2017-01", 1, 4, "Bolt", 40.0, 1),
        ("2017-01", 1, 5, "Cove", 20.0, 1),
        ("2017-02", 2, 1, "Bolt", 1.005, 1),
        ("2017-02", 2, 2, "Cove", None, 1),
        (None, None, 1, None, 5.0, 1),
    ], key=key)


def test_q2_order_and_values(silver):
    q2 = gold.avg_sale_by_merchant_state(silver).collect()
    means = [r.avg_amount for r in q2]
    assert means[:2] == [80.0, 80.0] and means[-1] is None
    assert [m for m in means if m is not None] == sorted([m for m in means if m is not None], reverse=True)
    assert len(q2) == 9


def test_q3_top_hours(silver):
    q3 = gold.top_hours_by_category(silver)
    got = {(r.category, r.rank): (r.hour, r.total_sales) for r in q3.collect()}
    assert got == {
        ("A", 1): ("1200", 150.0), ("A", 2): ("1500", 40.0), ("A", 3): ("1300", 30.0),
        ("B", 1): ("1400", 80.0), ("B", 2): ("1700", 20.0), ("B", 3): ("0100", 1.005),
        ("Unknown category", 1): ("0000", 80.0),
    }


def test_q4_shares_and_null_city(silver):
    q4 = gold.city_category_shares(silver).collect()
    by_key = {(r.city_id, r.category, r.merchant_name): r for r in q4}
    assert by_key[(1, "A", "Acme")].category_share == 0.625
    assert by_key[(1, "Unknown category", "m3")].city_tx_total == 8
    assert by_key[(2, "B", "Cove")].category_share == 1.0
    null_row = by_key[(None, "A", None)]
    assert (null_row.tx_count, null_row.category_tx_count, null_row.city_tx_total, null_row.category_share) == (1, None, None, None)
    assert sum(r.tx_count for r in q4) == 11


def test_q5_cube(silver):
    q5 = {(r.city_id, r.category, r.year_month, r.hour): r for r in gold.sales_cube(silver).collect()}
    assert q5[(1, "A", "2017-01", "1200")].avg_installments == 2.0
    assert q5[(2, "B", "2017-02", "0100")].sales_count == 2
    assert q5[(2, "B", "2017-02", "0100")].sales_amount == 1.005
    assert sum(r.sales_count for r in q5.values()) == 11


def test_report_rounding(report):
    q3r = gold.top_hours_by_category(report, rounded=True)
    assert q3r.schema["total_sales"].dataType.simpleString() == "decimal(20,2)"
    b3 = [r for r in q3r.collect() if r.category == "B" and r.rank == 3][0]
    assert b3.total_sales == Decimal("1.01")
    q1r = gold.top_merchants_by_month_city(report, rounded=True)
    assert q1r.columns == ["merchant_name", "year_month", "city_id", "purchase_total", "rank"]
    bolt = [r for r in q1r.collect() if r.merchant_name == "Bolt" and r.year_month == "2017-02"][0]
    assert bolt.purchase_total == 1.01


def test_q4_report_order(report):
    ordered = gold.city_category_shares(report, rounded=True).collect()
    assert ordered[0].merchant_name == "Acme"
    assert ordered[1].city_id is None
    assert [r.city_id for r in ordered[-2:]] == [2, 2]


def test_rollups(report):
    cube = gold.sales_cube(report, rounded=True).cache()
    cities = {r.city_id: r.total_sales for r in gold.top_cities(cube).collect()}
    assert cities == {1: Decimal("420.00"), None: Decimal("5.00"), 2: Decimal("1.01")}
    months = [(r.year_month, r.sales_amount) for r in gold.monthly_series(cube).collect()]
    assert months == [(None, Decimal("5.00")), ("2017-01", Decimal("420.00")), ("2017-02", Decimal("1.01"))]
    hours = [(r.hour_int, r.total_sales_count, r.total_sales_amount) for r in gold.hourly_profile(cube).collect()]
    assert hours[0] == (None, 1, Decimal("5.00"))
    assert hours[1:3] == [(0, 1, Decimal("80.00")), (1, 2, Decimal("1.01"))]


def test_half_cent_rolls_up_after_rounding(spark):
    use_utc(spark)
    purchases, merchants = edge_frames(spark)
    moved = purchases.withColumn(
        "purchase_amount",
        F.when(F.col("purchase_amount") == "abc", F.lit("1.005")).otherwise(F.col("purchase_amount")),
    ).withColumn(
        "purchase_date",
        F.when(F.col("purchase_date") == "2017-02-02 01:15:00", F.lit("2017-02-02 02:15:00")).otherwise(F.col("purchase_date")),
    )
    cube = gold.sales_cube(layers.report_frame(layers.bronze(moved, merchants)), rounded=True)
    city2 = [r.total_sales for r in gold.top_cities(cube).collect() if r.city_id == 2][0]
    assert city2 == Decimal("2.02")


def test_duplicate_merchant_multiplies_unless_deduped(spark):
    use_utc(spark)
    purchases, merchants = edge_frames(spark)
    extra = merchants.unionByName(spark.createDataFrame([("m5", "Bolt Ltd")], merchants.schema))
    assert layers.bronze(purchases, extra).count() == 13
    assert layers.bronze(purchases, extra, dedupe_merchants=True).count() == 11


def test_empty_input_keeps_schemas(spark):
    use_utc(spark)
    purchases, merchants = edge_frames(spark)
    empty = layers.silver(layers.bronze(purchases.limit(0), merchants))
    for frame in (
        gold.top_merchants_by_month_city(empty),
        gold.avg_sale_by_merchant_state(empty),
        gold.top_hours_by_category(empty),
        gold.city_category_shares(empty),
        gold.sales_cube(empty),
    ):
        assert frame.count() == 0
        assert frame.columns
