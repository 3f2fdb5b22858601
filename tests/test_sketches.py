"""Approximate and sampling jobs against exact answers over the shared tables."""

import math

import pytest
from pyspark.sql import functions as F

from cardlake.plans import approximate, layers, trends
from cardlake.sources import tables


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_heavy_hitters_guarantee(spark, data_dir):
    raw = tables.read_purchases(spark, data_dir).where(F.col("merchant_id").isNotNull())
    exact = {r.merchant_id: r.c for r in raw.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    n = sum(exact.values())
    got = {r.merchant_id: r.count_estimate for r in approximate.approx_heavy_merchants(spark, data_dir).collect()}
    for m, c in exact.items():
        if c >= 0.01 * n:
            assert m in got
        if c < 0.009 * n:
            assert m not in got
    for m, est in got.items():
        assert abs(est - exact[m]) <= 0.001 * n


def test_heavy_hitters_are_counted_exactly(spark):
    from cardlake.operators.sketches import heavy_hitters

    # made-up ids: one hot value among many rare ones, spread over several partitions
    rows = [("hot",)] * 400 + [(f"id{i}",) for i in range(600)]
    df = spark.createDataFrame(rows, "merchant_id string").repartition(4)
    assert {r.merchant_id: r.count_estimate for r in heavy_hitters(df, "merchant_id", 0.1).collect()} == {"hot": 400}


def test_distinct_cards_estimate(spark, data_dir):
    exact = {(r.merchant_id, r.year_month): r for r in trends.merchant_monthly_summary(spark, data_dir).collect()}
    got = approximate.approx_distinct_cards_merchant_month(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r.merchant_id, r.year_month)]
        assert r.purchases == e.purchases
        bound = 0.05 * e.cards if e.cards >= 100 else 5
        assert abs(r.cards_estimate - e.cards) <= bound


def test_amount_quantile_ranks(spark, data_dir):
    silver = layers.load_silver(spark, data_dir).where(F.col("purchase_amount").isNotNull())
    values = {}
    for r in silver.select("category", "purchase_amount").collect():
        values.setdefault(r.category, []).append(r.purchase_amount)
    for r in approximate.amount_quantiles_estimate_from(silver).collect():
        xs = sorted(values[r.category])
        n = len(xs)
        assert r.n == n
        assert r.p50 <= r.p90 <= r.p99
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = xs.index(v) + 1
            hi = n - xs[::-1].index(v)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_stratified_sample_bounds(spark, data_dir):
    raw = tables.read_purchases(spark, data_dir)
    sizes = {r.city_id: r.n for r in raw.groupBy("city_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = approximate.sample_purchases_by_city(spark, data_dir)
    assert sample.columns == raw.columns
    kept = {r.city_id: r.k for r in sample.groupBy("city_id").agg(F.count(F.lit(1)).alias("k")).collect()}
    assert set(kept) == set(sizes)
    for city, n in sizes.items():
        k = kept[city]
        assert k >= 1
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n * 0.99) + 1
    # every kept row is an input row, and no input row is used twice
    assert sample.exceptAll(raw).count() == 0
