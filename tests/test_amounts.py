"""Sums, types and reruns at the edges of what columns can hold."""

import datetime

import pytest
from pyspark.sql import functions as F

from cardlake.functions import money
from cardlake.operators import measures
from cardlake.operators.components import linked_components
from cardlake.plans import gold, identity, market, trends
from cardlake.sources import sinks, tables

WHEN = datetime.datetime(2018, 3, 5, 10)


def purchases(spark, *amounts):
    rows = [(i, f"c{i}", "m", "Shop", WHEN, a, 1, "A", 1, 1, "2018-03", "10") for i, a in enumerate(amounts)]
    return spark.createDataFrame(
        rows,
        "purchase_id long, card_id string, merchant_id string, merchant_name string, purchase_date timestamp, purchase_amount double,"
        " installments int, category string, city_id int, state_id int, year_month string, hour string",
    )


@pytest.mark.parametrize("amounts", [(1e22,), (1e19, 2.5), (1e-7, 1e-7), (1e22, -1e22, 12.34)])
def test_no_amount_is_left_out(spark, amounts):
    rows, total = purchases(spark, *amounts), pytest.approx(sum(amounts), rel=1e-12)
    assert rows.agg(money.exact_sum("purchase_amount")).first()[0] == total
    assert trends.cumulative_city_sales_from(rows).first().running_sales == total
    assert market.city_share_of_state_from(rows).first().city_sales == total


@pytest.mark.parametrize("amount", [1e19, 1e22])
def test_rounded_reports_hold_large_totals(spark, amount):
    rows = purchases(spark, amount)
    assert gold.avg_sale_by_merchant_state(rows, rounded=True).first().avg_purchase_amount == pytest.approx(amount)
    totals = measures.SilverTotals(rows).totals(["city_id"]).select(measures.total_cents_double().alias("t"), measures.total_cents().alias("c"))
    assert totals.first().t == pytest.approx(amount)
    assert totals.first().c is None


def test_concentration_of_very_many_purchases(spark):
    shares = spark.createDataFrame([(1, "A", 4_000_000_000), (1, "A", 4_000_000_000)], "city_id int, category string, tx_count long")
    assert market.market_concentration_from(shares).first().hhi == 0.5


def test_long_ids_stay_text(spark):
    df = spark.createDataFrame([("12345678901234567890", "5", "9999999999"), ("1", "6", "1")], "a string, b string, c string")
    got = tables.infer_column_types(df)
    assert dict(got.dtypes) == {"a": "string", "b": "int", "c": "bigint"}


def test_names_differ_only_in_white_space(spark):
    df = spark.createDataFrame([("\tShop",), ("Shop ",), ("\t",), ("\n",)], "n string")
    assert [r[0] for r in df.select(identity.name_key(F.col("n"))).collect()] == ["shop", "shop", None, None]


def test_listed_partition_without_rows_is_emptied(spark, tmp_path):
    path = str(tmp_path / "t")
    spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "x int, k string").write.partitionBy("k").parquet(path)
    sinks.replace_partitions(spark.createDataFrame([(9, "b")], "x int, k string"), path, ["k"], [{"k": "b"}, {"k": None}])
    assert sorted(r.x for r in spark.read.parquet(path).collect()) == [1, 9]


def test_components_of_a_long_chain_and_a_star(spark):
    chain, star = [(i, i + 1) for i in range(60)], [(100, 200 + i) for i in range(50)]
    links = spark.createDataFrame([*chain, *star, (5, 5), (None, 7)], "a long, b long")
    got = {r.node: r.component for r in linked_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100} | {200 + i: 100 for i in range(50)}
    assert linked_components(links.limit(0)).count() == 0
