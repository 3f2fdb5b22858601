"""Overlapping sets and previous rows against brute force, with busy keys that span tasks."""

import random
import re

import pytest
from pyspark.sql import functions as F

from cardlake.operators.overlap import most_similar_sets
from cardlake.operators.running import previous_rows
from cardlake.plans import market


def brute_force(members, k):
    sets = {}
    for name, item in members:
        if name is not None and item is not None:
            sets.setdefault(name, set()).add(item)
    found = []
    for name, items in sets.items():
        others = [(-len(items & o) / len(items | o), other, len(items & o)) for other, o in sets.items() if other != name and items & o]
        found += [(name, rank, other, n, -s) for rank, (s, other, n) in enumerate(sorted(others)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("busy", [1, 4, 1000])
def test_most_similar_sets(spark, busy):
    draw = random.Random(busy)
    # Item 0 is in every set and a few items are in most; many sets tie.
    members = [(f"s{i:02}", 0) for i in range(60)]
    members += [(f"s{draw.randrange(60):02}", int(draw.paretovariate(0.7))) for _ in range(900)]
    members += [(None, 1), ("s01", None), ("alone", -1)]
    table = spark.createDataFrame(members, "set string, item int")
    found = sorted(map(tuple, most_similar_sets(table, 5, busy).collect()))
    assert found == brute_force(members, 5)


def test_previous_rows_of_a_group_that_spans_partitions(spark):
    draw = random.Random(2)
    rows = [("busy" if draw.random() < 0.6 else f"c{draw.randrange(40)}", draw.randrange(300), i) for i in range(1500)]
    table = spark.createDataFrame(rows, "card string, at int, id int")
    found = previous_rows(table, "card", ["at", "id"], ["id", "at"], "before", partitions=13).collect()
    expected, last = {}, {}
    for card, at, i in sorted(rows):
        expected[i] = last.get(card)
        last[card] = (i, at)
    assert len(found) == len(rows)
    assert {r.id: r.before and tuple(r.before) for r in found} == expected


def test_previous_rows_of_an_empty_table(spark):
    assert previous_rows(spark.createDataFrame([], "card string, at int"), "card", ["at"], ["at"], "before").count() == 0


def test_huge_amounts_lead_the_pareto_list(spark):
    rows = spark.createDataFrame([(1, "small", 5.0), (1, "huge", 1e22), (2, "a", 3.0), (2, "b", 1.0)], "city_id int, merchant_name string, purchase_amount double")
    found = market.pareto_merchants_from(rows.withColumn("installments", F.lit(1))).collect()
    assert sorted((r.city_id, r.merchant_name, r.total, r.position) for r in found) == [(1, "huge", 1e22, 1), (2, "a", 3.0, 1), (2, "b", 1.0, 2)]


def test_pairs_of_sets_are_counted_without_a_shuffle_of_their_own(spark):
    table = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2)], "set string, item int")
    plan = most_similar_sets(table, 5)._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(a#\d+L?, b#", plan)
