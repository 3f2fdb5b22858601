"""Distributed running sums against a plain per-group cumulative sum."""

import random

from pyspark.sql import functions as F

from cardlake.operators.running import running_sums


def test_running_sums_match_brute_force(spark):
    rng = random.Random(3)
    # made-up rows: one group holds most of them, plus a NULL group and small ones
    rows = [("hot", i, rng.randint(1, 9)) for i in range(400)]
    rows += [(None, i, rng.randint(1, 9)) for i in range(30)]
    rows += [(f"g{j}", i, rng.randint(1, 9)) for j in range(5) for i in range(rng.randint(1, 6))]
    df = spark.createDataFrame(rows, "g string, pos int, v long").withColumn("one", F.lit(1))
    out = running_sums(df, ["g"], [F.col("pos")], {"cum": "v", "rank": "one"}, partitions=6).collect()
    expected = {}
    for g in {r[0] for r in rows}:
        total = 0
        for i, (_, pos, v) in enumerate(sorted((r for r in rows if r[0] == g), key=lambda r: r[1])):
            total += v
            expected[(g, pos)] = (total, i + 1)
    assert {(r.g, r.pos): (r.cum, r.rank) for r in out} == expected
