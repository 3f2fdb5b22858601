"""The sets most like each set, exactly, also where some items belong to very many sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.ranking import top_k_per_group
from cardlake.operators.running import running_sum
from cardlake.session import shared_dir

# An item in more sets than this is split over several tasks.
BUSY_SETS = 1000


def _size(code: str) -> Column:
    return F.shiftright(code, 32)


def _top(shared: DataFrame, k: int) -> DataFrame:
    """(set, rank, other, shared, similarity) by code, from counts for pairs (a, b) listed once."""
    sides = F.array(F.struct(F.col("a").alias("set"), F.col("b").alias("other")), F.struct(F.col("b").alias("set"), F.col("a").alias("other")))
    similarity = F.col("shared") / (_size("a") + _size("b") - F.col("shared"))
    both = shared.select(F.explode(sides).alias("_side"), "shared", similarity.alias("similarity")).select("_side.*", "shared", "similarity")
    return top_k_per_group(both, ["set"], [F.col("similarity").desc(), F.col("other").bitwiseAND(F.lit(0xFFFFFFFF)).asc()], k)


def most_similar_sets(members: DataFrame, k: int, busy: int = BUSY_SETS) -> DataFrame:
    """(set, rank, other, shared, similarity): the ``k`` sets that share most with each, by Jaccard similarity.

    ``members`` holds (set, item) pairs; repeats count once and NULLs not at
    all.  Ties go to the smaller ``other``; a set that shares nothing has no
    row.  Pairs of sets are counted through the items that they share, where
    the smaller set is: it receives, per item, the list of larger sets, so no
    very large set has its pairs in one task.  A set is known by a code, its
    size above its place in order (32 bits each), which is all that is needed
    until the names of the result are looked up.

    An item of more than ``busy`` sets is dealt to several tasks, and its sets
    only meet where their sizes allow a similarity as high as what one of
    them already has ``k`` times through its other items.
    """
    shared_dir(members.sparkSession)
    pairs = members.select("set", "item").dropna().distinct().checkpoint()
    sizes = pairs.groupBy("set").agg(F.count(F.lit(1)).alias("size")).withColumn("_one", F.lit(1))
    places = running_sum(sizes, [], [F.col("set")], "_one", "place")
    codes = places.select("set", F.shiftleft("size", 32).bitwiseOR(F.col("place")).alias("code")).checkpoint()
    coded = pairs.join(codes, "set").select("item", "code").checkpoint()
    often = coded.groupBy("item").agg(F.count(F.lit(1)).alias("uses")).where(F.col("uses") > busy).checkpoint()
    crowded = not often.isEmpty()
    ordinary = coded.join(often, "item", "left_anti") if crowded else coded
    lists = ordinary.groupBy("item").agg(F.sort_array(F.collect_list("code")).alias("codes")).where(F.size("codes") > 1)
    larger = lists.select("codes", F.posexplode("codes").alias("_at", "a")).where(F.col("_at") < F.size("codes") - 1)
    larger = larger.select("a", F.slice("codes", F.col("_at") + 2, F.size("codes")).alias("larger")).repartition("a")
    shared = larger.select("a", F.explode("larger").alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    if crowded:
        shared = shared.checkpoint()
        reached = _top(shared, k).where(F.col("rank") == k).select(F.col("set").alias("code"), F.col("similarity").alias("reached"))
        rows = coded.join(often, "item").join(reached, "code", "left").withColumns(
            {"reached": F.coalesce("reached", F.lit(0.0)), "parts": F.ceil(F.col("uses") / busy).cast("int")}
        )
        a = rows.select("item", F.pmod(F.hash("code"), F.col("parts")).alias("part"), F.col("code").alias("a"), F.col("reached").alias("_a"))
        every_part = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
        b = rows.select("item", every_part, F.col("code").alias("b"), F.col("reached").alias("_b"))
        # No similarity exceeds the ratio of the sizes; the slack is for rounding.
        possible = _size("a") / _size("b") >= F.least("_a", "_b") * (1 - 1e-12)
        more = a.join(b, ["item", "part"]).where((F.col("a") < F.col("b")) & possible)
        more = more.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
        shared = shared.unionByName(more).groupBy("a", "b").agg(F.sum("shared").alias("shared"))
    names = [codes.select(F.col("code").alias(side), F.col("set").alias(f"_{side}")) for side in ("set", "other")]
    return _top(shared, k).join(names[0], "set").join(names[1], "other").select(
        F.col("_set").alias("set"), "rank", F.col("_other").alias("other"), "shared", "similarity"
    )
