"""Near-duplicate embeddings by an exact metric range join.

Unit vectors lie within a fixed distance exactly when their cosine reaches the
threshold.  Each vector belongs to the cell of its nearest pivot.  If y is
close to some x of another cell, then y lies close to the plane between its own
pivot and that cell's, which follows from the triangle inequality; so y is
copied to every cell whose plane is within the distance.  Every vector then
meets all its neighbours in its own cell, and cells are joined independently,
large ones in blocks of bounded size.  A block returns counts and a spanning
forest of its links, never all pairs.  Equal vectors take part once, with their
number, so a vector with very many copies costs no more than any other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.llm.vectors import keyed_vectors, matrix, unit
from cardlake.operators.components import linked_components

COSINE = 0.93
# One pivot for so many vectors, up to the most; they are rows chosen by a hash.
VECTORS_PER_PIVOT, MAX_PIVOTS = 10_000, 1024
BLOCK_ROWS = 4_000
_ROWS_AT_ONCE = 512


def spanning_forest(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For nodes 0 to n-1 linked by the pairs (a, b), the smallest node each one reaches."""
    least = np.arange(n)
    while True:
        low = np.minimum(least[a], least[b])
        new = least.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == least).all():
            return least
        least = new


def _join_block(rows: pd.DataFrame, cosine: float) -> Iterator[pd.DataFrame]:
    """Counts of links of a block's own vectors to its others, and a forest of these links."""
    own, others = rows[rows["own"]], rows[~rows["own"]]
    keys, other_keys, copies = own["key"].to_numpy(), others["key"].to_numpy(), others["copies"].to_numpy()
    if not len(keys) or not len(other_keys):
        return
    left, right = unit(matrix(own["vector"])), unit(matrix(others["vector"]))
    nodes = np.unique(np.concatenate([keys, other_keys]))
    for start in range(0, len(keys), _ROWS_AT_ONCE):
        some = keys[start : start + _ROWS_AT_ONCE]
        near = left[start : start + _ROWS_AT_ONCE] @ right.T >= cosine
        near &= some[:, None] != other_keys[None]
        i, j = np.nonzero(near)
        if len(i):
            least = spanning_forest(np.searchsorted(nodes, some[i]), np.searchsorted(nodes, other_keys[j]), len(nodes))
            linked = np.nonzero(least != np.arange(len(nodes)))[0]
            yield pd.DataFrame({"key": nodes[linked], "other": nodes[least[linked]], "links": 0})
            yield pd.DataFrame({"key": some, "other": -1, "links": near @ copies})


def linked_embeddings(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE
) -> DataFrame:
    """(id, n_links, component): one row per row of the table.

    Vectors link when their labels are equal and not NULL, their lengths agree
    and their cosine is at least ``cosine``.  ``component`` is the smallest id
    reachable.  Unusable vectors, and those without a label, link with nothing.
    Repeated rows are vectors of their own, which link with each other.
    """
    rows = keyed_vectors(embeddings, id_col, vector_col, F.col(label_col).alias("label"))
    valid = rows.where("usable AND label IS NOT NULL")
    different = valid.groupBy("label", "vector").agg(
        F.min("key").alias("key"), F.min("id").alias("first"), F.count("*").alias("copies")
    ).withColumn("dims", F.size("vector")).checkpoint()
    n = different.count()
    chosen = different.orderBy(F.xxhash64("vector"), "key").limit(min(MAX_PIVOTS, math.ceil(n / VECTORS_PER_PIVOT))).select("dims", "vector").collect()
    pivots: dict[int, np.ndarray] = {}
    for dims in {r["dims"] for r in chosen}:
        pivots[dims] = unit(np.unique(np.array([r["vector"] for r in chosen if r["dims"] == dims], np.float64), axis=0))
    reach = math.sqrt(2 - 2 * cosine) + 1e-6

    @F.pandas_udf("array<int>")
    def cells(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The vector's own cell first, then those it is copied to."""
        for vectors in batches:
            out = []
            for v in vectors:
                p = pivots.get(len(v))
                if p is None:
                    out.append([0])
                    continue
                near = p @ unit(np.asarray(v, np.float64)[None])[0]
                home = int(np.argmax(near))
                within = near[home] - near <= reach * np.linalg.norm(p - p[home], axis=1)
                out.append([home, *(int(i) for i in np.nonzero(within)[0] if i != home)])
            yield pd.Series(out)

    placed = different.select("key", "copies", "label", "dims", "vector", F.posexplode(cells("vector")).alias("at", "cell")).withColumn("home", F.col("at") == 0).checkpoint()
    cell = ["label", "dims", "cell"]
    sizes = placed.groupBy(*cell).agg(
        F.ceil(F.sum(F.col("home").cast("int")) / BLOCK_ROWS).cast("int").alias("own_blocks"), F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")
    )
    spread = placed.join(sizes.where("own_blocks > 0").checkpoint(), cell).withColumn("deal", F.xxhash64("key"))
    every_own, every_other = F.sequence(F.lit(0), F.col("own_blocks") - 1), F.sequence(F.lit(0), F.col("blocks") - 1)
    own = spread.where("home").select("key", "copies", "vector", *cell, F.lit(True).alias("own"), F.expr("cast(pmod(deal, own_blocks) as int)").alias("i"), F.explode(every_other).alias("j"))
    others = spread.select("key", "copies", "vector", *cell, F.lit(False).alias("own"), F.explode(every_own).alias("i"), F.expr("cast(pmod(deal, blocks) as int)").alias("j"))

    def join_one(block: pd.DataFrame) -> pd.DataFrame:
        parts = list(_join_block(block, cosine))
        return pd.concat(parts) if parts else pd.DataFrame({"key": [], "other": [], "links": []}, dtype="int64")

    found = own.unionByName(others).groupBy(*cell, "i", "j").applyInPandas(join_one, "key long, other long, links long").checkpoint()
    counts = found.groupBy("key").agg(F.sum("links").alias("n_links"))
    parts = linked_components(found.where("other >= 0"), "key", "other").checkpoint()
    least = parts.join(different.select("key", "first"), F.col("node") == F.col("key")).groupBy("component").agg(F.min("first").alias("least"))
    reached = parts.join(least, "component").select(F.col("node").alias("key"), "least")
    # Two independent hashes, 96 bits together, stand for a vector and its label.
    same = [F.xxhash64("label", "vector").alias("code"), F.hash("label", "vector").alias("check")]
    results = different.join(counts, "key", "left").join(reached, "key", "left").select(
        *same, (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"), F.coalesce("least", "first").alias("component")
    ).checkpoint()
    alone = rows.where("NOT usable OR label IS NULL").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return valid.select("id", *same).join(results, ["code", "check"]).select("id", "n_links", "component").unionByName(alone)


def embedding_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """Links, component and whether it is the one kept, for every vector of ``embeddings``."""
    linked = linked_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
    return linked.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"))
