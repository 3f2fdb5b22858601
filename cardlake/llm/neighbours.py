"""Approximate nearest neighbours by inner product, over learned partitions.

A bounded sample of the vectors is linked to a neighbour graph, which is cut
into balanced parts with few links between them.  A softmax classifier learns
in which parts a vector's neighbours lie.  Every row is indexed under its most
probable part; a query visits several of the most probable ones, as many as
held-out vectors of the sample need for the wanted recall and at least enough
to hold all the neighbours asked for, and ranks all their rows exactly.  Parts are searched in blocks of bounded size, so a part that
holds a third of all rows is many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardlake.llm.vectors import keyed_vectors, matrix

NEIGHBOURS = 20
# Vectors that the partitions are learned from, chosen by a hash.
SAMPLE = 4_000
RECALL = 0.97
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 2_000
_GRAPH_LINKS = 10
_QUERIES_AT_ONCE = 128


@dataclass(frozen=True)
class Partitions:
    weights: np.ndarray
    probes: int

    def ranked(self, vectors: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` most probable parts of each vector, most probable first."""
        return np.argsort(-(vectors @ self.weights), axis=1, kind="stable")[:, :n]

    def visited(self, vectors: np.ndarray, held: np.ndarray, least: int) -> list[np.ndarray]:
        """The parts that each vector visits: ``probes``, or more until they have ``least`` rows, with ``held`` rows in each part."""
        order = self.ranked(vectors, len(held))
        enough = (np.cumsum(held[order], axis=1) < least).sum(axis=1) + 1
        return [parts[: max(self.probes, n)] for parts, n in zip(order.astype(np.int32), enough, strict=True)]


def balanced_parts(links: np.ndarray, parts: int, seed: int = 3) -> np.ndarray:
    """Part of each node of a neighbour graph (nodes x links), with sizes within a tenth of each other.

    Nodes move, in random order, to the part that holds most of their
    neighbours and still has room.
    """
    n = len(links)
    draw = np.random.default_rng(seed)
    part = draw.permutation(n) % parts
    sizes, room = np.bincount(part, minlength=parts), math.ceil(1.1 * n / parts)
    backward = [[] for _ in range(n)]
    for node, near in enumerate(links):
        for other in near:
            backward[other].append(node)
    around = [np.concatenate([near, back]).astype(np.int64) for near, back in zip(links, backward, strict=True)]
    for _ in range(12):
        moved = 0
        for node in draw.permutation(n):
            votes = np.bincount(part[around[node]], minlength=parts).astype(float)
            votes[sizes >= room] = -1
            votes[part[node]] = np.count_nonzero(part[around[node]] == part[node]) + 0.5
            best = int(np.argmax(votes))
            if best != part[node]:
                sizes[part[node]] -= 1
                sizes[best] += 1
                part[node] = best
                moved += 1
        if moved < n // 200:
            break
    return part


def learn_partitions(sample: np.ndarray, parts: int, neighbours: int = NEIGHBOURS, recall: float = RECALL) -> Partitions:
    """Partitions from a sample of vectors; a twentieth of it is held out to choose the number of probes."""
    if parts < 2 or len(sample) < 4 * neighbours:
        return Partitions(np.zeros((sample.shape[1] if len(sample) else 1, 1)), 1)
    links = np.empty((len(sample), _GRAPH_LINKS), np.int64)
    for start in range(0, len(sample), 500):
        near = sample[start : start + 500] @ sample.T
        near[np.arange(len(near)), start + np.arange(len(near))] = -np.inf
        links[start : start + 500] = np.argpartition(-near, _GRAPH_LINKS, axis=1)[:, :_GRAPH_LINKS]
    part = balanced_parts(links, parts)
    held_out = np.arange(len(sample)) % 20 == 0
    # What to predict: the parts of the vector itself and of its neighbours.
    wanted = np.eye(parts)[part] + np.eye(parts)[part[links]].mean(axis=1)
    wanted, known = wanted[~held_out] / 2, sample[~held_out]
    weights, speed = np.zeros((sample.shape[1], parts)), np.zeros((sample.shape[1], parts))
    for _ in range(300):
        scores = known @ weights
        chances = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = known.T @ (chances / chances.sum(axis=1, keepdims=True) - wanted) / len(known)
        speed = 0.9 * speed - 5.0 / max(1e-12, float((known**2).sum(axis=1).mean())) * slope
        weights = weights + speed
    model = Partitions(weights, parts)
    home = model.ranked(sample, 1)[:, 0]
    queries = sample[held_out]
    near = queries @ sample.T
    near[np.arange(len(queries)), np.nonzero(held_out)[0]] = -np.inf
    best = np.argpartition(-near, neighbours, axis=1)[:, :neighbours]
    routes = np.argsort(model.ranked(queries, parts), axis=1)  # place of each part in the query's order
    places = np.take_along_axis(routes, home[best], axis=1)
    found = [(places < probes).mean() for probes in range(1, parts + 1)]
    return Partitions(weights, int(np.argmax(np.array(found) >= recall)) + 1)


def _search(rows: pd.DataFrame, neighbours: int) -> pd.DataFrame:
    """Nearest rows of a block for each of its queries, ties to the smaller id."""
    queries, others = rows[rows["query"]], rows[~rows["query"]].sort_values(["id", "key"])
    out = []
    if len(queries) and len(others):
        right, keys, ids = matrix(others["vector"]), others["key"].to_numpy(), others["id"].to_numpy()
        for start in range(0, len(queries), _QUERIES_AT_ONCE):
            some = queries.iloc[start : start + _QUERIES_AT_ONCE]
            left = matrix(some["vector"])
            near = left @ right.T
            near[some["key"].to_numpy()[:, None] == keys[None]] = -np.inf
            k = min(neighbours, len(keys))
            least = np.partition(near, -k, axis=1)[:, -k]
            for i, (key, query_id) in enumerate(zip(some["key"], some["id"], strict=True)):
                # All that may tie with the last place, scored again in one fixed order of summation.
                close = np.nonzero((near[i] >= least[i] - 1e-9 * max(1.0, abs(least[i]))) & (near[i] > -np.inf))[0]
                scores = (right[close] * left[i]).sum(axis=1)
                best = np.lexsort((ids[close], -scores))[:neighbours]
                out.append(pd.DataFrame({"query_key": key, "query_id": query_id, "vec_id": ids[close][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_key": [], "query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(
    embeddings: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding", neighbours: int = NEIGHBOURS, recall: float = RECALL
) -> DataFrame:
    """(query_id, rank, vec_id, score): for rows where ``is_query`` holds, the nearest of all other rows found.

    ``is_query`` is a condition on column ``id``.  Rows without an id and
    unusable vectors take no part.  Repeated rows are vectors of their own.
    Only vectors of one length are compared.  Those of the most frequent
    length are searched by partitions; fewer than 1000 of them form a single
    one, which makes the search exact.  Each other length is a part of its
    own and searched exactly.
    """
    rows = keyed_vectors(embeddings, id_col, vector_col).where("usable AND id IS NOT NULL").select("key", "id", "vector")
    lengths = rows.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").limit(1).collect()
    dims, n = (lengths[0]["dims"], lengths[0]["count"]) if lengths else (0, 0)
    common, others = rows.where(F.size("vector") == dims), rows.where(F.size("vector") != dims)
    sample = matrix(pd.Series([r["vector"] for r in common.orderBy(F.xxhash64("vector", "key")).limit(SAMPLE).select("vector").collect()], dtype=object))
    parts = min(128, 1 << max(1, round(math.log2(max(4, n) ** 0.5 / 8)))) if n >= 1000 else 1
    model = learn_partitions(sample, parts, neighbours, recall)

    @F.pandas_udf("int")
    def home(vectors: pd.Series) -> pd.Series:
        return pd.Series(model.ranked(matrix(vectors), 1)[:, 0].astype(np.int32))

    placed = common.withColumn("part", home("vector")).unionByName(others.withColumn("part", -F.size("vector")))
    placed = placed.withColumn("query", F.coalesce(is_query, F.lit(False))).checkpoint()
    held = np.zeros(model.weights.shape[1], np.int64)
    for r in placed.where("part >= 0").groupBy("part").count().collect():  # at most 128 rows
        held[r["part"]] = r["count"]

    @F.pandas_udf("array<int>")
    def routes(vectors: pd.Series) -> pd.Series:
        # One more than the neighbours, as the query itself is among the rows.
        return pd.Series(model.visited(matrix(vectors), held, neighbours + 1))

    asked = placed.where("query AND part >= 0").select("key", "id", "vector", routes("vector").alias("parts"))
    asked = asked.unionByName(placed.where("query AND part < 0").select("key", "id", "vector", F.array("part").alias("parts"))).checkpoint()
    sizes = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    visits = asked.select(F.explode("parts").alias("part")).groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("turns"))
    sizes = F.broadcast(sizes.join(visits, "part"))  # at most 128 rows, and one for each further length
    deal = F.xxhash64("key")
    others = placed.join(sizes, "part").select(
        "key", "id", "vector", F.lit(False).alias("query"), "part", F.pmod(deal, F.col("blocks")).cast("int").alias("i"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("j"))
    queries = asked.withColumn("part", F.explode("parts")).join(sizes, "part").select(
        "key", "id", "vector", F.lit(True).alias("query"), "part", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("i"), F.pmod(deal, F.col("turns")).cast("int").alias("j"))
    found = others.unionByName(queries).groupBy("part", "i", "j").applyInPandas(lambda block: _search(block, neighbours), "query_key long, query_id long, vec_id long, score double")
    best = W.partitionBy("query_key").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of ``embeddings`` for every vector whose id is divisible by 20."""
    return nearest_neighbours(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("id") % 20 == 0)
