"""Mixing document sources to target weights by exact block quotas.

Each source is cut into blocks by a hash of its documents, four for each output
shard.  A source's target decides how many whole passes it gives and how far a
last, partial pass goes.  Splitting trees, each over a bounded number of the
drawn blocks, deal them to the shards: every node permutes its blocks and
halves them, so that each source's share of a half follows the multivariate
hypergeometric distribution and the quotas add up exactly.  A document is taken
once for each shard that its block ends in.  Blocks are disjoint; documents are
shuffled inside their shard.  All draws are hashes of a seed, so reruns agree.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardlake.session import shared_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_REPEATS = 2
# Levels of halving in a tree: 64 shards at least, and more where a shard would get more words than this.
SHARD_LEVELS = 6
WORDS_PER_SHARD = 20_000_000
SEED = 17
# Bits of a document's place in its source that name its block, beyond the levels, and its part of a block.
BLOCK_BITS, PART_BITS = 2, 12
# Drawn blocks that one splitting tree deals; more of them are dealt by several trees.
BLOCKS_PER_TREE = 20_000
# Rows of the block table that a broadcast may hold (about 100 bytes each); beyond it, a shuffled join does the same.
MAX_BROADCAST_BLOCKS = 200_000
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """(source, words, target) for rows (source, size).

    Sources take the weights in code point order, NULL last.  They divide
    ``share`` times all words by weight; none gets more than twice its own
    words, and what a full source leaves goes to the others by weight.  One
    row per source is sorted in a single task.
    """
    each = sizes.groupBy("source").agg(F.sum("size").alias("words"))
    turn = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1
    each = each.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
    each = each.withColumn("most", F.lit(MAX_REPEATS) * F.col("words"))
    by_fullness = W.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fullness.rowsBetween(W.unboundedPreceding, -1), by_fullness.rowsBetween(0, W.unboundedFollowing)
    everything = W.partitionBy()
    level = (F.sum("words").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0))) / F.sum("weight").over(after)
    return each.withColumn("level", level).select(
        "source", "words", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")).alias("target")
    )


def _boundary(parts: DataFrame, piece: str) -> DataFrame:
    """Of each source's pieces in order, the one in which the words still to take run out, with what is to take of it."""
    sums = parts.groupBy("source", "rest", piece).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(W.partitionBy("source").orderBy(piece)) - F.col("size")
    return sums.withColumn("before", before).where("before < rest AND before + size >= rest").select(
        "source", piece, "size", (F.col("rest") - F.col("before")).alias("rest")
    )


def _trees(blocks: DataFrame, seed: int) -> DataFrame:
    """(tree, node, blocks): the drawn blocks (source, block, turn) in lists of about ``BLOCKS_PER_TREE`` at most, by a hash."""
    trees = max(1, math.ceil(blocks.count() / BLOCKS_PER_TREE))
    tree = F.pmod(F.xxhash64(F.lit(seed), "source", "block", "turn"), F.lit(trees))
    return blocks.groupBy(tree.alias("tree")).agg(F.collect_list(F.struct("source", "block", "turn")).alias("blocks")).select("tree", F.lit(0).alias("node"), "blocks")


def _dealt(blocks: DataFrame, levels: int, seed: int) -> DataFrame:
    """(source, block, turn, shard): drawn blocks (source, block, turn) dealt to 2**levels shards by repeated halving.

    Every other tree gives the odd block of a node to the first half, the rest to the second.
    """
    nodes = _trees(blocks, seed)
    for level in range(levels):
        permuted = f"sort_array(transform(blocks, b -> struct(xxhash64({seed}, {level}, b) AS place, b))).b"
        half = "cast((size(blocks) + tree % 2) div 2 as int)"
        halves = f"array(slice(blocks, 1, {half}), slice(blocks, {half} + 1, size(blocks)))"
        nodes = (
            nodes.withColumn("blocks", F.expr(permuted)).select("tree", "node", F.posexplode(F.expr(halves)).alias("side", "blocks"))
            .select("tree", (F.col("node") * 2 + F.col("side")).alias("node"), "blocks")
        )
    return nodes.select(F.col("node").alias("shard"), F.explode("blocks").alias("b")).select("b.*", "shard")


def _same(left: DataFrame, right: DataFrame, *keys: str, how: str = "inner") -> DataFrame:
    """Join on keys of which ``source`` may be NULL, keeping the left side's keys."""
    renamed = right.select(*[F.col(c).alias(f"_{c}" if c in keys else c) for c in right.columns])
    on = [F.col("source").eqNullSafe(F.col("_source"))] + [F.col(k) == F.col(f"_{k}") for k in keys if k != "source"]
    return left.join(renamed, on, how).drop(*[f"_{k}" for k in keys])


def shard_levels(sizes: DataFrame) -> int:
    """Levels of halving for a mix of rows (size)."""
    words = SHARE * (sizes.agg(F.sum("size")).first()[0] or 0)
    return max(SHARD_LEVELS, math.ceil(math.log2(max(1, words / WORDS_PER_SHARD))))


def block_plan(sizes: DataFrame, levels: int, seed: int = SEED) -> DataFrame:
    """What each block gives, from rows (source, size, place) with ``place`` the document's hash in its source.

    Returns (source, block, words, target, passes, last, shards): documents
    of the block are taken ``passes`` times, and once more up to the place
    ``last``; ``shards`` has the shard of each of these turns.
    """
    targets = source_targets(sizes).withColumn("passes", F.expr("cast(if(words = 0, 0, floor(target / words)) as int)"))
    targets = targets.withColumn("rest", F.col("target") - F.col("passes") * F.col("words")).checkpoint()
    pieces = sizes.select(
        "source", "size", "place", _block(F.col("place"), levels).alias("block"), F.shiftright("place", 63 - levels - BLOCK_BITS - PART_BITS).alias("part")
    )
    blocks = pieces.groupBy("source", "block").agg(F.sum("size").alias("size")).checkpoint()
    # Where the last pass ends: first the block, then the part of it, then the document.
    cut = _boundary(_same(blocks, targets.where("rest > 0").select("source", "rest"), "source"), "block").checkpoint()
    cut = _boundary(_same(pieces, cut.select("source", "block", "rest"), "source", "block"), "part").checkpoint()
    cut = _boundary(_same(pieces, cut.select("source", "part", "rest"), "source", "part"), "place")
    # The document in which the words run out is taken if that comes nearer to the target.
    cut = cut.select("source", F.when(F.col("rest") * 2 >= F.col("size"), F.col("place")).otherwise(F.col("place") - 1).alias("last"))
    each = _same(_same(blocks, targets, "source"), cut, "source", how="left").withColumn("last", F.coalesce("last", F.lit(-1))).checkpoint()
    turns = F.col("passes") + (F.col("block") <= _block(F.col("last"), levels)).cast("int")
    drawn = each.withColumn("turns", turns).where("turns > 0").select("source", "block", F.explode(F.sequence(F.lit(1), "turns")).alias("turn"))
    shards = _dealt(drawn, levels, seed).groupBy("source", "block").agg(F.sort_array(F.collect_list(F.struct("turn", "shard")))["shard"].alias("shards"))
    return _same(each.drop("size", "rest"), shards, "source", "block", how="left")


def _block(place: Column, levels: int) -> Column:
    return F.shiftright(place, 63 - levels - BLOCK_BITS)


def _places(documents: DataFrame, id_col: str, text_col: str, source_col: str, seed: int) -> DataFrame:
    """(document, id, source, place) with each row of the input as a struct."""
    place = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), 1)
    return documents.select(F.struct("*").alias("document"), F.col(id_col).alias("id"), F.col(source_col).alias("source"), place.alias("place"))


def mixture(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """(id, size, source_size, target, turns, shards): how often each document is taken, and into which shards.

    Sizes are counts of words; a NULL text has none.  Documents without a
    source form a source of their own.  Rows repeated with the same id and
    text are taken together.  An empty table gives an empty result.
    """
    shared_dir(documents.sparkSession)
    size = F.regexp_count(F.coalesce(F.col(f"document.{text_col}"), F.lit("")), F.lit(WORD)).cast("long")
    sizes = _places(documents.select(id_col, text_col, source_col), id_col, text_col, source_col, seed).select("id", "source", "place", size.alias("size")).checkpoint()
    levels = shard_levels(sizes)
    return _taken(sizes.withColumn("block", _block(F.col("place"), levels)), block_plan(sizes, levels, seed)).select(
        "id", "size", F.col("words").alias("source_size"), "target", F.size("shards").alias("turns"), "shards"
    )


def _taken(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """The shards that each document is drawn into: those of its block, without the last turn if that stops before it."""
    turns = F.col("passes") + (F.col("place") <= F.col("last")).cast("int")
    return _same(rows, plan, "source", "block").withColumn("shards", F.slice(F.coalesce("shards", F.array().cast("array<int>")), 1, turns))


def mixed_documents(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", seed: int = SEED) -> DataFrame:
    """The mix itself: every row of ``documents`` as often as it is taken, dealt to shards and shuffled inside each."""
    shared_dir(documents.sparkSession)
    size = F.regexp_count(F.coalesce(F.col(f"document.{text_col}"), F.lit("")), F.lit(WORD)).cast("long")
    rows = _places(documents, id_col, text_col, source_col, seed)
    sizes = rows.select("source", "place", size.alias("size")).checkpoint()
    levels = shard_levels(sizes)
    plan = block_plan(sizes, levels, seed).checkpoint()
    plan = F.broadcast(plan) if plan.count() <= MAX_BROADCAST_BLOCKS else plan
    dealt = _taken(rows.withColumn("block", _block(F.col("place"), levels)), plan).select("document", "place", F.posexplode("shards").alias("turn", "shard"))
    return dealt.repartition("shard").sortWithinPartitions("shard", F.xxhash64(F.lit(seed), "place", "turn")).select("document.*")


def source_mixture(spark, sf_dir: str) -> DataFrame:
    """Words that a mix of all ``documents`` takes of each, with its source's size and target."""
    mix = mixture(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mix.select(F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("turns") * F.col("size")).alias("taken"), "shards")
