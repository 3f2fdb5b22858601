"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and returns a table that is written and
read again before the next one.  All but the last keep the columns of
``documents``; from the removal of shared lines to that of near-duplicates,
``held_lines`` also tells which rows hold the last copy of a shared line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.language import UNKNOWN, language_of, learn_languages
from cardlake.llm.lines import without_shared_lines
from cardlake.llm.mixing import mixed_documents
from cardlake.llm.packing import packed_sequences
from cardlake.llm.simhash import near_duplicate_groups
from cardlake.session import run_dir

# Share of a text's n-grams that its best language must contain.
MIN_LANGUAGE_SHARE = 0.2
HELD_LINES = "held_lines"


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the labelled languages, and set ``lang`` to the language found."""
    found = docs.withColumn("_found", language_of(F.col("text"), learn_languages(docs)))
    kept = found.where((F.col("_found.lang") != UNKNOWN) & (F.col("_found.score") >= MIN_LANGUAGE_SHARE))
    return kept.withColumn("lang", F.col("_found.lang")).select(*[f"`{c}`" for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one; texts that lose everything go."""
    rows = without_shared_lines(docs).where("n_dropped = 0 OR kept RLIKE '[^ \\t\\n]'")
    changed = {"text": F.col("kept"), "n_chars": F.length("kept").cast("long")}
    return rows.select(*[
        F.when(F.col("n_dropped") > 0, changed[c]).otherwise(F.col(f"document.`{c}`")).alias(c) if c in changed else F.col(f"document.`{c}`")
        for c in docs.columns
    ], F.col("held").alias(HELD_LINES))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, but never drop the last copy of a shared line.

    A group keeps the rows that hold such lines, or else one with the largest
    id.  Rows without an id stay.
    """
    row = ["doc_id", "_print"]
    held = F.col(HELD_LINES) if HELD_LINES in docs.columns else F.array().cast("array<long>")
    groups = near_duplicate_groups(docs, others=(F.xxhash64("text").alias("_print"), held.alias("held"))).where("id IS NOT NULL")
    groups = groups.withColumnRenamed("id", "doc_id").checkpoint()
    best = (
        groups.select("group", F.struct(*row).alias("row"), F.explode_outer("held").alias("line"))
        .groupBy("group", "line").agg(F.max("row").alias("row")).checkpoint()
    )
    holders = best.where("line IS NOT NULL")
    kept = holders.select("row.*").union(best.where("line IS NULL").join(holders, "group", "left_anti").select("row.*")).distinct()
    copies = groups.groupBy(*row).count()
    repeated = copies.where("count > 1").join(kept, row, "left_semi").select(*row).checkpoint()
    dropped = copies.join(kept, row, "left_anti").select(*row)
    printed = docs.withColumn("_print", F.xxhash64("text"))
    rest = printed.join(dropped.union(repeated), row, "left_anti")
    if not repeated.isEmpty():
        rest = rest.union(printed.join(repeated, row, "left_semi").dropDuplicates(row))
    return rest.select(*[f"`{c}`" for c in docs.columns if c != HELD_LINES])


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources meet their target weights."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into training sequences."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(docs, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("identify_language", identify_language),
    ("drop_shared_lines", drop_shared_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; tables between stages go to the cluster's shared folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
