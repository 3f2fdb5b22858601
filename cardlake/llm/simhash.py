"""Near-duplicate texts by SimHash fingerprints, linked through a covering code.

A fingerprint takes one vote per word shingle and bit.  To find every pair
within three bits without comparing all pairs, a fingerprint is seen as two
halves of 32 bits: two fingerprints that differ in at most three bits differ
in at most one bit of some half.  Anchors are the codewords of a perfect
Hamming code over 31 bits of a half, whose balls of radius one cover
everything, with the 32nd bit kept as it is.  Each half has its home at the
one anchor within the covering radius, and is copied to every anchor within
the radius plus one, so that a pair always meets at the home of either.  The
comparison runs per anchor on distinct fingerprints; texts that share one are
never paired.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.operators.components import linked_components
from cardlake.session import shared_dir, text_batches

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
# Shingles whose bits are counted at once; bounds memory for very long texts.
_VOTES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of UTF-8 text as a signed 64-bit number; 0 for a text without words.

    Words are split at ASCII white space and A-Z are lower-cased.  A bit is set
    when it is set in over half of the shingles' hashes, repeats included.
    """
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    last = ends[min(shingle_words, len(words)) - 1 :]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, n, _VOTES_AT_ONCE):
        spans = zip(starts[i : min(n, i + _VOTES_AT_ONCE)].tolist(), last[i : i + _VOTES_AT_ONCE].tolist(), strict=False)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], dtype="<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Column of ``fingerprint`` over whole texts."""

    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(x, shingle_words) for x in texts], dtype="int64")

    return of(text.cast("binary"))


# XOR of the positions (1 to 31) of the set bits of a half: the syndrome of the Hamming code.
_SYNDROME = " | ".join(
    f"shiftleft(bit_count(half & {sum(1 << p for p in range(1, 32) if p >> k & 1)}L) & 1, {k})" for k in range(5)
)
# Flipping the bit at that position gives the codeword at most one step away.
_HOME = "half ^ (shiftleft(1L, syndrome) & -2L)"
# Codewords two steps away flip two positions whose XOR is the syndrome.
_FURTHER = (
    "transform(filter(sequence(1, 31), i -> syndrome > 0 AND i != syndrome AND (i ^ syndrome) > i),"
    " i -> half ^ shiftleft(1L, i) ^ shiftleft(1L, i ^ syndrome))"
)
_HALVES = "array(struct(0L AS side, fp & 4294967295L AS half), struct(4294967296L AS side, shiftrightunsigned(fp, 32) AS half))"


def fingerprint_links(fingerprints: DataFrame) -> DataFrame:
    """(a, b): every pair of different values of column ``fp`` with at most three differing bits.

    A pair may be returned up to four times.
    """
    halves = (
        fingerprints.where("fp IS NOT NULL").select("fp").distinct()
        .select("fp", F.explode(F.expr(_HALVES)).alias("h")).select("fp", "h.side", "h.half")
        .withColumn("syndrome", F.expr(_SYNDROME)).withColumn("home", F.expr(_HOME))
    )
    homes = halves.select((F.col("side") + F.col("home")).alias("anchor"), F.col("fp").alias("a"))
    near = F.concat(F.array(F.col("home"), F.expr("home ^ 1L")), F.expr(_FURTHER))
    copies = halves.select("side", F.col("fp").alias("b"), F.explode(near).alias("at")).select((F.col("side") + F.col("at")).alias("anchor"), "b")
    return homes.join(copies, "anchor").where(f"a != b AND bit_count(a ^ b) <= {MAX_BITS}").select("a", "b")


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, others: tuple[Column, ...] = ()
) -> DataFrame:
    """(id, fp, component, group, *others): one row per document with the smallest id it reaches through links.

    ``group`` is a fingerprint that tells groups apart, also where rows of two
    groups share their smallest id.  NULL and empty texts have fingerprint 0 and link like any other.  A
    document without an id gets the component of its fingerprint, NULL if no
    reachable document has an id.  Repeated rows stay repeated.  An empty
    table gives an empty result.
    """
    shared_dir(documents.sparkSession)
    text_batches(documents.sparkSession)
    prints = documents.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp"), *others).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("first")).checkpoint()
    parts = linked_components(fingerprint_links(distinct)).checkpoint()
    smallest = parts.join(distinct, F.col("node") == F.col("fp")).groupBy("component").agg(F.min("first").alias("least")).checkpoint()
    linked = parts.join(smallest, "component").select("node", "component", "least")
    classes = distinct.join(linked, F.col("fp") == F.col("node"), "left").select(
        "fp", F.when(F.col("node").isNull(), F.col("first")).otherwise(F.col("least")).alias("component"), F.coalesce(linked["component"], "fp").alias("group")
    ).checkpoint()
    return prints.join(classes, "fp").select("id", "fp", "component", "group", *[c for c in prints.columns if c not in ("id", "fp")])


def simhash_near_duplicates(spark, sf_dir: str) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id for all of ``documents``."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component").alias("component_id")
    )
