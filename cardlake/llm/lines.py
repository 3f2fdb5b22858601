"""Removing lines that many documents share, decided on hashes instead of text.

Long lines are reduced to a hash with their document and position.  The hashes
are range-partitioned and sorted by hash, descending id and position, so a line
that a third of all documents hold spans many partitions.  Each partition notes
where a document first holds a line; the first and last document of a hash in
each partition settle what happens across borders.  The first document of a
hash keeps its lines.  Every other one gets a sparse bitmap of the lines it
loses: one 64-bit word for each 64 lines that lose any.  Text moves once, when
the bitmaps are applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardlake.session import shared_dir

MIN_CHARS = 40
MIN_DOCUMENTS = 5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LINES = "split(coalesce(text, ''), '\n', -1)"


def line_key(line: Column) -> Column:
    """What makes two lines the same: ASCII white space stripped at both ends, A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(" \t\n\x0b\x0c\r")), UPPER, LOWER)


def shared_lines(ranged: DataFrame, min_documents: int) -> DataFrame:
    """(part, h1, h2, keeper): lines that enough documents hold, and the largest id among these, for each partition with such a line.

    ``ranged`` has lines (part, h1, h2, id, at) whose partitions ``part``
    follow each other in the order of hash, descending id and position.
    """
    line, place = ["h1", "h2"], ["part", "h1", "h2"]
    before = F.lag("id").over(W.partitionBy(*place).orderBy(F.desc("id"), "at"))
    begins = F.col("id").isNotNull() & ~F.col("id").eqNullSafe(before)
    runs = ranged.withColumn("begins", begins).groupBy(*place).agg(
        F.count_if("begins").alias("begun"), F.max("id").alias("first"), F.min("id").alias("last")
    )
    # A document that goes on from the partition before has begun there.
    goes_on = F.coalesce(F.col("first") == F.lag("last").over(W.partitionBy(*line).orderBy("part")), F.lit(False))
    whole = W.partitionBy(*line)
    counted = runs.withColumn("begun", F.col("begun") - goes_on.cast("int"))
    counted = counted.withColumns({"n": F.sum("begun").over(whole), "keeper": F.max("first").over(whole)})
    return counted.where(F.col("n") >= min_documents).select(*place, "keeper")


def shared_line_bitmaps(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(id, print, dropped, held): for documents (id, print, text) with shared lines, bits of the lost ones by word of 64.

    A line is lost when its key has at least ``min_chars`` characters and at
    least ``min_documents`` different ids hold it, except in the largest of
    those ids.  ``held`` has the hashes of the lines that this id alone keeps.
    Rows without an id don't count as documents and never keep a shared line.
    """
    lines = documents.select("id", "print", F.posexplode(F.expr(_LINES)).alias("at", "line")).select("id", "print", "at", line_key(F.col("line")).alias("key"))
    held = (
        lines.where(F.length("key") >= min_chars)
        .select("id", "print", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")).checkpoint()
    )
    ranged = held.repartitionByRange("h1", "h2", F.desc("id"), "at").withColumn("part", F.spark_partition_id()).checkpoint()
    found = ranged.join(shared_lines(ranged, min_documents), ["part", "h1", "h2"]).withColumn("lost", F.expr("id IS NULL OR id != keeper"))
    words = found.groupBy("id", "print", F.expr("at div 64").alias("word")).agg(
        F.bit_or(F.expr("if(lost, shiftleft(1L, at % 64), 0L)")).alias("bits"), F.collect_set(F.expr("if(lost, NULL, h1)")).alias("held")
    )
    return words.groupBy("id", "print").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"), F.array_distinct(F.flatten(F.collect_list("held"))).alias("held")
    )


def without_shared_lines(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """(document, n_lines, n_dropped, kept, held): each row as a struct, with its counts of lines and the text that remains.

    ``held`` has a hash of each shared line that remains in this id alone.  NULL and empty texts are one empty line.  A text that loses every line
    remains as an empty string.  Repeated rows stay repeated.
    """
    shared_dir(documents.sparkSession)
    rows = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("print"), F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`") for c in documents.columns if c != text_col]).alias("rest"))
    bitmaps = shared_line_bitmaps(rows.select("id", "print", "text"), min_chars, min_documents).select(F.col("id").alias("i"), F.col("print").alias("p"), "dropped", "held")
    joined = rows.join(bitmaps, (F.col("print") == F.col("p")) & F.col("id").eqNullSafe(F.col("i")), "left")
    kept = f"array_join(filter({_LINES}, (line, at) -> shiftrightunsigned(coalesce(dropped[at div 64], 0L), at % 64) & 1 = 0), '\n')"
    return joined.select(
        F.struct(*[F.col("text").alias(c) if c == text_col else F.col(f"rest.`{c}`") for c in documents.columns]).alias("document"),
        F.expr("cast(length(coalesce(text, '')) - length(replace(coalesce(text, ''), '\n', '')) + 1 as long)").alias("n_lines"),
        F.expr("cast(coalesce(aggregate(map_values(dropped), 0, (n, bits) -> n + bit_count(bits)), 0) as long)").alias("n_dropped"),
        F.expr(f"CASE WHEN dropped IS NULL THEN coalesce(text, '') ELSE {kept} END").alias("kept"),
        F.coalesce("held", F.array().cast("array<long>")).alias("held"),
    )


def shared_lines_removed(spark, sf_dir: str) -> DataFrame:
    """Lines before and dropped, and a digest of the text that stays, for all of ``documents``."""
    kept = without_shared_lines(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return kept.select("document.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


SHARED_LINES_REMOVED_SQL = r"""
WITH lines AS (
    SELECT doc_id, row, unnest(range(len(parts))) AS place, unnest(parts) AS line
    FROM (SELECT doc_id, row_number() OVER () AS row, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keys AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), shared AS (
    SELECT key, max(doc_id) AS keeper FROM keys WHERE length(key) >= 40 GROUP BY key HAVING count(DISTINCT doc_id) >= 5
)
SELECT any_value(doc_id) AS doc_id, count(*) AS n_lines,
       count(*) FILTER (WHERE keeper IS NOT NULL AND doc_id IS DISTINCT FROM keeper) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE keeper IS NULL OR doc_id = keeper), '')) AS kept_sha256
FROM keys LEFT JOIN shared USING (key) GROUP BY row
"""
