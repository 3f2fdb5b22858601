"""Token ids of whole documents as Parquet files for training and inspection.

Documents lie in ascending order of their id, over as many files as Spark
deals them to.  Each row holds a document's ids as a list, their number and
how many ids precede it in its file, so that numbers and places can be read
without the ids.  Ids are dictionary-encoded, the numbers beside them as
deltas.  Small row groups and pages, with Spark's page index, let a reader
fetch a few documents without the rest of a file.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardlake.session import run_dir, text_batches

END = 2
# Bytes of a row group and rows of a page at most.
ROW_GROUP_BYTES, PAGE_ROWS = 32 << 20, 500
# Documents whose ids a task holds beside their texts.
ROWS_AT_ONCE = 500
# Words whose ids a worker remembers, about 150 bytes each; those with signs behind them are remembered up to a smaller number.
KNOWN_WORDS, KNOWN_FORMS, KNOWN_LENGTH = 500_000, 150_000, 40
# Western letters and signs that may follow them; the tokenizer codes the two apart.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!\"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]*)")
_LINES = re.compile(r"\S+(?:\n\S+)+")
_BLANK_BETWEEN_WORDS = re.compile(r"(?<=\S) (?=\S)")


class _Uneven(ValueError):
    """A text cut at a blank that has further white space beside it."""


class _Words(dict):
    """Ids of words, as bytes of 32-bit numbers, by word; ``lead`` is the blank before each, if any."""

    def __init__(self, coder: ByteTokenizer, lead: str) -> None:
        super().__init__()
        self.coder, self.lead = coder, lead

    def __missing__(self, word: str) -> bytes:
        simple = _SIMPLE.fullmatch(word)
        if simple and not simple[2]:
            ids = self.coder.word(self.lead, word)
            if len(self) < KNOWN_WORDS and len(word) <= KNOWN_LENGTH:
                self[word] = ids
            return ids
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Uneven
        if simple:
            ids = self[simple[1]] + self.coder.bare[simple[2]]
        elif _LINES.fullmatch(word):
            first, *rest = word.split("\n")
            return self[first] + b"".join([self.coder.newline + self.coder.bare[w] for w in rest])
        else:
            ids = self.coder.whole(self.lead + word)
        if len(self) < KNOWN_FORMS and len(word) <= KNOWN_LENGTH:
            self[word] = ids
        return ids


class ByteTokenizer:
    """Ids of whole texts from a byte-level tokenizer, as bytes of 32-bit numbers.

    Such a tokenizer joins nothing across a single blank between two words,
    nor across a single line break.  So texts are coded word by word, and the
    ids of words are remembered as they are met.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The model names the bytes without a printable character by those from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.names = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}
        self.newline = self.whole("\n")
        self.bare, self.after_blank = _Words(self, ""), _Words(self, " ")

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, lead: str, word: str) -> bytes:
        named = word if word.isascii() else word.encode().decode("latin-1").translate(self.names)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(lead.translate(self.names) + named)]).tobytes()

    def ids(self, text: str | None) -> bytes:
        """The same ids as those of the tokenizer; none for a NULL or empty text."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return self.whole(text)
        first, *rest = text.split(" ")
        try:
            return self.bare[first] + b"".join(map(self.after_blank.__getitem__, rest))
        except _Uneven:
            return b"".join(self._runs(text))

    def _runs(self, text: str) -> Iterator[bytes]:
        lead, known = "", self.bare
        for run in _BLANK_BETWEEN_WORDS.split(text):
            try:
                yield known[run]
            except _Uneven:
                yield self.whole(lead + run)
            lead, known = " ", self.after_blank


@lru_cache(1)
def _tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def write_token_files(
    documents: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end: int = END
) -> None:
    """Write (id, n_tokens, offset, ids) for every document to the new folder ``path``.

    ``ids`` ends with ``end``; a NULL or empty text has this id alone.
    Documents sharing an id, or without one, stay in the order in which the
    table holds them.  Other columns are left aside, whatever their names.
    An empty table gives a folder without rows.  ``tokenizer`` is the path of
    a tokenizer file that every executor can read.
    """
    text_batches(documents.sparkSession)
    order = ["id", "copy"]
    rows = documents.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    # Only ids are sampled for the ranges; texts are coded once, where they are written.
    dealt = rows.withColumn("copy", F.monotonically_increasing_id()).repartitionByRange(*order).sortWithinPartitions(*order)
    mark = end.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder, written = _tokenizer(tokenizer), 0
        for batch in (whole.slice(at, ROWS_AT_ONCE) for whole in batches for at in range(0, len(whole), ROWS_AT_ONCE)):
            ids = [coder.ids(text.as_py()) + mark for text in batch.column("text")]
            sizes = np.array([len(i) // 4 for i in ids], np.int64)
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes), pa.array(written + bounds[:-1]), lists], ["id", "n_tokens", "offset", "ids"]
            )
            written += int(bounds[-1])

    coded = dealt.select("id", "text").mapInArrow(encode, f"id {dict(rows.dtypes)['id']}, n_tokens long, offset long, ids array<int>")
    options = {
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.row.count.limit": PAGE_ROWS,
        "parquet.enable.dictionary": "true",
        # Without a dictionary, whole numbers are stored as deltas.
        **{f"parquet.enable.dictionary#{c}": "false" for c in ("id", "n_tokens", "offset")},
    }
    coded.write.options(**options).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(id, start, n_tokens, ids) as ``write_token_files`` left them; ``start`` counts the ids of all documents before.

    Columns that are not used are not read, and filters on ``id`` skip the pages of others.
    """
    rows = spark.read.parquet(path).withColumn("file", F.col("_metadata.file_name"))
    files = rows.groupBy("file").agg(F.max(F.col("offset") + F.col("n_tokens")).alias("total"))
    number = F.regexp_extract("file", r"^part-(\d+)", 1).cast("long")
    earlier = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    # One row per file, as many as the driver lists to read them.
    bases = files.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("base"))
    return rows.join(F.broadcast(bases), "file").select("id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "ids")


@F.pandas_udf(LongType())
def ids_crc32(ids: pd.Series) -> pd.Series:
    """Checksum of each list of ids as little-endian unsigned 32-bit numbers."""
    return pd.Series([crc32(i.astype("<u4").tobytes()) for i in ids])


def document_tokens(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the token ids of all ``documents`` and read them back: where each document lies, its size and checksum.

    The tokenizer's folder defaults to TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = f"{run_dir(spark, 'token_files')}/documents"
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, path)
    stored = read_token_files(spark, folder)
    return stored.select(F.col("id").alias("doc_id"), "start", F.size("ids").cast("long").alias("n_tokens"), ids_crc32("ids").alias("ids_crc32"))
