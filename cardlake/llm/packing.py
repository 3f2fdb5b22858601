"""Packing tokenized documents into training sequences of several context sizes.

Each document becomes token ids and an end mark, and is cut only where it is
longer than the largest context.  Pieces are routed to the smallest context
tier that holds them.  The largest tier is packed first; each shorter tier
then fills the gaps of the longer windows, best fit first, before it opens
windows of its own size.  Shorter windows that do not end exactly full are
given up and their pieces packed into the largest ones, so that hardly any
padding is left.  Pieces are dealt to
groups of bounded size that pack independently, and the sequences of a group
are dealt to training steps of similar attention cost.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_dir, text_batches

CONTEXT = 2048
TIERS = (256, 512, 1024, CONTEXT)
END = 1
PIECES_PER_GROUP = 4_000
STEP_SEQUENCES = 32
# Lower-case words, and other forms of them, whose ids a worker remembers; about 200 bytes each.
_KNOWN_WORDS, _KNOWN_FORMS = 250_000, 100_000
# Python splits at these, the tokenizer does not.
_CONTROLS = "\x1c\x1d\x1e\x1f"
_BLANKS = re.compile(r"[ \n\t]+")
# Western letters and what may follow them: the tokenizer lower-cases both and codes them one after the other.
_SIMPLE = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!\"#$%&()*+,./:;<=>?@\[\\\]^_`{|}~-]*)")


class WordTokenizer(dict):
    """Ids of whole texts, as bytes of 32-bit numbers, from a tokenizer that joins nothing across white space.

    The ids of words are remembered as they are met.  Words that differ in
    case or in trailing signs share the work.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.forms = 0
        # Byte-level models name the bytes without a printable character by those from 256 on.
        shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
        self.names = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in shown)}

    def __missing__(self, word: str) -> bytes:
        simple = _SIMPLE.fullmatch(word)
        if simple and not simple[2] and word.islower():
            named = word if word.isascii() else word.encode().decode("latin-1").translate(self.names)
            ids = array("I", [t.id for t in self.model.tokenize(named)]).tobytes()
            if len(self) - self.forms < _KNOWN_WORDS:
                self[word] = ids
            return ids
        if simple:
            ids = self[simple[1].lower()] + (self[simple[2]] if simple[2] else b"")
        else:
            ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if self.forms < _KNOWN_FORMS:
            self.forms += 1
            self[word] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        text = text or ""
        words = _BLANKS.split(text) if any(c in text for c in _CONTROLS) else text.split()
        return b"".join(map(self.__getitem__, words))


@lru_cache(2)
def _tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def document_pieces(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", context: int = CONTEXT) -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens): each document's ids, cut at multiples of the context size.

    NULL and empty texts are their end mark alone.  ``tokenizer`` is the path
    of a tokenizer file that every executor can read.
    """

    @F.pandas_udf("array<struct<start:long,length:long,ids_crc32:long,doc_tokens:long>>")
    def cut(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        coder = _tokenizer(tokenizer)
        for texts in batches:
            out = []
            for text in texts:
                ids = coder.ids(text) + END.to_bytes(4, "little")
                n = len(ids) // 4
                out.append([(at, min(context, n - at), crc32(ids[4 * at : 4 * (at + context)]), n) for at in range(0, n, context)])
            yield pd.Series(out)

    text_batches(documents.sparkSession)
    return documents.select(F.col(id_col).alias("id"), F.explode(cut(text_col)).alias("p")).select("id", "p.*")


def pack_windows(lengths: np.ndarray, tiers: tuple[int, ...] = TIERS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Window and offset of each piece, and the size of each window; only windows of the largest size have room left."""
    window, offset, sizes = _best_fit(lengths, tiers)
    full = np.bincount(window, weights=lengths, minlength=len(sizes)) == sizes
    loose = np.flatnonzero(~full[window])
    number = np.cumsum(full) - 1
    window = number[window]
    again, offset[loose], more = _best_fit(lengths[loose], tiers[-1:])
    window[loose] = again + int(full.sum())
    return window, offset, np.concatenate([sizes[full], more])


def _best_fit(lengths: np.ndarray, tiers: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Longer tiers come first, each piece in the window with the least room that holds it.

    A piece that fits nowhere opens a window of its tier's size.
    """
    context = tiers[-1]
    window, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(context + 1)]
    rooms, sizes = 0, []  # bit r of rooms: some window has room for r ids
    tier = np.searchsorted(tiers, lengths)
    for i in np.lexsort((np.arange(len(lengths)), -lengths, -tier)).tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            at = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, at = tiers[tier[i]], len(sizes)
            sizes.append(room)
        window[i], offset[i] = at, sizes[at] - room
        if room > length:
            by_room[room - length].append(at)
            rooms |= 1 << (room - length)
    return window, offset, np.array(sizes, np.int64)


def step_of_windows(costs: np.ndarray, per_step: int = STEP_SEQUENCES) -> np.ndarray:
    """Training step of each window: dealt back and forth from the costliest, so that steps cost about the same."""
    steps = max(1, math.ceil(len(costs) / per_step))
    turn, place = np.divmod(np.arange(len(costs)), steps)
    step = np.empty(len(costs), np.int64)
    step[np.argsort(-costs, kind="stable")] = np.where(turn % 2, steps - 1 - place, place)
    return step


def packed_sequences(documents: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, length, ids_crc32, doc_tokens, sequence_id, offset, tier, step): where each piece lies.

    ``tier`` is the size of the sequence.  Repeated rows are packed as documents of their own.  An empty table gives
    an empty result.
    """
    shared_dir(documents.sparkSession)
    pieces = document_pieces(documents, tokenizer, id_col, text_col).checkpoint()
    groups = max(1, math.ceil(pieces.count() / PIECES_PER_GROUP))
    dealt = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        lengths = group["length"].to_numpy()
        window, offset, sizes = pack_windows(lengths)
        step = step_of_windows(np.bincount(window, weights=lengths.astype(float) ** 2))
        first = group["group"].to_numpy() << 24
        return group.drop(columns="group").assign(
            sequence_id=first + window, offset=offset, tier=sizes[window], step=first + step[window]
        )

    id_type = dict(pieces.dtypes)["id"]
    return dealt.groupBy("group").applyInPandas(
        pack, f"id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier long, step long"
    )


def packed_documents(spark, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of at most 2048 ids; the tokenizer's folder defaults to TOKENIZER_DIR."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet"), path).withColumnRenamed("id", "doc_id")
