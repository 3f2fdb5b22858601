"""Language identification by Bloom filters that hold one bit per language.

The n-grams typical of each language go into a shared table: a slot has one
bit per language, and the AND of an n-gram's slots names every language that
contains it.  A text's hits are counted per language, corrected for the rate
at which that language's bits match by chance, and the largest share decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardlake.llm.grams import gram_hashes, pieces
from cardlake.session import text_batches

GRAM = 4
# Bounds of the model: labelled documents and n-grams learned per language.
DOCUMENTS_PER_LANGUAGE = 5_000
GRAMS_PER_LANGUAGE = 20_000
# Bounds the filters where there are thousands of languages.
GRAMS_OF_ALL = 20_000_000
# A language contains an n-gram if it is at least this often in it as in the language that uses it most.
TYPICAL = 0.2
UNKNOWN = "und"


@lru_cache(1)
def _letters() -> np.ndarray:
    """Lower-case code point by code point; 0 for everything but letters."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint32)


def letter_grams(text: str) -> Iterator[np.ndarray]:
    """Hashes of the n-grams around each letter; a blank stands for anything else."""
    for piece in pieces(text):
        symbols = _letters()[np.frombuffer(f" {piece}  ".encode("utf-32-le", "surrogatepass"), np.uint32)]
        hashes = gram_hashes(symbols, GRAM)
        yield hashes[symbols[1 : 1 + len(hashes)] > 0]


@dataclass(frozen=True)
class LanguageFilters:
    languages: list[str]
    table: np.ndarray  # slots x bytes, one bit per language
    by_chance: np.ndarray

    @staticmethod
    def _slots(hashes: np.ndarray, size: int) -> Iterator[np.ndarray]:
        for shift in (0, 20, 40):
            yield ((hashes >> np.uint64(shift)) & np.uint64(size - 1)).astype(np.int64)

    @classmethod
    def build(cls, grams: dict[str, np.ndarray]) -> LanguageFilters:
        """Filters of each language's n-gram hashes, with about ten bits for each."""
        languages = sorted(grams)
        size = 1 << min(24, max(10, int(np.ceil(np.log2(10 * max(map(len, grams.values()), default=1) + 1)))))
        table = np.zeros((size, -(-max(1, len(languages)) // 8)), np.uint8)
        for i, language in enumerate(languages):
            for slots in cls._slots(grams[language], size):
                table[slots, i // 8] |= np.uint8(1 << i % 8)
        filled = np.unpackbits(table, axis=1, bitorder="little").mean(axis=0)[: len(languages)]
        return cls(languages, table, filled**3)

    def shares(self, text: str) -> np.ndarray | None:
        """Share of the text's n-grams that each language contains; None without a letter."""
        hits, n = np.zeros(self.table.shape[1] * 8), 0
        for hashes in letter_grams(text):
            n += len(hashes)
            first, second, third = self._slots(hashes, len(self.table))
            for k in range(self.table.shape[1]):
                column = self.table[:, k]
                masks = np.bincount(column[first] & column[second] & column[third], minlength=256)
                hits[8 * k : 8 * k + 8] += masks @ np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
        return np.clip((hits[: len(self.languages)] / n - self.by_chance) / (1 - self.by_chance), 0, 1) if n else None

    def decide(self, text: str | None) -> tuple[str, float]:
        """The best language and its share; ``und`` with 0 if there is no letter or nothing was learned."""
        shares = self.shares(text) if text else None
        if shares is None or not len(shares):
            return UNKNOWN, 0.0
        best = int(np.argmax(shares))
        return self.languages[best], float(shares[best])


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> LanguageFilters:
    """Filters from labelled texts; rows without a text or a language are left out.

    At most ``DOCUMENTS_PER_LANGUAGE`` documents of each language are read,
    chosen by a hash of the text, and its most frequent n-grams are kept, fewer of each
    when there are more than a thousand languages.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where("text IS NOT NULL AND lang IS NOT NULL")
    text_batches(labelled.sparkSession)
    sizes = known.groupBy("lang").agg(F.count("*").alias("of"))
    languages = sizes.count()
    if not languages:
        return LanguageFilters.build({})
    kept = min(GRAMS_PER_LANGUAGE, GRAMS_OF_ALL // languages)
    # One row per language, as many as the filters have columns.
    drawn = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20) < DOCUMENTS_PER_LANGUAGE / F.col("of")
    sample = known.join(F.broadcast(sizes), "lang").where(drawn)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for start in range(0, len(texts), 500):
                    hashes = np.concatenate([h for text in texts[start : start + 500] for h in letter_grams(text)] or [np.empty(0, np.uint64)])
                    grams, n = np.unique(hashes, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "gram": grams.view(np.int64), "n": n})

    counts = sample.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = W.partitionBy("lang").orderBy(F.desc("n"), "gram")
    frequent = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= kept).select("lang", "gram", "n").toPandas()
    rate = frequent["n"] / frequent.groupby("lang")["n"].transform("sum")
    typical = frequent[rate >= TYPICAL * rate.groupby(frequent["gram"]).transform("max")]
    return LanguageFilters.build({lang: g.to_numpy(np.int64).view(np.uint64) for lang, g in typical.groupby("lang")["gram"]})


def language_of(text: Column, filters: LanguageFilters) -> Column:
    """Struct (lang, score) of whole texts; ``und`` and 0 for NULL or a text without letters."""

    @F.pandas_udf("lang string, score double")
    def decide(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([filters.decide(x) for x in texts], columns=["lang", "score"])

    return decide(text)


def predicted_languages(spark, sf_dir: str) -> DataFrame:
    """Language of every text in ``documents``, learned from three quarters of the labelled ones."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    filters = learn_languages(documents.where(~held_out & F.col("doc_id").isNotNull()))
    return documents.select("doc_id", held_out.alias("held_out"), language_of(F.col("text"), filters).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score"
    )
