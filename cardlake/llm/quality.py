"""Text quality by supervised subword embeddings.

Words, word pairs and character n-grams of a text are hashed to buckets.  Each
bucket has a learned vector; a text is the average of its vectors, and a
softmax layer turns that into class probabilities.  Stochastic gradient
descent in numpy learns both from a bounded sample of labelled texts.  For
scoring, the vectors are projected on the output layer once, so that a text
costs one table lookup for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from cardlake.llm.grams import gram_hashes, mixed, pieces
from cardlake.session import shared_dir

BUCKETS = 1 << 17
CHARACTER_GRAMS = (3, 5)
DIMENSIONS = 16
EPOCHS = 4
RATE = 0.5
# Labelled texts that a model is fitted on, chosen by a hash of their id.
TRAINING_TEXTS = 3_000
# Different features that these texts may have together (8 bytes each); texts beyond are left out of the sample.
TRAINING_FEATURES = 24_000_000
GOOD_FROM = 0.3


def feature_buckets(text: bytes) -> Iterator[np.ndarray]:
    """Buckets of all features of UTF-8 text: words, pairs of words and character n-grams."""
    mask = np.uint64(BUCKETS - 1)
    for piece in pieces(text):
        words = piece.split()
        hashes = mixed(np.fromiter(map(crc32, words), np.uint64, len(words)))
        yield (hashes & mask).astype(np.int64)
        yield (gram_hashes(hashes, 2) & mask).astype(np.int64)
        symbols = np.frombuffer(piece, np.uint8)
        for n in CHARACTER_GRAMS:
            yield (gram_hashes(symbols, n) & mask).astype(np.int64)


@dataclass(frozen=True)
class QualityModel:
    margins: np.ndarray  # what each bucket adds to the log odds of class 1
    bias: float

    def score(self, text: bytes | None) -> float:
        """Probability of class 1; a NULL or empty text gets that of the bias alone."""
        total, n = 0.0, 0
        for buckets in feature_buckets(text or b""):
            total += float(self.margins[buckets].sum(dtype=np.float64))
            n += len(buckets)
        return float(1 / (1 + np.exp(-np.clip(self.bias + total / max(n, 1), -50, 50))))


def fit(texts: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> QualityModel:
    """Model from texts given as (buckets, shares of the text's features) and their 0/1 labels."""
    draw = np.random.default_rng(seed)
    vectors = draw.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output, bias = np.zeros((DIMENSIONS, 2), np.float32), np.zeros(2, np.float32)
    steps = epochs * len(texts)
    for step, i in enumerate(np.concatenate([draw.permutation(len(texts)) for _ in range(epochs)]) if len(texts) else []):
        rate = RATE * (1 - step / steps)
        buckets, shares = texts[i]
        hidden = shares @ vectors[buckets]
        scores = hidden @ output + bias
        chances = np.exp(scores - scores.max())
        error = chances / chances.sum()
        error[labels[i]] -= 1
        back = output @ error
        output -= rate * np.outer(hidden, error)
        bias -= rate * 0.1 * error
        vectors[buckets] -= rate * np.outer(shares / shares.max(), back)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def learn_quality(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Fit on at most ``TRAINING_TEXTS`` labelled documents with at most ``TRAINING_FEATURES`` features.

    Labels other than 0 and 1 and texts that are NULL are left out.  A
    document with several labels counts as the lowest.  Without any labelled
    text every score is 0.5.
    """
    shared_dir(documents.sparkSession)
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).where("id IS NOT NULL AND label IN (0, 1)")
    chosen = known.groupBy("id").agg(F.min("label").alias("label")).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS)

    @F.pandas_udf("buckets binary, shares binary")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            counted = [np.unique(np.concatenate(list(feature_buckets(x))), return_counts=True) for x in texts]
            yield pd.DataFrame({"buckets": [b.astype(np.int32).tobytes() for b, _ in counted], "shares": [(n / max(1, n.sum())).astype(np.float32).tobytes() for _, n in counted]})

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text")).where("length(text) > 0")
    found = texts.join(F.broadcast(chosen), "id").select("id", "label", features("text").alias("f")).select("id", "label", "f.*")
    found = found.withColumn("print", F.xxhash64("buckets", "shares")).checkpoint()
    # At most as many rows as texts, without their features, to see which fit.
    drawn = [F.xxhash64("id"), F.col("id"), F.col("print")]
    first = found.select("id", "print", (F.length("shares") / 4).alias("features")).distinct().orderBy(*drawn).limit(TRAINING_TEXTS)
    fitting = first.withColumn("features", F.sum("features").over(W.orderBy(*drawn))).where(F.col("features") <= TRAINING_FEATURES)
    used = found.join(F.broadcast(fitting.select("id", "print")), ["id", "print"], "left_semi").dropDuplicates(["id", "print"])
    rows = used.orderBy("id", "print").toPandas()
    features_of = [(np.frombuffer(b, np.int32), np.frombuffer(n, np.float32)) for b, n in zip(rows["buckets"], rows["shares"], strict=True)]
    return fit(features_of, rows["label"].to_numpy(np.int64))


def quality_score(text: Column, model: QualityModel) -> Column:
    """Probability that a whole text is of class 1."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(x) for x in texts], dtype="float64")

    return score(text.cast("binary"))


def quality_scores(spark, sf_dir: str) -> DataFrame:
    """Quality of every text in ``documents``, learned from labels of four fifths of the ids."""
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = learn_quality(documents, labels.where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
