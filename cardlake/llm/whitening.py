"""Whitening embeddings: their strongest components, each brought to variance one.

Entries become whole numbers first, so that sums are exact however the rows
are dealt.  Each partition adds up its own products of centred entries, and
only one matrix of the embeddings' width reaches the driver.  Its
eigenvectors are found in single precision and corrected in double precision
by multiplications with the matrix (Ogita and Aishima's iteration); those
whose eigenvalues lie too close together for that are solved among themselves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMPONENTS = 8
# An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
LARGEST = 2.0**62
ROUNDS = 12


def whole_numbers(vectors: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones go on with zeros."""
    entries = np.zeros((len(vectors), width))
    for row, vector in zip(entries, vectors):
        row[: len(vector)] = vector
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * entries), -LARGEST, LARGEST).astype(np.int64) + SHIFT


@dataclass(frozen=True)
class Fit:
    """What whitening takes: ``mean`` is exact as ``centre`` plus ``rest`` / ``n``."""

    n: int
    centre: np.ndarray
    rest: np.ndarray

    def centred(self, numbers: np.ndarray) -> np.ndarray:
        return (numbers - self.centre).astype(np.float64) - self.rest / self.n


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (as columns) of a symmetric matrix in double precision."""
    size = np.abs(matrix).max() or 1.0
    a, one = matrix / size, np.eye(len(matrix))
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.float64)
    norm = np.linalg.norm(a, 2)
    for _ in range(ROUNDS):
        r, s = one - x.T @ x, x.T @ a @ x
        s = (s + s.T) / 2
        values = np.diag(s) / (1 - np.diag(r))
        unclear = 2 * (np.linalg.norm(s - np.diag(values), 2) + norm * np.linalg.norm(r, 2))
        gaps = values - values[:, None]
        apart = np.abs(gaps) > unclear
        # A rotation beside half the error in length and angle, so that rounding leaves the vectors orthogonal.
        turn = np.where(apart, (s + (values + values[:, None]) / 2 * r) / np.where(apart, gaps, 1), 0)
        change = r / 2 + turn
        x = x + x @ change
        order = np.argsort(values)
        for close in np.split(order, np.flatnonzero(np.diff(values[order]) > unclear) + 1):
            if len(close) > 1:
                basis = np.linalg.qr(x[:, close])[0]
                shifted = a - values[close].mean() * one
                x[:, close] = basis @ np.linalg.eigh(basis.T @ shifted @ basis)[1]
        if max(np.abs(turn * gaps).max(), np.abs(r).max()) < 1e-15 * len(a):
            break
    x /= np.linalg.norm(x, axis=0)
    values = np.einsum("ij,ij->j", x, a @ x)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, x[:, order]


def _fit(rows: DataFrame) -> Fit | None:
    """Number of rows and exact mean; None without rows."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count, sums, held = 0, [], []
        for batch in batches:
            count += len(batch)
            lengths = batch["vector"].map(len).to_numpy()
            width = int(lengths.max(initial=0))
            sums += [0] * (width - len(sums))
            held += [0] * (width - len(held))
            numbers = whole_numbers(batch["vector"], width) - SHIFT
            if len(numbers) and np.abs(numbers).max(initial=0) > LARGEST / len(numbers):
                numbers = numbers.astype(object)
            for i, total in enumerate(numbers.sum(axis=0)):
                sums[i] += int(total)
        yield pd.DataFrame({"at": range(-1, len(sums)), "total": [Decimal(v) for v in (count, *sums)]})

    totals = {r.at: int(r.total) for r in rows.mapInPandas(add, "at int, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total")).collect()}
    n = totals.pop(-1, 0)
    if not n:
        return None
    parts = [divmod(totals[i] + n * SHIFT, n) for i in range(len(totals))]
    return Fit(n, np.array([p[0] for p in parts], np.int64), np.array([p[1] for p in parts], np.int64))


def _covariance(rows: DataFrame, fit: Fit, weights: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the centred rows, or of their products with ``weights``."""
    width = len(fit.centre) if weights is None else weights.shape[1]

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            entries = fit.centred(whole_numbers(batch["vector"], len(fit.centre)))
            entries = entries if weights is None else entries @ weights
            total += entries.T @ entries
        yield pd.DataFrame({"row": range(width), "entries": list(total)})

    sums = (
        rows.mapInPandas(multiply, "row int, entries array<double>").select("row", F.posexplode("entries"))
        .groupBy("row", "pos").agg(F.sum("col").alias("total")).toPandas()
    )
    found = np.zeros((width, width))
    found[sums["row"], sums["pos"]] = sums["total"] / fit.n
    return (found + found.T) / 2


def deviations(numbers: np.ndarray, fit: Fit) -> list[int | None]:
    """Exact sum of (n * x - S) ** 2 for each row, S being the sum over all rows; None where it exceeds 64 bits."""
    about = (np.square(fit.centred(numbers)) * float(fit.n) ** 2).sum(axis=1)
    small = about < 2.0**62
    steps = np.where(small[:, None], numbers - fit.centre, 0) * fit.n - fit.rest
    found: list[int | None] = np.square(steps).sum(axis=1).tolist()
    for i in np.flatnonzero(~small):
        found[i] = None
        if about[i] < 2.0**64:
            exact = sum((int(x - c) * fit.n - int(r)) ** 2 for x, c, r in zip(numbers[i], fit.centre, fit.rest))
            found[i] = exact if exact < 2**63 else None
    return found


def whitened_embeddings(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = COMPONENTS
) -> DataFrame:
    """(id, component, n, deviation, whitened, explained, identity_error) for each row and component.

    ``explained`` is the component's share of all variance, and
    ``identity_error`` how far the covariance of the whitened values is from
    the identity, measured over all rows.  Vectors that are NULL or hold NULL
    or non-finite entries are left out; shorter vectors go on with zeros.
    Repeated rows count each time.  A component without any variance has NULL
    for ``whitened``.  An empty table gives an empty result.  Other columns
    are left aside, whatever their names.
    """
    vector = F.col(f"`{vector_col}`")
    if embeddings.select(vector).dtypes[0][1] not in ("array<float>", "array<double>"):
        vector = vector.cast("array<double>")
    usable = "vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
    rows = embeddings.select(F.col(f"`{id_col}`").alias("id"), vector.alias("vector")).where(usable)
    fit = _fit(rows.select("vector"))
    if fit is None or not len(fit.centre):
        schema = f"id {dict(rows.dtypes)['id']}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return embeddings.sparkSession.createDataFrame([], schema)
    covariance = _covariance(rows.select("vector"), fit)
    values, vectors = eigenvectors(covariance)
    shown = min(components, len(values))
    varying = int((values[:shown] > values[0] * len(values) * 4 * np.finfo(float).eps).sum())
    weights = vectors[:, :varying] / np.sqrt(values[:varying])
    error = float(np.abs(_covariance(rows.select("vector"), fit, weights) - np.eye(varying)).max()) if varying else 0.0
    explained = (values[:shown] / np.trace(covariance)).tolist() if varying else [None] * shown

    @F.pandas_udf("deviation long, whitened array<double>")
    def whiten(batch: pd.Series) -> pd.DataFrame:
        numbers = whole_numbers(batch, len(fit.centre))
        values = (fit.centred(numbers) @ weights).tolist()
        constant = [None] * (shown - varying)
        return pd.DataFrame({"deviation": pd.Series(deviations(numbers, fit), dtype="Int64"), "whitened": [v + constant for v in values]})

    found = rows.select("id", whiten("vector").alias("w")).select("id", "w.deviation", F.posexplode("w.whitened").alias("at", "whitened"))
    return found.select(
        "id", (F.col("at") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
        F.array(*[F.lit(e).cast("double") for e in explained])[F.col("at")].alias("explained"), F.lit(error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The eight strongest components of all ``embeddings``, whitened."""
    return whitened_embeddings(spark.read.parquet(f"{sf_dir}/embeddings.parquet")).withColumnRenamed("id", "vec_id")
