"""Rows of embedding tables as usable vectors with a key of their own."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.session import shared_dir

# NaN compares as larger than infinity.
USABLE = (
    "vector IS NOT NULL AND size(vector) > 0 AND exists(vector, x -> x != 0)"
    " AND forall(vector, x -> x IS NOT NULL AND abs(x) < double('Infinity'))"
)


def keyed_vectors(embeddings: DataFrame, id_col: str, vector_col: str, *others: str) -> DataFrame:
    """(key, id, vector, usable, *others): ``key`` tells rows apart, also repeated ones.

    Vectors that are NULL, empty, all zero or hold NULL or non-finite
    components are not usable.  Floats and doubles stay as they are stored;
    other numbers become doubles.
    """
    shared_dir(embeddings.sparkSession)
    vector = F.col(vector_col)
    if embeddings.select(vector).dtypes[0][1] not in ("array<float>", "array<double>"):
        vector = vector.cast("array<double>")
    rows = embeddings.select(F.col(id_col).alias("id"), vector.alias("vector"), *others).checkpoint()
    return rows.withColumn("key", F.monotonically_increasing_id()).withColumn("usable", F.coalesce(F.expr(USABLE), F.lit(False)))


def matrix(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows of a double matrix."""
    return np.array([np.asarray(v, dtype=np.float64) for v in vectors]) if len(vectors) else np.empty((0, 1))


def unit(rows: np.ndarray) -> np.ndarray:
    """The rows of a matrix at length one; a power of two first brings them to where squares neither overflow nor vanish."""
    _, exponents = np.frexp(np.abs(rows).max(axis=1, keepdims=True))
    scaled = np.ldexp(rows, -exponents)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
