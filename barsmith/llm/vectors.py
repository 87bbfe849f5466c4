"""Shared pieces of the vector operators: usable rows, exact integer components and products."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCALE = 1024
"""Components become whole numbers of 1/1024."""

EXACT = 2.0**53
"""Doubles hold every whole number up to this one."""


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id, vector`` of the rows whose vector has only finite components; null vectors go."""
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
    wrong = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("vector").isNotNull() & ~wrong)


def whole_components(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers ``floor(1024 * x)``, held exactly as doubles.

    Shorter vectors are filled up with 0 to ``width``, by default that of the longest.
    """
    lengths = np.diff(np.asarray(vectors.offsets))
    width = int(lengths.max(initial=0)) if width is None else width
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False) * SCALE)
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def whole_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers held as doubles, exact: in doubles where every partial sum
    fits them, else in Python's unbounded integers."""
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < EXACT:
        return a @ b
    whole = np.vectorize(int, otypes=[object])
    return whole(a) @ whole(b)
