"""Whiten embeddings on their main components.

One pass adds up the components, a second the products of the centred components, both as whole
numbers and so exactly and alike in every run. The covariance is as small as vectors are wide.
Its eigenvectors come from spectral divide and conquer: the polar factor of the shifted matrix,
by a QR-based dynamically weighted Halley iteration, gives the projector on all eigenvalues above
the shift, which splits the space in two, again and again. A last pass whitens every row with the
broadcast components.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.llm.common import staged
from barsmith.llm.vectors import usable_vectors, whole_components, whole_product
from barsmith.sources.tables import read_table

COMPONENTS = 8
EPS = np.finfo(float).eps
SUMS = "i int, j int, total decimal(38,0)"
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix's polar decomposition: its eigenvectors with
    the signs of its eigenvalues.

    Each step maps the singular values towards 1 by the rational function that serves the least
    of them best. ``low`` bounds it from below: at first by what a double resolves.
    """
    x, low, moved = a / np.linalg.norm(a), EPS, 1.0
    while 1 - low > 10 * EPS or moved > np.cbrt(EPS):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        root = np.sqrt(1 + d)
        first = root + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * root)) / 2
        second = (first - 1)**2 / 4
        third = first + second - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(third) * x, np.eye(len(a))]))
        new = second / third * x + (first - second / third) / np.sqrt(third) * q[:len(a)] @ q[len(a):].T
        moved = np.linalg.norm(new - x)
        x, low = (new + new.T) / 2, min(1.0, low * (first + second * low**2) / (1 + third * low**2))
    return x


def principal_components(a: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(a)

    def split(part: np.ndarray, basis: np.ndarray, wanted: int) -> list[np.ndarray]:
        size = len(part)
        mean = np.trace(part) / size
        if size == 1 or np.linalg.norm(part - mean * np.eye(size)) <= size * EPS * scale:
            return list(basis.T[:wanted])
        projector = (polar_factor(part - mean * np.eye(size)) + np.eye(size)) / 2
        rank = min(size - 1, max(1, round(np.trace(projector))))
        strongest = np.argsort(-np.diag(projector), kind="stable")[:rank]
        q = np.eye(size)[:, strongest]
        for _ in range(3):  # from the strongest columns, then from the space they found
            q, _ = np.linalg.qr(projector @ q[:, :rank], mode="complete")
        upper, lower = q[:, :rank], q[:, rank:]
        found = split(upper.T @ part @ upper, basis @ upper, wanted)
        if len(found) < wanted:
            found += split(lower.T @ part @ lower, basis @ lower, wanted - len(found))
        return found

    vectors = np.array(split(a, np.eye(len(a)), min(most, len(a)))).reshape(-1, len(a)).T
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _batch_sums(batches, centre: np.ndarray | None):
    """Rows ``i, j, total`` for each batch: the sums of the components (row 0, after the number of
    vectors), and with a ``centre`` also those of the products of the centred components."""
    for batch in batches:
        vectors = whole_components(batch.column(1), None if centre is None else len(centre))
        ones = np.ones((len(vectors), 1))
        if centre is None:
            total = whole_product(ones.T, np.hstack([ones, vectors]))
        else:
            extended = np.hstack([ones, vectors - centre])
            total = whole_product(extended.T, extended)
        i, j = np.triu_indices(total.shape[0], 0, total.shape[1])
        values = pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), values], ["i", "j", "total"])


def _sums(rows: DataFrame, centre: np.ndarray | None = None) -> np.ndarray:
    """All batches' sums together as a symmetric matrix (without ``centre``: its first row alone) of unbounded integers."""
    sums = (rows.mapInArrow(lambda batches: _batch_sums(batches, centre), SUMS)
            .groupBy("i", "j").agg(F.sum("total").alias("total")).collect())
    size = 1 + max((r.j for r in sums), default=0)
    matrix = np.zeros((size, size), object)
    for r in sums:
        matrix[r.i, r.j] = matrix[r.j, r.i] = int(r.total)
    return matrix


def _whitened(batches, count: int, centre: np.ndarray, rest: np.ndarray, axes: np.ndarray):
    """Per vector its squared deviation, exact (null where no long holds it), and its place on the ``axes``."""
    for batch in batches:
        vectors = whole_components(batch.column(1), len(centre)) - centre
        estimate = np.square(vectors * count - rest).sum(1)
        moved = vectors.astype(np.int64) * count - rest.astype(np.int64)
        deviation = pa.array(np.square(moved).sum(1), mask=estimate > 9.2e18)
        placed = (vectors - rest / count) @ axes
        lists = pa.FixedSizeListArray.from_arrays(pa.array(placed.ravel()), placed.shape[1]).cast(pa.list_(pa.float64()))
        yield pa.RecordBatch.from_arrays([batch.column(0), deviation, lists], ["vec_id", "deviation", "whitened"])


def whiten(vectors: DataFrame, most: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error`` for each vector and main component.

    Components are numbered from 1 by falling eigenvalue of the covariance of all usable vectors,
    ``n`` of them. ``whitened`` is the place of the vector on the component, with mean 0 and
    variance 1 over all; ``explained`` the component's share of all variance; ``deviation`` the sum
    of ``(n * x - sum of x)^2`` over the dimensions. ``identity_error`` is measured on the result.

    Null vectors and vectors with a null or non-finite component are left out. Repeated rows and ids
    count and return as often as they stand there. Components that a shorter vector lacks count as
    0. Directions without variance have no component; no usable vectors give no rows.
    """
    spark = vectors.sparkSession
    usable = usable_vectors(vectors, id_column, vector_column)
    first = _sums(usable)[0]
    count = first[0]
    if len(first) == 1:
        return spark.createDataFrame([], RESULT)
    centre = np.array([round(total / count) for total in first[1:]], float)
    second = _sums(usable, centre)
    rest = second[0, 1:]
    covariance = ((second[1:, 1:] * count - np.outer(rest, rest)) / count**2).astype(float)
    values, axes = principal_components(covariance, most)
    spread = np.trace(covariance)
    varied = values > len(centre) * EPS * spread
    values, axes = values[varied], axes[:, varied]
    if not len(values):
        return spark.createDataFrame([], RESULT)

    model = spark.sparkContext.broadcast((count, centre, rest.astype(float), axes / np.sqrt(values)))
    rows = staged(usable.mapInArrow(lambda batches: _whitened(batches, *model.value),
                                    "vec_id long, deviation long, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(values)) for j in range(i, len(values))]
    measured = rows.agg(*[F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) for i, j in pairs]).first()
    error = max(abs(found - (i == j)) for found, (i, j) in zip(measured, pairs))
    shares = F.array(*[F.lit(float(share)) for share in values / spread])
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
                    "whitened", F.get(shares, F.col("place")).alias("explained"), F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their eight main components."""
    return whiten(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
