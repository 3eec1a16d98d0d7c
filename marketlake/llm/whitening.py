"""Whitening of embedding vectors: uncorrelated components of variance one, by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix X that no machine holds. Its factors X = QR come from passes over the rows.
Each pass adds up the small Gram matrix of Q as it stands, factors it (Cholesky) and divides Q by the factor, which
the tasks do by triangular solves on their own rows; nothing but factors is kept. The first Gram matrix is shifted by a little
more than its rounding error, so that badly scaled vectors can be factored, too; the next two passes remove what the
shift leaves. The singular value decomposition of the product of all factors has the principal axes and deviations of X.

This keeps about twice as many digits of small variances as an eigendecomposition of the covariance matrix does.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from marketlake.llm.vectors import finite, matrix
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

#: Directions in which the vectors deviate less than this share of the largest deviation are constant but for rounding.
NOISE = 1e-11


@dataclass
class Whitening:
    """What whitening needs to know about the vectors that it was fitted on."""

    n: int
    sums: list
    #: Unit vectors in columns, by falling variance.
    axes: np.ndarray
    #: Standard deviation along each axis, 0 if there is none.
    deviations: np.ndarray
    #: Share of the total variance on each axis; NaN if there is no variance.
    explained: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return np.array([float(s) / self.n for s in self.sums])


def _divided(rows: np.ndarray, factor: np.ndarray) -> np.ndarray:
    """``rows`` times the inverse of an upper triangular matrix."""
    out = np.empty_like(rows)
    for j in range(len(factor)):
        out[:, j] = (rows[:, j] - out[:, :j] @ factor[:j, j]) / factor[j, j]
    return out


def _gram(vectors: DataFrame, column: str, mean: np.ndarray, factors: list[np.ndarray]) -> np.ndarray:
    """The Gram matrix of the centred vectors after division by all ``factors``."""
    size = len(mean)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = matrix(batch.column(0)) - mean if len(batch) else np.zeros((0, size))
            for factor in factors:
                rows = _divided(rows, factor)
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"place": pa.array(range(size * size), pa.int32()), "part": pa.array(total.ravel())})

    sums = vectors.select(column).mapInArrow(run, "place int, part double").groupBy("place").agg(F.sum("part").alias("part"))
    found = np.zeros(size * size)
    for row in sums.collect():
        found[row["place"]] = row["part"]
    return found.reshape(size, size)


def _upper_factor(gram: np.ndarray, shift: float) -> np.ndarray:
    return np.linalg.cholesky(gram + shift * np.eye(len(gram))).T


def fit_whitening(vectors: DataFrame, column: str, components: int = 8) -> Whitening:
    """Means, principal axes and deviations of a column of vectors of one length, all finite.

    Reads the vectors four times. The driver gets sums only: a number for each pair of dimensions. Vectors that lie in fewer
    dimensions than they have get deviations of 0 for the rest.
    """
    size = vectors.select(F.size(column)).first()[0]
    n, *sums = vectors.agg(F.count(F.lit(1)), *[F.sum(F.col(column)[i]) for i in range(size)]).first()
    fit = Whitening(n, sums, np.eye(size)[:, :components], np.zeros(min(size, components)), np.full(min(size, components), np.nan))
    product, factors = np.eye(size), []
    for step in range(3):
        gram = _gram(vectors, column, fit.mean, factors)
        if not gram.any():
            return fit
        shift = 11 * size * (size + 1) * np.finfo(float).eps * np.trace(gram)
        flat = np.linalg.eigvalsh(gram)[0] <= shift
        if flat and step == 2:
            # Some directions are empty and have no factor; the symmetric root does for them.
            values, turn = np.linalg.eigh(gram)
            factor = (turn * np.sqrt(np.maximum(values, 0))) @ turn.T
        else:
            factor = _upper_factor(gram, shift if flat or step == 0 else 0)
        factors.append(factor)
        product = factor @ product
    _, deviations, axes = np.linalg.svd(product)
    deviations[deviations <= NOISE * deviations[0]] = 0
    variances = deviations ** 2
    axes = axes[:components].T
    # An axis may point either way; its largest entry is made positive.
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(axes.shape[1])])
    return Whitening(n, sums, axes, deviations[:components] / np.sqrt(n), (variances / variances.sum())[:components])


def whiten(vectors: DataFrame, column: str, fit: Whitening) -> DataFrame:
    """Each row as a struct ``row``, and its vector's ``whitened`` components; NULL for those without variance."""
    mean, empty = fit.mean, fit.deviations == 0
    scaled = fit.axes / np.where(empty, 1, fit.deviations)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = (matrix(batch.column(0).field(column)) - mean) @ scaled
                gone = np.broadcast_to(empty, values.shape)
                ends = pa.array(np.arange(len(values) + 1) * len(empty), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(values.ravel(), mask=gone.ravel()))
                yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["row", "whitened"])

    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"))
    return rows.mapInArrow(run, StructType([rows.schema["row"], StructField("whitened", ArrayType(DoubleType()))]))


def identity_error(whitened: DataFrame, column: str, components: int) -> float | None:
    """The largest difference between the covariance matrix of whitened components and the identity; NULL without any."""
    pairs = combinations_with_replacement(range(components), 2)
    entries = [F.abs(F.covar_pop(F.col(column)[i], F.col(column)[j]) - F.lit(float(i == j))) for i, j in pairs]
    return whitened.agg(F.array_max(F.array(*entries))).first()[0]


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 8) -> DataFrame:
    """One row for each embedding and principal component, with how well the whole fits.

    Embeddings are read as whole numbers (1024 to the unit, 100000 for zero), so sums and deviations are exact. NULL vectors and
    those with NULL or non-finite components are left out. Vectors of different lengths are fitted apart. Components without
    variance have a NULL in ``whitened``; a ``deviation`` beyond 64 bits is NULL.
    """
    folder = new_folder(spark, "whitening")
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long") + 100_000)
    read_table(spark, tables_dir, "embeddings").filter(finite("embedding") & (F.size("embedding") > 0)).select("vec_id", whole.alias("x")).write.parquet(f"{folder}/vectors")
    vectors = spark.read.parquet(f"{folder}/vectors")
    result = spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    for length in sorted(r[0] for r in vectors.select(F.size("x")).distinct().collect()):
        mine = vectors.filter(F.size("x") == length)
        fit = fit_whitening(mine, "x", components)
        whiten(mine, "x", fit).write.parquet(f"{folder}/whitened-{length}")
        rows = spark.read.parquet(f"{folder}/whitened-{length}")
        error = identity_error(rows, "whitened", len(fit.deviations))
        apart = F.zip_with("row.x", F.array(*[F.lit(s) for s in fit.sums]), lambda x, s: F.try_subtract(F.try_multiply(F.lit(fit.n), x), s))
        deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
        explained = F.array(*[F.lit(None if np.isnan(e) else float(e)).cast("double") for e in fit.explained])
        each = rows.select("row.vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
        result = result.unionByName(each.select(
            "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.n).cast("long").alias("n"), "deviation", "whitened",
            explained[F.col("place")].alias("explained"), F.lit(error).cast("double").alias("identity_error")))
    return result
