"""K-means in whole numbers, with a progressive search for the nearest centroid.

Vectors and centroids go through a Walsh-Hadamard transform, which needs only additions and keeps distances but for a fixed
factor. Differences are added up from the coarse coefficients to the fine ones. A partial sum is never more than the
whole distance, so once it exceeds the distance of a centroid that is known in full, that centroid is out. The rest
are followed through all coefficients. All sums are exact, so every run on every cluster gives the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.llm.vectors import finite
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

#: Components up to this size keep squared distances over 64 dimensions within 64 bits.
LARGEST = 1 << 24


def _butterflies(rows: np.ndarray) -> np.ndarray:
    out, half = rows.astype(np.int64), 1
    while half < rows.shape[1]:
        pairs = out.reshape(len(rows), -1, 2, half)
        out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(rows.shape)
        half *= 2
    return out


def _coarse_to_fine(size: int) -> np.ndarray:
    """The places of the coefficients by how often their pattern changes its sign."""
    patterns = _butterflies(np.eye(size, dtype=np.int64))
    return np.argsort((patterns[:, 1:] != patterns[:, :-1]).sum(axis=1), kind="stable")


def coefficients(vectors: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, coarse coefficients first; row lengths are powers of two."""
    return _butterflies(vectors)[:, _coarse_to_fine(vectors.shape[1])]


def from_coefficients(found: np.ndarray) -> np.ndarray:
    """The rows that have these coefficients."""
    natural = np.empty_like(found)
    natural[:, _coarse_to_fine(found.shape[1])] = found
    return _butterflies(natural) // found.shape[1]


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray, first_part: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of the nearest centroid of each row, ties to the smaller number; both in coefficients."""
    n, size = rows.shape
    partial, done, part = np.zeros((n, len(centroids)), np.int64), 0, min(first_part, size)
    left, everyone = np.ones(partial.shape, bool), np.arange(n)
    bound = np.full(n, np.iinfo(np.int64).max)
    while done < size:
        row, number = np.nonzero(left)
        difference = rows[row, done:part] - centroids[number, done:part]
        partial[row, number] += np.einsum("ij,ij->i", difference, difference)
        done, part = part, min(part * 2, size)
        # The leader's whole distance is the bar for all others.
        leader = np.where(left, partial, np.iinfo(np.int64).max).argmin(axis=1)
        rest = rows[:, done:] - centroids[leader, done:]
        bound = np.minimum(bound, partial[everyone, leader] + np.einsum("ij,ij->i", rest, rest))
        left &= partial <= bound[:, None]
    distance = np.where(left, partial, np.iinfo(np.int64).max)
    number = distance.argmin(axis=1)
    return number, distance[everyone, number] // size


def _stored_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _transformed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if len(batch):
            rows = _stored_rows(batch.column("vector"))
            if np.abs(rows).max(initial=0) > LARGEST:
                raise ValueError(f"components beyond {LARGEST} would overflow the sums of squares")
            ends = pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32())
            found = pa.ListArray.from_arrays(ends, pa.array(coefficients(rows).ravel()))
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], ["row", "coefficients"])


def _partial_sums(centroids: np.ndarray):
    """A task's number of vectors and sum of coefficients for each centroid."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(len(centroids), np.int64), np.zeros(centroids.shape, np.int64)
        for batch in batches:
            if len(batch):
                rows = _stored_rows(batch.column(0))
                number, _ = nearest_centroids(rows, centroids)
                for k in np.unique(number):
                    mine = rows[number == k]
                    count[k] += len(mine)
                    total[k] += mine.sum(axis=0)
        yield pa.RecordBatch.from_pydict({"cluster": pa.array(range(len(count)), pa.int32()), "n": pa.array(count), "total": pa.array(total.tolist())})

    return run


def _assigned(centroids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                number, distance = nearest_centroids(_stored_rows(batch.column("coefficients")), centroids)
                yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(number, pa.int64()), pa.array(distance)], ["row", "cluster", "distance"])

    return run


def cluster_vectors(spark: SparkSession, vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3) -> tuple[DataFrame, np.ndarray]:
    """(rows, centroids): every vector's cluster and squared distance from its centroid, and the centroids.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; all have one length, a power of two. The result has each
    input row as a struct ``row``. The first centroids are the vectors with the smallest hashes of ``seed`` and ``vec_id``, so
    repeated rows may give equal ones. In each round, centroids become the rounded-down means of their vectors; one without
    vectors stays. With fewer vectors than ``clusters`` there are fewer centroids, and without any there is no row.

    Only sums for each centroid reach the driver. The transformed vectors are stored once and read in every round.
    """
    folder = new_folder(spark, "centroid-clusters")
    rows = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("row"), "vector")
    (rows.mapInArrow(_transformed, StructType([rows.schema["row"], StructField("coefficients", rows.schema["vector"].dataType)]))
     .write.parquet(folder))
    stored = spark.read.parquet(folder)
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("row.vec_id").cast("string"), F.lit(""))), 256)
    first = stored.select("coefficients", draw.alias("draw")).orderBy("draw", "coefficients").limit(clusters).collect()
    current = np.array([r["coefficients"] for r in first] or np.zeros((0, 1)), np.int64)
    for _ in range(rounds if first else 0):
        sums = (stored.select("coefficients").mapInArrow(_partial_sums(current), "cluster int, n long, total array<long>")
                .groupBy("cluster").agg(F.sum("n"), *[F.sum(F.col("total")[i]) for i in range(current.shape[1])]).collect())
        means = current.copy()
        for cluster, n, *total in sums:
            if n:
                means[cluster] = coefficients(from_coefficients(np.array([total], np.int64)) // n)[0]
        if (means == current).all():
            break
        current = means
    found = stored.mapInArrow(_assigned(current), StructType([stored.schema["row"], StructField("cluster", LongType()), StructField("distance", LongType())]))
    return found, from_coefficients(current)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight clusters of the embeddings with 64 finite components, in steps of 1/1024, and how tight they are."""
    rows = read_table(spark, tables_dir, "embeddings").filter(finite("embedding") & (F.size("embedding") == 64))
    whole = F.transform("embedding", lambda c: F.floor(c.cast("double") * 1024).cast("long"))
    found, centroids = cluster_vectors(spark, rows.select("vec_id", whole.alias("vector")))
    folder = new_folder(spark, "embedding-clusters")
    found.select("row.vec_id", F.col("cluster").cast("int").alias("cluster"), "distance").write.parquet(folder)
    assigned = spark.read.parquet(folder)
    names = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids.tolist())], "cluster int, components string")
    tightness = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(names, "cluster")
    total = tightness.agg(F.sum("cluster_inertia")).scalar()
    # One row for each centroid is broadcast, however many vectors there are.
    return (assigned.join(F.broadcast(tightness), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", total.alias("inertia"), F.sha2("components", 256).alias("centroid_sha256")))
