"""Nearest neighbours by inner product, with multi-index hashing.

Vectors become binary codes: the signs after rotations learned so that few signs change within a
neighbourhood (iterative quantisation). The index is cut into blocks of bounded size. In each block the codes
are split into substrings and listed by the value of each substring. If two codes differ in at most r bits, then
in one of m substrings they differ in at most r / m, so looking up all values that near finds every code within
the radius. Those are ranked by their real inner products.

Each block of queries visits each block of the index, and returns only its best few; a row's best
of all blocks are its neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.vectors import matrix, sample_matrix, usable
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

_INDEX_BLOCK, _QUERY_BLOCK = 16_384, 2_048
_BITS = np.array([bin(i).count("1") for i in range(256)], np.uint8)


def learn_rotations(sample: np.ndarray, rotations: int, rounds: int = 25, seed: int = 1) -> np.ndarray:
    """Rotations side by side, each turned until the signs of the sample's coordinates lie close to them."""
    draw, size, found = np.random.default_rng(seed), sample.shape[1], []
    for _ in range(rotations):
        turn = np.linalg.qr(draw.normal(size=(size, size)))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(np.sign(sample @ turn).T @ sample)
            turn = (left @ right).T
        found.append(turn)
    return np.hstack(found)


def codes(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Binary codes, eight bits to a number; each number is a substring of the index."""
    return np.packbits(vectors @ rotations > 0, axis=1)


class CodeIndex:
    """Codes listed by the value of each of their 8-bit substrings."""

    def __init__(self, found: np.ndarray):
        self.codes = found
        self.order = np.argsort(found, axis=0, kind="stable").T
        self.first = np.array([np.searchsorted(column[order], np.arange(257)) for column, order in zip(found.T, self.order)])

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs from ``code`` in at most ``radius`` bits."""
        marked = np.zeros(len(self.codes), bool)
        near = np.flatnonzero(_BITS <= radius // len(code))
        for part, order, first in zip(code, self.order, self.first):
            values = near ^ part
            starts, counts = first[values], first[values + 1] - first[values]
            ends = np.cumsum(counts)
            marked[order[np.arange(ends[-1]) + np.repeat(starts - ends + counts, counts)]] = True
        rows = np.flatnonzero(marked)
        return rows[_BITS[self.codes[rows] ^ code].sum(axis=1, dtype=np.int64) <= radius]


def _searched(rotations: np.ndarray, radius: float, neighbours: int, longest: float):
    def run(table: pa.Table) -> pa.Table:
        vectors, ids, query = matrix(table["embedding"]), table["vec_id"].to_numpy(), table["query"].to_numpy(zero_copy_only=False)
        # One more coordinate makes all indexed vectors equally long, so the largest inner product is the smallest angle.
        extra = np.where(query, 0, np.sqrt(np.maximum(0, longest ** 2 - (vectors ** 2).sum(axis=1))))
        found = codes(np.column_stack([vectors, extra]), rotations)
        rows = np.flatnonzero(~query)
        rows = rows[np.argsort(ids[rows], kind="stable")]
        index, indexed, index_ids = CodeIndex(found[rows]), vectors[rows], ids[rows]
        out = []
        for q in np.flatnonzero(query):
            reach = int(radius * found.shape[1] * 8)
            while True:
                near = index.within(found[q], reach)
                near = near[index_ids[near] != ids[q]]
                if len(near) >= neighbours or reach >= found.shape[1] * 8:
                    break
                reach += found.shape[1]
            score = indexed[near] @ vectors[q]
            if len(near) > neighbours:
                near = near[score >= np.partition(score, -neighbours)[-neighbours] - 1e-9]
            score = (indexed[near] * vectors[q]).sum(axis=1)
            best = np.lexsort((index_ids[near], -score))[:neighbours]
            out.append((np.full(len(best), q), index_ids[near[best]], score[best]))
        at, near_ids, score = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in zip(*out)) if out else [np.zeros(0, np.int64)] * 3
        return pa.table({"query_row": table["row"].take(pa.array(at)), "query_id": pa.array(ids[at]), "vec_id": pa.array(near_ids),
                         "score": pa.array(score.astype(np.float64))})

    return run


def nearest_neighbours(spark: SparkSession, queries: DataFrame, rows: DataFrame, neighbours: int = 20, rotations: int = 2,
                       radius: float = 0.46, sample_rows: int = 10_000) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the rows with the largest inner products, ties to smaller ids.

    ``radius`` is the share of a code's bits in which a neighbour may differ. With fewer than ``neighbours`` rows
    within it, it grows until there are enough or all rows are in. The rotations are learned on up to
    ``sample_rows`` rows; every row is indexed.

    A row is no neighbour of a query with its vec_id. Vectors that are NULL, zero or hold NULL or non-finite
    components take no part, nor do rows without a vec_id or of another length than the most common one. Rows that
    repeat a vec_id and vector are one row. Columns other than ``vec_id`` and ``embedding`` are not read.
    """
    folder = new_folder(spark, "vector-search")

    def taking_part(df: DataFrame) -> DataFrame:
        return df.filter(usable("embedding") & F.col("vec_id").isNotNull()).select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))

    lengths = taking_part(rows).groupBy(F.size("embedding").alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda a, x: a + x * x)).alias("longest"))
    common = lengths.orderBy(F.desc("n"), "length").first()
    if common is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    of_length = F.size("embedding") == common["length"]
    longest = float(np.sqrt(common["longest"]))
    sample = sample_matrix(taking_part(rows).filter(of_length), "embedding", sample_rows)
    turned = learn_rotations(np.column_stack([sample, np.sqrt(np.maximum(0, longest ** 2 - (sample ** 2).sum(axis=1)))]), rotations)
    turned = turned[:, :turned.shape[1] // 8 * 8]

    asked = taking_part(queries).filter(of_length).distinct().withColumn("row", F.monotonically_increasing_id())
    asked.write.parquet(f"{folder}/queries")
    asked = spark.read.parquet(f"{folder}/queries")
    index_blocks, query_blocks = -(-common["n"] // _INDEX_BLOCK), max(1, -(-asked.count() // _QUERY_BLOCK))

    def visiting(df: DataFrame, query: bool, own: int, others: int) -> DataFrame:
        names = ["query_block", "index_block"] if query else ["index_block", "query_block"]
        return (df.withColumn(names[0], F.pmod(F.xxhash64("vec_id"), F.lit(own)))
                .withColumn(names[1], F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .select("query_block", "index_block", F.lit(query).alias("query"), "row", "vec_id", "embedding"))

    indexed = taking_part(rows).filter(of_length).distinct().withColumn("row", F.lit(None).cast("long"))
    both = visiting(asked, True, query_blocks, index_blocks).unionByName(visiting(indexed, False, index_blocks, query_blocks))
    found = both.groupBy("query_block", "index_block").applyInArrow(_searched(turned, radius, neighbours, longest), "query_row long, query_id long, vec_id long, score double")
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding."""
    rows = read_table(spark, tables_dir, "embeddings")
    return nearest_neighbours(spark, rows.filter("vec_id % 20 = 0"), rows)
