"""Near-duplicate embeddings: cells of spherical k-means, compared block by block.

Equal vectors are one vector with a number of copies. Each vector belongs to the cell of the nearest
centre, and a cell's vectors are dealt to blocks of bounded size, so a crowded cell is many tasks. Two
blocks are compared by a matrix product if the angles between and within their cells allow a link at
all. That test never loses a link; how much it saves depends on how far apart the cells lie.

A comparison returns one row per linked vector: how many vectors it is linked with, and the smallest
vector of its group within the two blocks. That keeps the result in proportion to the vectors, however
dense a group is, and is enough for the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.vectors import matrix, sample_matrix, usable
from marketlake.operators.components import component_roots
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

_BLOCK = 8192
_CELLS = 256


def spherical_k_means(unit: np.ndarray, cells: int, rounds: int = 12, seed: int = 1) -> np.ndarray:
    """Centres of unit length that maximise the cosine of each vector with its nearest centre."""
    centres = unit[np.random.default_rng(seed).choice(len(unit), min(cells, len(unit)), replace=False)]
    for _ in range(rounds):
        nearest = np.argmax(unit @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def _assigned(centres: np.ndarray):
    def run(batches):
        for batch in batches:
            vectors = matrix(batch.column("embedding"))
            if len(vectors):
                cosine = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ centres.T
                nearest = np.argmax(cosine, axis=1)
                angle = np.arccos(np.clip(cosine[np.arange(len(nearest)), nearest], -1, 1))
                yield batch.append_column("cell", pa.array(nearest.astype(np.int32))).append_column("angle", pa.array(angle))

    return run


def _joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest row that each row can reach, once rows ``a`` are linked with rows ``b``, too."""
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low < high
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]


def _compared(least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        vectors, copies = matrix(table["embedding"]), table["copies"].to_numpy().astype(np.float64)
        side = table["block"].to_numpy()
        ours, theirs = np.flatnonzero(side == side.min()), np.flatnonzero(side == side.max())
        length = np.linalg.norm(vectors, axis=1)
        single = (vectors / length[:, None]).astype(np.float32)
        others = np.ascontiguousarray(single[theirs].T)
        links, root = np.zeros(len(vectors)), np.arange(len(vectors))
        for i in range(0, len(ours), 512):
            about = (single[ours[i:i + 512]] @ others).ravel()
            found = np.flatnonzero(about >= least - 1e-5)
            a, b = ours[i + found // len(theirs)], theirs[found % len(theirs)]
            linked, close = a != b, np.flatnonzero(about[found] < least + 1e-5)
            p, q = a[close], b[close]
            linked[close] &= (vectors[p] * vectors[q]).sum(axis=1) / (length[p] * length[q]) >= least
            a, b = a[linked], b[linked]
            links += np.bincount(a, copies[b], len(links))
            if side.min() != side.max():  # a block that meets itself has each link in both directions
                links += np.bincount(b, copies[a], len(links))
            root = _joined(root, a, b)
        found = np.flatnonzero(links)
        return pa.table({"key": table["key"].take(pa.array(found)), "root": table["key"].take(pa.array(root[found])),
                         "links": pa.array(links[found].astype(np.int64))})

    return run


def duplicate_vectors(spark: SparkSession, rows: DataFrame, cosine: float = 0.9, sample_rows: int = 20_000) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row.

    Vectors are linked if their cosine is ``cosine`` or more, in double precision. ``n_links`` counts the other rows
    linked directly, ``component_id`` is the smallest vec_id of all rows that links lead to, and ``kept`` marks
    the row with that vec_id. Cell centres are fitted on up to ``sample_rows`` vectors; every vector is compared.

    Vectors that are NULL, zero or hold NULL or non-finite components link with nothing, and neither do vectors of
    different lengths with each other. Such a row's component is its own vec_id. Rows that repeat a vec_id are rows
    of their own. Columns other than ``vec_id`` and ``embedding`` are not read.
    """
    folder = new_folder(spark, "vectors")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    hashes = [F.xxhash64(F.lit(salt), "embedding").cast("string") for salt in (1, 2)]
    keyed = rows.select("vec_id", "embedding", F.when(usable("embedding"), F.concat_ws("_", *hashes)).alias("key"))
    distinct = stored(keyed.filter("key is not null").groupBy("key").agg(
        F.first("embedding").alias("embedding"), F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn("length", F.size("embedding")), "distinct")
    links = None
    for length, count in sorted(tuple(r) for r in distinct.groupBy("length").count().collect()):
        same = distinct.filter(F.col("length") == length)
        sample = sample_matrix(same, "embedding", sample_rows)
        unit = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        centres = spherical_k_means(unit, min(_CELLS, -(-count // _BLOCK)))
        schema = f"key string, embedding {same.schema['embedding'].dataType.simpleString()}, copies long, cell int, angle double"
        placed = stored(same.select("key", "embedding", "copies").mapInArrow(_assigned(centres), schema), f"placed-{length}")
        cells = {r["cell"]: r for r in placed.groupBy("cell").agg(F.max("angle").alias("radius"), F.count(F.lit(1)).alias("n")).collect()}
        blocks = {cell: -(-r["n"] // _BLOCK) for cell, r in cells.items()}
        between, reach = np.arccos(np.clip(centres @ centres.T, -1, 1)), np.arccos(cosine) + 1e-9
        near = [(a, b, blocks[a], blocks[b]) for a in cells for b in cells
                if a == b or a > b and between[a, b] <= cells[a]["radius"] + cells[b]["radius"] + reach]
        # Pairs of cells are bounded by the number of centres. Their blocks grow with the vectors, so these are paired by Spark.
        pairs = (spark.createDataFrame(near, "a int, b int, blocks_a int, blocks_b int")
                 .select("a", "b", "blocks_b", F.explode(F.sequence(F.lit(0), F.col("blocks_a") - 1)).alias("i"))
                 .select("a", "i", "b", F.explode(F.sequence(F.lit(0), F.col("blocks_b") - 1)).alias("j")).filter("a <> b OR i >= j"))
        sides = F.array_distinct(F.array(F.struct(F.col("a").alias("cell"), F.col("i").alias("nr")), F.struct(F.col("b").alias("cell"), F.col("j").alias("nr"))))
        visits = pairs.select("a", "i", "b", "j", F.posexplode(sides).alias("block", "side")).select("a", "i", "b", "j", "block", "side.*")
        sizes = spark.createDataFrame([*blocks.items()], "cell int, blocks int")
        dealt = placed.join(sizes, "cell").withColumn("nr", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int")).join(visits, ["cell", "nr"])
        found = (dealt.select("a", "i", "b", "j", "block", "key", "embedding", "copies").groupBy("a", "i", "b", "j")
                 .applyInArrow(_compared(cosine), "key string, root string, links long"))
        links = found if links is None else links.unionByName(found)
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = stored(links, "links")
    roots = component_roots(spark, links, "key", "root").withColumnsRenamed({"node": "key", "root": "group"})
    totals = links.groupBy("key").agg(F.sum("links").alias("links"))
    grouped = stored(distinct.select("key", "copies", "first_id").join(roots, "key", "left").join(totals, "key", "left")
                     .select("key", F.coalesce("group", "key").alias("group"), "first_id",
                             (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "grouped")
    components = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return keyed.select("vec_id", "key").join(grouped.join(components, "group").select("key", "n_links", "component_id"), "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.col("vec_id").eqNullSafe(F.coalesce("component_id", "vec_id")).alias("kept"))


def embedding_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings."""
    return duplicate_vectors(spark, read_table(spark, tables_dir, "embeddings"))
