"""Mixing sources to target weights by Sainte-Laguë apportionment.

Every source gets a target in words. Each source's documents are dealt to shards at random, and a
shard's documents, in seeded order, form one stream that is cut into blocks of equal length. The
source's target is a number of blocks; its shards share them out by highest quotients, as seats are
shared among parties: the next block goes to the shard with the largest size / (2 * blocks + 1). The
shard then takes the first blocks of its stream, and begins anew when the stream is used up.

All steps but the streams work on one row per source or shard. A hot source has more shards, not
longer ones.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

#: Weights of the sources in the order of their names, again and again.
WEIGHTS = (5, 2, 1)
#: A target is at most this many times its source's size.
MOST_REPEATS = 3


def word_count(text: str | Column) -> Column:
    """Words between white space (space and the control characters 9 to 13); NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to rows (source, source_size), one per source: its share of the sum of all sizes.

    Shares follow the weights. A source reaches its limit of ``most_repeats`` times its size the sooner, the
    smaller its size for its weight; in that order, running sums tell which sources stay at the
    limit and how much is left for each unit of weight of the others.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    tightest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    everything = tightest.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limit = F.col("source_size") * most_repeats
    weighted = sources.withColumn("weight", F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")).cast("double"))
    per_weight = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0)))
                  / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    # The first source under its limit sets the level for itself and all after it.
    level = F.first(F.when(F.col("weight") * F.col("per_weight") <= limit, F.col("per_weight")), ignorenulls=True)
    return (weighted.withColumn("per_weight", per_weight).withColumn("level", level.over(everything))
            .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("weight") * F.col("level"), limit.cast("double"))))
            .drop("weight", "per_weight", "level"))


def highest_quotients(sizes: np.ndarray, seats: int) -> np.ndarray:
    """How many of ``seats`` each party gets by Sainte-Laguë; ties go to the earlier party.

    Seats that a slightly too large divisor hands out are all among the first ``seats`` by quotient, so
    only about one seat per party is left to be handed out one by one.
    """
    given = np.zeros(len(sizes), np.int64)
    if not len(sizes) or sizes.sum() <= 0:
        return given
    safe = seats - len(sizes) / 2 - 1
    if safe > 0:
        given = np.floor(sizes / sizes.sum() * safe + 0.5).astype(np.int64)
    quotients = [(-size / (2 * n + 1), i) for i, (size, n) in enumerate(zip(sizes.tolist(), given.tolist()))]
    heapq.heapify(quotients)
    for _ in range(seats - int(given.sum())):
        i = quotients[0][1]
        given[i] += 1
        heapq.heapreplace(quotients, (-sizes[i] / (2 * given[i] + 1), i))
    return given


def _with_quotas(parties: DataFrame, within: list[str], size: str, seats: str, order: str, name: str) -> DataFrame:
    """Add column ``name``: the seats of each group, shared among its rows by highest quotients."""
    def share(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(order, na_position="last", ignore_index=True)
        return rows.assign(**{name: highest_quotients(rows[size].to_numpy(float), int(rows[seats].iloc[0]))})

    schema = StructType([*parties.schema.fields, StructField(name, LongType())])
    return parties.groupBy(*within).applyInPandas(share, schema)


def mixed(spark: SparkSession, docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
          blocks: int = 1 << 24, seed: int = 17) -> DataFrame:
    """One row per document: doc_id, text_hash, source, size, source_size, target and ``taken``.

    ``taken`` is the number of the document's words in the mix, repeats counted. It is a multiple of
    ``size`` but for the document at which a shard's quota ends; that one is taken in part. The mix has about
    ``blocks`` blocks of equal length, of a word at least, and each source's sum of ``taken`` is within a
    block of its target. No document is taken more often than ``most_repeats`` times. The same rows and
    seed give the same mix.

    A NULL text has size 0; documents of size 0 take part with 0 words. A NULL source is a source of its
    own, the last by name. Rows that repeat an id and a text are documents of their own. Columns other
    than ``doc_id``, ``text`` and ``source`` are not read.
    """
    folder = new_folder(spark, "mixing")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sized = stored(docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "source", word_count("text").alias("size")), "sizes")
    targets = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats)
    everything = Window.partitionBy(F.lit(0))
    total = F.sum("source_size").over(everything)
    targets = (targets.withColumn("block", F.greatest(F.lit(1), F.floor(total / blocks)))
               .withColumn("all_blocks", F.round(F.sum("target").over(everything) / F.col("block")).cast("long"))
               # Shards and the words in each grow alike, with the root of the input.
               .withColumn("shards", F.ceil(F.col("source_size") / (60 * F.sqrt(total) + 1)) + 1))
    targets = stored(_with_quotas(targets, [], "target", "all_blocks", "source", "source_blocks"), "targets")

    named = targets.withColumnRenamed("source", "name")
    dealt = (sized.join(named, F.col("source").eqNullSafe(F.col("name")))
             .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_hash"))
             .withColumn("shard", F.pmod(F.xxhash64("draw"), "shards")))
    shards = dealt.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    quotas = _with_quotas(shards, ["source"], "shard_size", "source_blocks", "shard", "quota").select(
        F.col("source").alias("name"), F.col("shard").alias("nr"), "shard_size", "quota")
    stream = Window.partitionBy("source", "shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    words = F.least(F.col("quota") * F.col("block"), F.col("shard_size") * most_repeats)
    passes = F.coalesce(F.floor(words / F.nullif("shard_size", F.lit(0))), F.lit(0))
    rest = words - passes * F.col("shard_size") - F.coalesce(F.sum("size").over(stream), F.lit(0))
    return (dealt.drop("name").join(quotas, F.col("source").eqNullSafe(F.col("name")) & (F.col("shard") == F.col("nr")))
            .withColumn("taken", (passes * F.col("size") + F.greatest(F.lit(0), F.least(rest, "size"))).cast("long"))
            .select("doc_id", "text_hash", "source", "size", "source_size", "target", "taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it.

    Documents stay whole: one that a quota takes in part counts if at least half of it is taken.
    """
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    # Equal rows share their repeats: rows of one id and text are summed up, then dealt to one of them.
    wanted = (mixed(spark, docs, **options).filter("taken > 0").withColumn("times", times)
              .groupBy("doc_id", "text_hash").agg(F.collect_list("times").alias("times")))
    wanted = wanted.select(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_text"), "times")
    whole = docs.select(F.struct("*").alias("whole"))
    same = F.col("whole.doc_id").eqNullSafe(F.col("wanted_id")) & (F.xxhash64("whole.text") == F.col("wanted_text"))
    copies = Window.partitionBy("wanted_id", "wanted_text").orderBy("wanted_id")
    return (whole.join(wanted, same).withColumn("nr", F.row_number().over(copies))
            .withColumn("times", F.get("times", F.col("nr") - 1)).filter("times > 0")
            .withColumn("time", F.explode(F.sequence(F.lit(1), "times"))).select("whole.*"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all documents takes."""
    return mixed(spark, read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
