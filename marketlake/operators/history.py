"""Type 2 history ("SCD2") from ordered observations.

A version is a maximal run of a key's consecutive observations whose tracked columns are
equal, compared null-safely (A, B, A makes three versions). Untracked columns come from the
run's last observation. ``valid_from`` is the run's first observation time, ``valid_to`` the
next version's ``valid_from`` (NULL for the current one), ``row_num`` counts versions from 1.

A merge is the same computation seeded with each batch key's current version: observations
at or before that version's last observation time are ignored, so replaying a batch changes
nothing, and a key absent from the batch keeps its rows untouched.

All windows share the partitioning on the key, so the plan shuffles the observations once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _changed(tracked: list[str], w: Window):
    diffs = [~F.col(c).eqNullSafe(F.lag(c).over(w)) for c in tracked]
    return reduce(lambda a, b: a | b, diffs)


def build_versions(obs: DataFrame, key: str, ts: str, tracked: list[str],
                   seeds: DataFrame | None = None) -> DataFrame:
    """Versions of every key in ``obs``.

    ``obs`` holds one row per key and ``ts``. ``seeds``, when given, holds the current version
    of some keys with the columns of ``obs`` plus ``valid_from`` and ``row_num``; a seed
    continues its version when the next observation's tracked columns are unchanged.
    Returns the columns of ``obs`` plus valid_from, valid_to, is_current, row_num.
    """
    cols = obs.columns
    units = obs.select(*cols,
                       F.lit(None).cast("timestamp").alias("__seed_from"),
                       F.lit(None).cast("int").alias("__seed_num"),
                       F.lit(False).alias("__is_seed"))
    if seeds is not None:
        cut = seeds.select(F.col(key), F.col(ts).alias("__cut"))
        units = (units.join(cut, key, "left")
                 .filter(F.col("__cut").isNull() | (F.col(ts) > F.col("__cut")))
                 .drop("__cut"))
        units = seeds.select(*cols,
                             F.col("valid_from").alias("__seed_from"),
                             F.col("row_num").cast("int").alias("__seed_num"),
                             F.lit(True).alias("__is_seed")).unionByName(units)

    w = Window.partitionBy(key).orderBy(ts)
    first = F.lag(ts).over(w).isNull()
    new_run = F.col("__is_seed") | first | _changed(tracked, w)
    runs = units.withColumn("__new", new_run.cast("int"))
    runs = runs.withColumn("__run", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))

    payload = F.struct(*[F.col(c) for c in cols])
    grouped = runs.groupBy(key, "__run").agg(
        F.min(ts).alias("__first_ts"),
        F.max("__seed_from").alias("__seed_from"),
        F.max("__seed_num").alias("__seed_num"),
        F.max_by(payload, F.col(ts)).alias("__last"),
    )
    wk = Window.partitionBy(key)
    wr = Window.partitionBy(key).orderBy("__run")
    seed_num = F.max("__seed_num").over(wk)
    row_num = F.when(seed_num.isNull(), F.col("__run")).otherwise(seed_num + F.col("__run") - 1)
    valid_from = F.coalesce(F.col("__seed_from"), F.col("__first_ts"))
    versions = grouped.select(
        *[F.col("__last")[c].alias(c) for c in cols],
        valid_from.alias("valid_from"),
        row_num.cast("int").alias("row_num"),
        F.col("__run"),
    )
    versions = versions.withColumn("valid_to", F.lead("valid_from").over(wr)).drop("__run")
    return versions.withColumn("is_current", F.col("valid_to").isNull())


def current_rows(history: DataFrame) -> DataFrame:
    """The current version of every key; a NULL flag is not current."""
    return history.filter(F.col("is_current"))


def surrogate_key(key: str, valid_from: str = "valid_from"):
    """Lower-case hex md5 of '<key>:<microseconds of valid_from>', stable between runs."""
    return F.md5(F.concat_ws(":", F.col(key).cast("string"),
                             F.unix_micros(F.col(valid_from)).cast("string")))


def merge_versions(history: DataFrame, obs: DataFrame, key: str, ts: str,
                   tracked: list[str]) -> DataFrame:
    """Apply a batch of observations to stored history (core columns, no derived ones).

    New keys get fresh histories, changed keys close their current version and open the
    next ``row_num``, unchanged keys refresh untracked columns of their current version, keys
    absent from the batch keep all their rows. Nothing is deleted.
    """
    core = obs.columns
    batch_keys = obs.select(key).distinct()
    current = current_rows(history)
    seeds = current.join(batch_keys, key, "left_semi")
    untouched = history.join(
        seeds.select(key, "valid_from").withColumn("__hit", F.lit(True)),
        [key, "valid_from"], "left").filter(F.col("__hit").isNull()).drop("__hit")
    rebuilt = build_versions(obs, key, ts, tracked,
                             seeds.select(*core, "valid_from", "row_num"))
    keep = core + ["valid_from", "valid_to", "is_current", "row_num"]
    return untouched.select(*keep).unionByName(rebuilt.select(*keep))
