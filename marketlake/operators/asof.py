"""As-of join: to each row the latest observation before (or at) its own moment.

Rows that ask about the same moment of a key are one question, and observations of the same moment are one, so neither bursts nor
copies travel. Questions and observations of a key are put in order within slices of time. What was known when a slice began comes
from a summary with one row for each slice, and only these are ordered over a key's whole time. So a key with very
many observations is as many tasks as it has slices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.functions.timeutil import MICROS_PER_DAY


def as_of_join(rows: DataFrame, observations: DataFrame, keys: list[str], at: str, seen_at: str, values: list[str],
               inclusive: bool = False, slice_micros: int = MICROS_PER_DAY) -> DataFrame:
    """``rows`` with the ``values`` of the latest observation of their keys before ``at``.

    Both sides have the columns ``keys``; ``at`` and ``seen_at`` are timestamps. With ``inclusive``, an observation at the very
    moment counts. Of several observations of one moment, the greatest ``values`` count (compared in their order, NULL lowest).
    Every row stays once: without an earlier observation, and with a NULL key or moment, its values are NULL.
    """
    complete = F.lit(True)
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    asked = (rows.filter(complete & F.col(at).isNotNull()).select(*keys, F.unix_micros(at).alias("__at")).distinct()
             .withColumn("__asks", F.lit(True)))
    known = (observations.filter(complete & F.col(seen_at).isNotNull())
             .groupBy(*keys, F.unix_micros(seen_at).alias("__at")).agg(F.max(F.struct(*values)).alias("__value"))
             .withColumn("__asks", F.lit(False)))
    slices = [*keys, "__slice"]
    moments = (asked.unionByName(known, allowMissingColumns=True)
               .withColumn("__slice", F.floor(F.col("__at") / F.lit(slice_micros))).repartition(*slices))

    order = F.col("__asks") if inclusive else ~F.col("__asks")
    so_far = Window.partitionBy(*slices).orderBy("__at", order).rowsBetween(Window.unboundedPreceding, 0)
    within = moments.withColumn("__value", F.last("__value", ignorenulls=True).over(so_far)).filter("__asks")
    latest = moments.groupBy(*slices).agg(F.max_by("__value", F.when(~F.col("__asks"), F.col("__at"))).alias("__value"))
    earlier = Window.partitionBy(*keys).orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)
    before = latest.select(*slices, F.last("__value", ignorenulls=True).over(earlier).alias("__before"))

    found = within.join(before, slices).select(*keys, "__at", F.coalesce("__value", "__before").alias("__value"))
    return (rows.withColumn("__at", F.unix_micros(at)).join(found, [*keys, "__at"], "left")
            .select(*[F.col(c) for c in rows.columns], *[F.col("__value")[v].alias(v) for v in values]))
