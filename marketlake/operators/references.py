"""Referential integrity: do the ids in one table exist in another?

All references are checked together. Their values are stacked and counted, which leaves one row for each distinct value however many rows
hold it, and one join with the stacked keys of all referred tables tells which exist.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass
class Reference:
    """A column whose values should be keys of some kind.

    ``key`` turns a value into the key that it means, as text, and gives NULL for a value that means none.
    """

    table: str
    column: str
    kind: str
    key: Column


def _stacked(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def checked_values(tables: dict[str, DataFrame], references: list[Reference], keys: dict[str, Column], owners: dict[str, str]) -> DataFrame:
    """(table_name, column_name, value, rows, orphan): every distinct value of every reference.

    ``keys`` has the key column of each kind, as text, and ``owners`` the table that it is in. NULL is no orphan.
    """
    values = _stacked([tables[r.table].select(F.lit(r.table).alias("table_name"), F.lit(r.column).alias("column_name"), F.lit(r.kind).alias("kind"),
                                              F.col(r.column).cast("string").alias("value"), r.key.alias("key")) for r in references])
    counted = values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("rows"))
    known = _stacked([tables[owners[kind]].select(F.lit(kind).alias("kind"), key.alias("key")) for kind, key in keys.items()])
    known = known.filter("key IS NOT NULL").distinct().withColumn("exists", F.lit(True))
    orphan = F.col("value").isNotNull() & F.col("exists").isNull()
    return counted.join(known, ["kind", "key"], "left").select("table_name", "column_name", "value", "rows", orphan.alias("orphan"))


def write_orphans(checked: DataFrame, references: list[Reference], folder: str) -> DataFrame:
    """Write the orphan values to ``folder`` and return the report: one row for each reference, from counts taken during the write."""
    seen, measures = Observation("references"), []
    for i, r in enumerate(references):
        mine = (F.col("table_name") == r.table) & (F.col("column_name") == r.column)
        rows, orphan = F.when(mine, F.col("rows")), mine & F.col("orphan")
        measures += [F.sum(rows).alias(f"total_{i}"), F.sum(F.when(F.col("value").isNull(), rows)).alias(f"null_{i}"),
                     F.sum(F.when(orphan, F.col("rows"))).alias(f"orphan_{i}"), F.count_if(orphan).alias(f"keys_{i}")]
    checked.observe(seen, *measures).filter("orphan").drop("orphan").write.parquet(folder)
    counts = seen.get
    report = [(r.table, r.column, *[int(counts[f"{name}_{i}"] or 0) for name in ("total", "null", "orphan", "keys")])
              for i, r in enumerate(references)]
    return checked.sparkSession.createDataFrame(
        report, "table_name string, column_name string, total_rows long, null_rows long, orphan_rows long, orphan_keys long")
