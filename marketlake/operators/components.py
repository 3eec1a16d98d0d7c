"""Connected components of links between nodes.

Two steps alternate until the links stop changing: every node hands its larger neighbours the
smallest node it knows (large star), then hands its smaller neighbours and itself the
smallest of them (small star). Trees flatten as they merge, so the number of rounds grows with
the logarithm of the longest chain, and there is no round limit. The number of links never
grows: no pairs are formed among the members of a group.

Each round is written as Parquet in the shared folder and read back. That cuts the lineage, so
a lost executor costs one round, and gives the planner real sizes instead of estimates that
multiply from round to round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.storage import new_folder


def _stored(spark: SparkSession, df: DataFrame) -> DataFrame:
    folder = new_folder(spark, "components")
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("h")).first()
    return row["n"], row["h"]


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.filter("v > u").join(smallest, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u <> v").distinct())


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(smallest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.select("u", F.col("m").alias("v"))).distinct()


def component_roots(spark: SparkSession, links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, root) for every linked node that is not the smallest of its component.

    ``a`` and ``b`` are the two ends of a link, of any one orderable type. Links with a NULL end
    and links of a node with itself connect nothing. A node without a row is its own root.
    """
    current = _stored(spark, links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v").distinct())
    before = _signature(current)
    while before[0]:
        current = _stored(spark, _small_star(_large_star(current)))
        after = _signature(current)
        if after == before:
            break
        before = after
    return current.select(F.col("u").alias("node"), F.col("v").alias("root"))


def connected_components(spark: SparkSession, nodes: DataFrame, memberships: DataFrame,
                         node_col: str, group_col: str) -> DataFrame:
    """(node, cluster_id) where nodes that share a group are connected, transitively.

    ``cluster_id`` is the smallest node of the component. Each member of a group is linked to
    the group's smallest member only, so a group holding a third of all nodes adds one link
    per member.
    """
    members = memberships.select(node_col, group_col).filter(
        F.col(node_col).isNotNull() & F.col(group_col).isNotNull())
    first = members.groupBy(group_col).agg(F.min(node_col).alias("first_member"))
    roots = component_roots(spark, members.join(first, group_col), node_col, "first_member")
    return (nodes.select(node_col).join(roots.withColumnRenamed("node", node_col), node_col, "left")
            .select(node_col, F.coalesce("root", node_col).alias("cluster_id")))
