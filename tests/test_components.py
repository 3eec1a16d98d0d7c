"""Connected components on chains and popular groups made up for the test."""

from __future__ import annotations

import random

import pytest

from marketlake.operators.components import connected_components


@pytest.mark.parametrize("length,shuffled", [(20, False), (100, True), (1000, False), (1000, True)])
def test_a_chain_is_one_component(spark, length, shuffled):
    ids = list(range(length))
    if shuffled:
        random.Random(length).shuffle(ids)
    members = [(ids[i], f"g{i}") for i in range(length)] + [(ids[i + 1], f"g{i}") for i in range(length - 1)]
    frame = spark.createDataFrame(members, "node long, g string")
    rows = connected_components(spark, frame.select("node").distinct(), frame, "node", "g").collect()
    assert sorted((r["node"], r["cluster_id"]) for r in rows) == [(i, 0) for i in range(length)]


def test_popular_group_and_nodes_without_one(spark):
    members = [(i, "popular") for i in range(100, 3100)] + [(5, None), (6, "own"), (3000, "own")]
    frame = spark.createDataFrame(members, "node long, g string")
    rows = connected_components(spark, frame.select("node").distinct(), frame, "node", "g").collect()
    assert {r["node"]: r["cluster_id"] for r in rows} == {**{i: 6 for i in range(100, 3100)}, 5: 5, 6: 6}
