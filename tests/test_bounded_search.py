"""Searches that widen step by step give what a full search gives; all rows are made up."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from wayline.operators.components import _with_least, weak_components
from wayline.operators.graph import Graph
from wayline.operators.motifs import quickest_cycles, vehicle_cycles
from wayline.operators.paths import shortest_paths_between


@pytest.mark.parametrize("within", [1, 7, 1000])
def test_quickest_cycles_equal_the_full_search(spark, within):
    rng = random.Random(within)
    # Few different times and stations, so that many durations tie.
    rows = [(i, rng.choice("xy"), rng.choice("abcd"), rng.choice("abcd"), rng.randrange(60)) for i in range(90)]
    legs = spark.createDataFrame(rows, "id long, bike string, src string, dst string, t long")
    every = vehicle_cycles(legs, "bike", "t", ["id"]).withColumn("duration", F.col("ca_t") - F.col("ab_t"))
    key = ["duration", "ab_id", "bc_id", "ca_id"]
    expected = sorted(tuple(row) for row in every.select(key).collect())
    for n in (10, len(expected) + 5):
        found = quickest_cycles(legs, "bike", "t", ["id"], n, within).select(key).collect()
        assert [tuple(row) for row in found] == expected[:n]


def test_no_legs_have_no_cycles(spark):
    legs = spark.createDataFrame([], "id long, bike string, src string, dst string, t long")
    assert quickest_cycles(legs, "bike", "t", ["id"]).collect() == []


def test_paths_between_groups_are_the_shortest_of_all(spark):
    rng = random.Random(9)
    for size in (6, 12):
        edges = [(rng.randrange(10), rng.randrange(10)) for _ in range(size)]
        graph = Graph(spark.range(10), spark.createDataFrame(edges, "src long, dst long"))
        walks = {(start,) for start in (0, 1, 2)}
        for _ in range(4):
            found = {walk for walk in walks if walk[-1] in (7, 8)}
            if found:
                break
            walks = {(*walk, dst) for walk in walks for src, dst in edges if src == walk[-1]}
        paths = shortest_paths_between(graph, F.col("id") < 3, F.col("id").isin(7, 8), 3).collect()
        assert sorted(tuple(row.path) for row in paths) == sorted(found)
        assert all(row.hops == len(row.path) - 1 for row in paths)


def test_vertices_in_both_groups_are_paths(spark):
    graph = Graph(spark.range(5), spark.createDataFrame([(0, 1)], "src long, dst long"))
    paths = shortest_paths_between(graph, F.col("id") > 1, F.col("id") < 4).collect()
    assert sorted((tuple(row.path), row.hops) for row in paths) == [((2,), 0), ((3,), 0)]


def test_a_star_is_one_component(spark):
    hub = "m"
    leaves = [f"{side}{i}" for side in "az" for i in range(3000)]
    edges = spark.createDataFrame([(hub, leaf) for leaf in leaves] + [("q1", "q2")], "src string, dst string")
    vertices = spark.createDataFrame([(v,) for v in [hub, "q1", "q2", *leaves]], "id string")
    labels = weak_components(Graph(vertices, edges))
    assert {(row.component, row.n) for row in labels.groupBy("component").agg(F.count("*").alias("n")).collect()} == {
        ("a0", 6001),
        ("q1", 2),
    }


def test_a_hub_is_spread_over_several_tasks(spark):
    rows = spark.range(9000).select(F.when(F.col("id") < 8000, 0).otherwise(F.col("id")).alias("u"), F.col("id").alias("v"))
    least = rows.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    found = _with_least(rows.repartition(4), least, ["u"], 9000)
    assert found.where(F.col("m") == F.when(F.col("u") == 0, 0).otherwise(F.col("v"))).count() == 9000
    tasks = found.where("u = 0").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) == 4 and max(row["count"] for row in tasks) < 3000
