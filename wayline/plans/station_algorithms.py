"""Iterative algorithms on the station graph: ranking, paths, components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.components import strong_components, weak_components
from wayline.operators.graph import Graph
from wayline.operators.pagerank import pagerank, pagerank_until_stable
from wayline.operators.paths import reachable_within, shortest_paths, shortest_paths_between
from wayline.plans.station_graph import sampled_station_graph
from wayline.plans.trips import HUB_STATION, station_graph

# Default endpoints of the station path search.
PATH_FROM = "Harbor Ferry Plaza"
PATH_TO = "University Quad East"
# Iteration cap of the capped strong-component run.
CAPPED_SCC_ITERATIONS = 3


def station_pagerank(spark: SparkSession, data_dir: str, reset: float = 0.15, max_iter: int = 10) -> DataFrame:
    """PageRank of stations over all current trips, fixed number of rounds."""
    return pagerank(station_graph(spark, data_dir), reset, max_iter)


def pagerank_converged(spark: SparkSession, data_dir: str, reset: float = 0.15, tol: float = 1e-9) -> DataFrame:
    """Station PageRank run until no rank moves by more than ``tol``, with the rounds run."""
    ranks, rounds = pagerank_until_stable(station_graph(spark, data_dir), reset, tol)
    return ranks.withColumn("iterations", F.lit(rounds).cast("int"))


def station_bfs_paths(
    spark: SparkSession, data_dir: str, source: str = PATH_FROM, target: str = PATH_TO, max_hops: int = 5
) -> DataFrame:
    """All shortest directed trip paths from ``source`` to ``target`` within ``max_hops``."""
    return shortest_paths(station_graph(spark, data_dir), source, target, max_hops)


def station_condition_paths(
    spark: SparkSession,
    data_dir: str,
    starts: str = "id LIKE 'Harbor%' OR id LIKE 'University%'",
    ends: str = "id LIKE '%  %'",
    trips: str = "user_type = 'Customer'",
    max_hops: int = 5,
) -> DataFrame:
    """The shortest trip paths from a group of stations to another, over trips of one kind.

    The groups are SQL conditions on a station's name ``id``, the kind one on a trip.
    """
    full = station_graph(spark, data_dir, ["user_type"])
    return shortest_paths_between(Graph(full.vertices, full.edges.where(trips)), F.expr(starts), F.expr(ends), max_hops)


def reachable_within_hops(spark: SparkSession, data_dir: str, source: str = HUB_STATION, max_hops: int = 3) -> DataFrame:
    """Stations reachable from ``source`` within ``max_hops`` trips, with the fewest needed."""
    return reachable_within(station_graph(spark, data_dir), source, max_hops)


def sampled_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak components of the 20% trip sample; every station keeps a label."""
    return weak_components(sampled_station_graph(spark, data_dir))


def full_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak components over all trips, with each component's size."""
    labels = weak_components(station_graph(spark, data_dir))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def sampled_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong components of the 20% trip sample, run to convergence."""
    return strong_components(sampled_station_graph(spark, data_dir))


def capped_strong_components(
    spark: SparkSession, data_dir: str, max_iter: int = CAPPED_SCC_ITERATIONS
) -> DataFrame:
    """Strong components of the sample with an iteration cap; unresolved stations stay single."""
    return strong_components(sampled_station_graph(spark, data_dir), max_iter=max_iter)


def strong_component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations per strong component of the 20% trip sample."""
    return sampled_strong_components(spark, data_dir).groupBy("component").agg(F.count("*").alias("count"))
