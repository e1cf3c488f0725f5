"""The airport graph: one edge per flown leg, Origin to Dest.

Built from the typed flights (every airport, not only ORD); cancelled legs
make no edge.  The same graph operators as the station graph apply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import graph as g
from wayline.operators.components import strong_components, weak_components
from wayline.operators.pagerank import pagerank
from wayline.operators.paths import shortest_paths
from wayline.plans.flights import load_typed_flights
from wayline.session import materialise
from wayline.sources.tables import read_table


def flown_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed flights that were not cancelled and have both airport codes."""
    typed = load_typed_flights(spark, data_dir)
    return typed.where(
        (F.col("Cancelled") == F.lit(False)) & F.col("Origin").isNotNull() & F.col("Dest").isNotNull()
    )


def airport_graph(spark: SparkSession, data_dir: str, edge_columns: tuple[str, ...] = ()) -> g.Graph:
    """Airports as vertices (any code on an edge), flown legs as edges.

    The edges are parsed from raw text once and written to the shared
    folder, because the iterative jobs read them many times.
    """
    legs = flown_legs(spark, data_dir)
    edges = materialise(legs.select(F.col("Origin").alias("src"), F.col("Dest").alias("dst"), *edge_columns), "airport-edges")
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    return g.Graph(vertices, edges)


def airport_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures and arrivals per airport and their ratio (NULL without departures)."""
    d = g.degrees(airport_graph(spark, data_dir).edges)
    return d.select(
        "id",
        "inDegree",
        "outDegree",
        F.when(F.col("outDegree") > 0, F.col("inDegree").cast("double") / F.col("outDegree")).alias("degreeRatio"),
    )


def airport_pagerank(spark: SparkSession, data_dir: str, reset: float = 0.15, max_iter: int = 10) -> DataFrame:
    """PageRank of airports with the directory name attached."""
    ranks = pagerank(airport_graph(spark, data_dir), reset, max_iter)
    names = read_table(spark, data_dir, "airports").select(F.col("iata").alias("id"), F.col("airport").alias("name"))
    return ranks.join(names, "id", "left").select("id", "name", "pagerank")


def airport_weak_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weak components of each year's airport graph, computed together keyed by year."""
    graph = airport_graph(spark, data_dir, ("Year",))
    edges = graph.edges
    vertices = (
        edges.select("Year", F.explode(F.array("src", "dst")).alias("id")).distinct()
    )
    return weak_components(g.Graph(vertices, edges), keys=("Year",))


def airport_strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strong components of the airport graph over both years, with sizes."""
    labels = strong_components(airport_graph(spark, data_dir))
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("id", "component", "size")


def busiest_origin(edges: DataFrame) -> DataFrame:
    """One row: the origin with most departures, ties to the smaller code."""
    return edges.groupBy("src").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "src").limit(1)


def airport_bfs_routes(
    spark: SparkSession, data_dir: str, source: str | None = None, target: str = "ORD", max_hops: int = 5
) -> DataFrame:
    """Every fewest-leg routing from ``source`` to ``target`` within ``max_hops`` legs.

    Without ``source`` the busiest origin airport is used.
    """
    graph = airport_graph(spark, data_dir)
    if source is None:
        top = busiest_origin(graph.edges).first()
        if top is None:
            return spark.createDataFrame([], "path array<string>, hops int")
        source = top["src"]
    return shortest_paths(graph, source, target, max_hops)
