"""Property graphs as a pair of DataFrames, plus single-pass graph operators.

A graph is ``vertices(id, ...)`` and ``edges(src, dst, ...)``.  Edges are
directed; parallel edges and self-loops are kept, one per source record.
Nothing here iterates: every operator is one aggregate or join that Spark
plans with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Graph:
    """A directed multigraph: ``vertices`` has ``id``; ``edges`` has ``src`` and ``dst``."""

    vertices: DataFrame
    edges: DataFrame

    def subgraph(self, edge_predicate: Column | str) -> "Graph":
        """Keep the edges matching ``edge_predicate`` and every vertex."""
        return Graph(self.vertices, self.edges.where(edge_predicate))


def endpoint_vertices(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Distinct non-null values of two endpoint columns as ``id``, with role flags.

    ``is_start`` / ``is_end`` tell whether the name occurs in ``src_col`` /
    ``dst_col``.  One aggregate over the union of both columns.
    """
    both = df.select(
        F.explode(
            F.array(
                F.struct(F.col(src_col).alias("id"), F.lit(True).alias("s"), F.lit(False).alias("e")),
                F.struct(F.col(dst_col).alias("id"), F.lit(False).alias("s"), F.lit(True).alias("e")),
            )
        ).alias("v")
    ).select("v.*")
    return (
        both.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.max("s").alias("is_start"), F.max("e").alias("is_end"))
    )


def build_graph(
    df: DataFrame,
    src_col: str,
    dst_col: str,
    edge_columns: Sequence[str] = (),
) -> Graph:
    """Turn records into a graph: one edge per record with both endpoints set.

    Vertices are every non-null endpoint value, including those of records
    whose other endpoint is missing.  ``edge_columns`` travel with each edge.
    """
    vertices = endpoint_vertices(df, src_col, dst_col).select("id")
    edges = df.where(F.col(src_col).isNotNull() & F.col(dst_col).isNotNull()).select(
        F.col(src_col).alias("src"), F.col(dst_col).alias("dst"), *edge_columns
    )
    return Graph(vertices, edges)


def in_degrees(edges: DataFrame) -> DataFrame:
    """``(id, inDegree)``: edges ending at each vertex; vertices with none are absent."""
    return edges.groupBy(F.col("dst").alias("id")).agg(F.count("*").cast("int").alias("inDegree"))


def out_degrees(edges: DataFrame) -> DataFrame:
    """``(id, outDegree)``: edges leaving each vertex; vertices with none are absent."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.count("*").cast("int").alias("outDegree"))


def degrees(edges: DataFrame) -> DataFrame:
    """``(id, inDegree, outDegree)`` in one aggregate, zero where a side has no edges.

    Each edge contributes one row per endpoint, so the aggregate is a single
    shuffle with map-side partial counts however hot a vertex is.
    """
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("dst").alias("id"), F.lit(1).alias("i"), F.lit(0).alias("o")),
                F.struct(F.col("src").alias("id"), F.lit(0).alias("i"), F.lit(1).alias("o")),
            )
        ).alias("d")
    ).select("d.*")
    return ends.groupBy("id").agg(
        F.sum("i").cast("bigint").alias("inDegree"), F.sum("o").cast("bigint").alias("outDegree")
    )


def degree_ratio(edges: DataFrame) -> DataFrame:
    """``(id, inDegree, outDegree, degreeRatio)`` for vertices with both degrees positive."""
    d = degrees(edges).where("inDegree > 0 AND outDegree > 0")
    return d.select(
        "id",
        F.col("inDegree").cast("int").alias("inDegree"),
        F.col("outDegree").cast("int").alias("outDegree"),
        (F.col("inDegree").cast("double") / F.col("outDegree").cast("double")).alias("degreeRatio"),
    )


def route_counts(edges: DataFrame) -> DataFrame:
    """``(src, dst, count)``: parallel edges collapsed into a count per route."""
    return edges.groupBy("src", "dst").agg(F.count("*").alias("count"))


def top_routes(edges: DataFrame, n: int = 10, station: str | None = None) -> DataFrame:
    """The ``n`` busiest routes, optionally only those touching ``station``.

    Ties go to the smaller ``src``, then ``dst``, so the answer is unique.
    Spark plans the sort and limit as one top-k (``TakeOrderedAndProject``).
    """
    if station is not None:
        edges = edges.where((F.col("src") == station) | (F.col("dst") == station))
    return route_counts(edges).orderBy(F.desc("count"), "src", "dst").limit(n)


def route_reciprocity(edges: DataFrame) -> DataFrame:
    """Per unordered pair {a, b}, a < b, the edge counts in each direction.

    Self-loops are ignored.  Edges are first collapsed per directed route,
    so the pairing aggregate sees at most one row per route.
    """
    routes = route_counts(edges.where(F.col("src") != F.col("dst")))
    oriented = routes.select(
        F.least("src", "dst").alias("a"),
        F.greatest("src", "dst").alias("b"),
        F.when(F.col("src") < F.col("dst"), F.col("count")).otherwise(0).alias("ab"),
        F.when(F.col("src") > F.col("dst"), F.col("count")).otherwise(0).alias("ba"),
    )
    return oriented.groupBy("a", "b").agg(
        F.sum("ab").cast("bigint").alias("a_to_b"), F.sum("ba").cast("bigint").alias("b_to_a")
    )


def degree_histogram(graph: Graph) -> DataFrame:
    """``(degree, stations)``: how many vertices have each total degree.

    A self-loop adds two; vertices without edges have degree 0.
    """
    d = degrees(graph.edges).select("id", (F.col("inDegree") + F.col("outDegree")).alias("degree"))
    per_vertex = graph.vertices.join(d, "id", "left").select(
        F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree")
    )
    return per_vertex.groupBy("degree").agg(F.count("*").alias("stations"))


def graph_summary(graph: Graph) -> DataFrame:
    """One row: vertex count, edge count and self-loop count."""
    v = graph.vertices.agg(F.count("*").alias("vertices"))
    e = graph.edges.agg(
        F.count("*").alias("edges"),
        F.count(F.when(F.col("src") == F.col("dst"), 1)).alias("self_loops"),
    )
    return v.crossJoin(e)
