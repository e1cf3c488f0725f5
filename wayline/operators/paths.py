"""Breadth-first search over DataFrames.

The search advances a frontier of vertices, not of paths: each level joins
the frontier with the distinct routes and drops vertices already seen, and
records every vertex's depth.  Once the target is reached at depth h, the
shortest paths are rebuilt backwards from the target, stepping only to
vertices of depth one less, so only paths that belong to the answer are
ever materialised.  One small job per level decides whether to stop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.graph import Graph
from wayline.session import cut_lineage


def _routes(graph: Graph) -> DataFrame:
    """Distinct directed routes without self-loops (a loop never shortens a path)."""
    return graph.edges.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()


def _levels(
    graph: Graph, routes: DataFrame, starts: Column, max_hops: int, ends: Column | None = None
) -> tuple[DataFrame, int | None]:
    """Vertices reachable from any vertex meeting ``starts`` within ``max_hops``, with their depth.

    With ``ends`` the search stops at the first depth with a vertex that meets it and
    returns that depth; the level table then holds depths up to it.
    """
    hit = F.lit(False) if ends is None else ends
    seen = cut_lineage(graph.vertices.where(starts).select("id", F.lit(0).alias("depth")))
    frontier = seen
    for depth in range(max_hops + 1):
        if depth:
            frontier = cut_lineage(
                frontier.join(routes, frontier["id"] == routes["src"])
                .select(F.col("dst").alias("id"))
                .distinct()
                .join(seen, "id", "left_anti")
                .withColumn("depth", F.lit(depth))
            )
            seen = cut_lineage(seen.unionByName(frontier))
        stats = frontier.agg(F.count("*").alias("n"), F.bool_or(hit).alias("hit")).first()
        if stats["hit"]:
            return seen, depth
        if stats["n"] == 0:
            break
    return seen, None


def reachable_within(graph: Graph, source: str, max_hops: int) -> DataFrame:
    """``(id, hops)``: every vertex reachable from ``source`` in at most ``max_hops`` edges."""
    seen, _ = _levels(graph, cut_lineage(_routes(graph)), F.col("id") == source, max_hops)
    return seen.select("id", F.col("depth").cast("int").alias("hops"))


def shortest_paths(graph: Graph, source: str, target: str, max_hops: int = 5) -> DataFrame:
    """``(path, hops)``: every distinct shortest vertex sequence from source to target.

    Parallel edges do not repeat a path.  No path within ``max_hops`` edges,
    or a missing endpoint, gives an empty result; source = target gives the
    single zero-hop path.
    """
    return shortest_paths_between(graph, F.col("id") == source, F.col("id") == target, max_hops)


def shortest_paths_between(graph: Graph, starts: Column, ends: Column, max_hops: int = 5) -> DataFrame:
    """``(path, hops)``: the shortest of all paths from vertices meeting ``starts`` to vertices meeting ``ends``.

    Both are conditions on a vertex's ``id``.  One search leaves from all starts at
    once.  Only paths with the fewest edges of all are returned: pairs farther apart
    give none, and if vertices meet both conditions they are the result.
    """
    routes = cut_lineage(_routes(graph))
    seen, h = _levels(graph, routes, starts, max_hops, ends)
    if h is None:
        return graph.edges.sparkSession.createDataFrame([], "path array<string>, hops int")
    last = seen.where((F.col("depth") == h) & ends)
    paths = last.select(F.array("id").alias("path"), F.col("id").alias("head"))
    for depth in range(h - 1, -1, -1):
        level = seen.where(F.col("depth") == depth).select(F.col("id").alias("src"))
        step = routes.join(level, "src")
        paths = cut_lineage(
            paths.join(step, paths["head"] == step["dst"]).select(
                F.concat(F.array("src"), "path").alias("path"), F.col("src").alias("head")
            )
        )
    return paths.select("path", F.lit(h).alias("hops"))
