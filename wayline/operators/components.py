"""Weak and strong connected components as DataFrame loops.

Component labels are the smallest member id (Spark's binary string order
for names), so results are deterministic and comparable across runs.

Weak components use the large-star / small-star alternation of Kiveris et
al., *Connected Components in MapReduce and Beyond* (SoCC 2014): the number
of rounds grows with the logarithm of the vertex count, not with the
graph's diameter as plain label propagation would.  An optional list of
``keys`` runs one independent graph per key value (for example per year) in
the same jobs.

Strong components repeat three steps on the vertices still unassigned:
trim vertices with no remaining in- or out-edge (each is its own
component), colour every vertex with the smallest id that reaches it, then
let each colour's root (the vertex whose id is the colour) claim the
vertices of its colour that reach it backwards.  Claimed sets are exactly
the strong components, labelled by their smallest member.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.graph import Graph
from wayline.session import cut_lineage


def _undirected(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    k = list(keys)
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(*k, F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        .distinct()
    )


def _with_least(rows: DataFrame, least: DataFrame, on: list[str], total: int) -> DataFrame:
    """Join every row with its key's value in ``least`` (``on``, ``m``, ``n``: the key's rows).

    In a large component most edges touch one vertex.  Keys with more than a quarter of
    an average partition's rows are looked up in a broadcast table instead of being sent
    to one task; there are at most eight of them per partition.
    """
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hub = F.col("n") > max(total // (4 * partitions), 1000)
    hubs = F.broadcast(least.where(hub).select(*on, "m"))
    others = rows.join(hubs, on, "left_anti").join(least.where(~hub).select(*on, "m"), on)
    return rows.join(hubs, on).unionByName(others)


def _large_star(e: DataFrame, keys: list[str], total: int) -> DataFrame:
    adj = e.select(*keys, F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(*keys, F.col("b").alias("u"), F.col("a").alias("v"))
    )
    least = adj.groupBy(*keys, "u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
    least = least.withColumn("m", F.least("u", "m"))
    larger = e.select(*keys, F.col("a").alias("u"), F.col("b").alias("v"))
    return _with_least(larger, least, [*keys, "u"], total).select(*keys, F.col("m").alias("a"), F.col("v").alias("b")).distinct()


def _small_star(e: DataFrame, keys: list[str], total: int) -> DataFrame:
    least = e.groupBy(*keys, "b").agg(F.min("a").alias("m"), F.count("*").alias("n"))
    to_neighbours = (
        _with_least(e, least, [*keys, "b"], total)
        .where(F.col("a") != F.col("m"))
        .select(*keys, F.col("m").alias("a"), F.col("a").alias("b"))
    )
    to_self = least.select(*keys, F.col("m").alias("a"), F.col("b"))
    return to_neighbours.unionByName(to_self).distinct()


def _digest(e: DataFrame) -> tuple:
    """Count and combined hash of distinct edges: one scan tells whether a round changed any."""
    return tuple(e.agg(F.count("*"), F.bit_xor(F.xxhash64(*e.columns))).first())


def weak_components(graph: Graph, keys: Sequence[str] = ()) -> DataFrame:
    """``(*keys, id, component)``: undirected components, labelled by smallest id.

    Isolated vertices are their own component.  With ``keys`` the vertices
    and edges carry those columns and each key value is a separate graph.
    """
    k = list(keys)
    e = cut_lineage(_undirected(graph.edges, k))
    before, after = None, _digest(e)
    while before != after:
        e = cut_lineage(_small_star(_large_star(e, k, after[0]), k, after[0]))
        before, after = after, _digest(e)
    labels = cut_lineage(e.groupBy(*k, F.col("b").alias("id")).agg(F.min("a").alias("component")))
    return graph.vertices.select(*k, "id").join(labels, [*k, "id"], "left").select(
        *k, "id", F.coalesce("component", "id").alias("component")
    )


def _forward_colour(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """``(id, colour)``: the smallest id among vertices that reach each vertex."""
    colour = vertices.select("id", F.col("id").alias("colour"))
    while True:
        pushed = (
            routes.join(colour.select(F.col("id").alias("src"), "colour"), "src")
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("colour").alias("incoming"))
        )
        new = cut_lineage(
            colour.join(pushed, "id", "left").select(
                "id",
                F.least("colour", F.coalesce("incoming", "colour")).alias("colour"),
                F.coalesce(F.col("incoming") < F.col("colour"), F.lit(False)).alias("moved"),
            )
        )
        moved = new.where(F.col("moved")).count()
        colour = new.select("id", "colour")
        if moved == 0:
            return colour


def _claim(colour: DataFrame, routes: DataFrame) -> DataFrame:
    """``(id, component)``: vertices reaching their colour's root inside that colour."""
    same = cut_lineage(
        routes.join(colour.select(F.col("id").alias("src"), F.col("colour").alias("c")), "src")
        .join(colour.select(F.col("id").alias("dst"), F.col("colour").alias("c2")), "dst")
        .where(F.col("c") == F.col("c2"))
        .select("src", "dst", "c")
    )
    claimed = colour.where(F.col("id") == F.col("colour")).select("id", F.col("colour").alias("c"))
    while True:
        new = cut_lineage(
            same.join(claimed.select(F.col("id").alias("dst"), "c"), ["dst", "c"])
            .select(F.col("src").alias("id"), "c")
            .distinct()
            .join(claimed, ["id", "c"], "left_anti")
        )
        if new.count() == 0:
            return claimed.select("id", F.col("c").alias("component"))
        claimed = claimed.unionByName(new)


def _trim(
    vertices: DataFrame, routes: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Peel vertices without a remaining in- or out-edge; return (kept, routes, peeled)."""
    peeled_all = None
    while True:
        has_out = routes.select(F.col("src").alias("id"))
        has_in = routes.select(F.col("dst").alias("id"))
        keep = cut_lineage(vertices.join(has_out, "id", "left_semi").join(has_in, "id", "left_semi"))
        peeled = vertices.join(keep, "id", "left_anti")
        if peeled.count() == 0:
            break
        peeled_all = peeled if peeled_all is None else peeled_all.unionByName(peeled)
        vertices = keep
        routes = cut_lineage(
            routes.join(keep.select(F.col("id").alias("src")), "src", "left_semi").join(
                keep.select(F.col("id").alias("dst")), "dst", "left_semi"
            )
        )
    return vertices, routes, peeled_all


def strong_components(graph: Graph, max_iter: int | None = None) -> DataFrame:
    """``(id, component)``: strongly connected components, labelled by smallest id.

    With ``max_iter`` at most ``max_iter - 1`` colour-and-claim rounds run
    (the capped convention of iteration-bounded SCC runs); vertices still
    unresolved afterwards are reported as their own components.  Without it
    the loop runs until every vertex is assigned, which is always correct.
    """
    spark = graph.vertices.sparkSession
    vertices = cut_lineage(graph.vertices.select("id").distinct())
    routes = cut_lineage(
        graph.edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()
    )
    done = spark.createDataFrame([], "id string, component string")
    rounds = 0
    while vertices.count() > 0:
        if max_iter is not None and rounds >= max_iter - 1:
            break
        rounds += 1
        vertices, routes, peeled = _trim(vertices, routes)
        if peeled is not None:
            done = done.unionByName(peeled.select("id", F.col("id").alias("component")))
        if vertices.count() == 0:
            break
        colour = _forward_colour(vertices, routes)
        claimed = _claim(colour, routes)
        done = cut_lineage(done.unionByName(claimed))
        remaining = cut_lineage(colour.join(claimed, "id", "left_anti"))
        vertices = remaining.select("id")
        routes = cut_lineage(
            routes.join(remaining.select(F.col("id").alias("src"), F.col("colour").alias("c")), "src")
            .join(remaining.select(F.col("id").alias("dst"), F.col("colour").alias("c2")), "dst")
            .where(F.col("c") == F.col("c2"))
            .select("src", "dst")
        )
    leftovers = vertices.select("id", F.col("id").alias("component"))
    result = cut_lineage(done.unionByName(leftovers))
    return result
