"""PageRank as a loop of DataFrame joins and aggregates.

Ranks start at 1.0.  Each round every vertex gets
``reset + (1 - reset) * sum(r(u) / outDegree(u))`` over its in-edges, with
parallel edges and self-loops counted in both the sum and the out-degree;
rank held by vertices without out-edges is not passed on.  After the last
round all ranks are scaled so that they sum to the vertex count.

Parallel edges are collapsed once into weighted routes
``(src, dst, count / outDegree(src))``, so each round joins the rank table
with at most one row per distinct route, however many trips a route has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.operators.graph import Graph
from wayline.session import cut_lineage


def weighted_routes(edges: DataFrame) -> DataFrame:
    """``(src, dst, weight)`` with weight = parallel edges / out-degree of src."""
    routes = edges.groupBy("src", "dst").agg(F.count("*").alias("n"))
    out = routes.groupBy("src").agg(F.sum("n").alias("out"))
    return routes.join(out, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("weight"))


def _normalised(ranks: DataFrame) -> DataFrame:
    total = ranks.agg(F.count("*").alias("n"), F.sum("rank").alias("total"))
    return ranks.crossJoin(total).select(
        "id", (F.col("rank") * F.col("n") / F.col("total")).alias("pagerank")
    )


def pagerank(graph: Graph, reset: float = 0.15, max_iter: int = 10, checkpoint_every: int = 5) -> DataFrame:
    """``(id, pagerank)`` after exactly ``max_iter`` rounds, scaled to sum to N.

    Each round is one join of the rank table with the routes (plus one
    marker row per vertex, so vertices without in-edges keep a row) and one
    aggregate.  Rounds are planned lazily and cut to the shared checkpoint
    folder every ``checkpoint_every`` rounds, so a fixed run needs no job
    per round.
    """
    vertices = cut_lineage(graph.vertices.select("id"))
    links = cut_lineage(_with_self_routes(vertices, weighted_routes(graph.edges)))
    ranks = vertices.select("id", F.lit(1.0).alias("rank"))
    for i in range(1, max_iter + 1):
        sent = links.join(ranks, ranks["id"] == links["src"]).select(
            F.col("dst").alias("id"), F.when(~F.col("self"), F.col("rank") * F.col("weight")).alias("c")
        )
        ranks = sent.groupBy("id").agg(
            (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce(F.sum("c"), F.lit(0.0))).alias("rank")
        )
        if i % checkpoint_every == 0:
            ranks = cut_lineage(ranks)
    return _normalised(ranks)


def _with_self_routes(vertices: DataFrame, routes: DataFrame) -> DataFrame:
    """Routes plus one marker row per vertex, so each round is a single join and aggregate."""
    return routes.withColumn("self", F.lit(False)).unionByName(
        vertices.select(
            F.col("id").alias("src"),
            F.col("id").alias("dst"),
            F.lit(None).cast("double").alias("weight"),
            F.lit(True).alias("self"),
        )
    )


def _batch(state: DataFrame, links: DataFrame, rounds: int, reset: float) -> DataFrame:
    """Run ``rounds`` rounds from ``state(id, r0)``; keep every round's rank as ``r0..rN``.

    The marker row of each vertex carries its earlier ranks through the
    aggregate, so the previous state is read once per round and the plan
    grows linearly with the rounds.
    """
    cur = state
    for j in range(1, rounds + 1):
        kept = [f"r{i}" for i in range(j)]
        joined = links.join(cur, cur["id"] == links["src"])
        msgs = joined.select(
            F.col("dst").alias("id"),
            F.when(~F.col("self"), F.col(f"r{j - 1}") * F.col("weight")).alias("c"),
            *[F.when(F.col("self"), F.col(c)).alias(c) for c in kept],
        )
        cur = msgs.groupBy("id").agg(F.sum("c").alias("s"), *[F.max(c).alias(c) for c in kept]).select(
            "id",
            *kept,
            (F.lit(reset) + F.lit(1.0 - reset) * F.coalesce("s", F.lit(0.0))).alias(f"r{j}"),
        )
    return cur


def pagerank_until_stable(
    graph: Graph, reset: float = 0.15, tol: float = 1e-9, max_iter: int = 1000, batch: int = 3
) -> tuple[DataFrame, int]:
    """Run rounds until no rank moves by more than ``tol``; return ranks and rounds run.

    Rounds run ``batch`` at a time in one job that keeps each round's rank;
    one aggregate then finds the first round whose largest change is within
    ``tol``, and the ranks of exactly that round are returned.  Each batch is
    checkpointed to the shared folder.  Raises ``RuntimeError`` if the ranks
    still move after ``max_iter`` rounds.
    """
    vertices = cut_lineage(graph.vertices.select("id"))
    links = cut_lineage(_with_self_routes(vertices, weighted_routes(graph.edges)))
    state = vertices.select("id", F.lit(1.0).alias("r0"))
    rounds = 0
    while True:
        k = min(batch, max_iter - rounds)
        ran = cut_lineage(_batch(state, links, k, reset))
        changes = ran.agg(
            *[F.max(F.abs(F.col(f"r{i}") - F.col(f"r{i - 1}"))).alias(f"d{i}") for i in range(1, k + 1)]
        ).first()
        stop = next((i for i in range(1, k + 1) if changes[f"d{i}"] is None or changes[f"d{i}"] <= tol), None)
        if stop is not None:
            ranks = ran.select("id", F.col(f"r{stop}").alias("rank"))
            return cut_lineage(_normalised(ranks)), rounds + stop
        rounds += k
        if rounds >= max_iter:
            raise RuntimeError(f"PageRank still moves by more than {tol} after {rounds} rounds")
        state = ran.select("id", F.col(f"r{k}").alias("r0"))
