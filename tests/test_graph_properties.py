"""Graph operators against brute-force Python on small random multigraphs."""

from __future__ import annotations

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayline.operators.components import strong_components, weak_components
from wayline.operators.graph import Graph
from wayline.operators.motifs import three_cycle_count
from wayline.operators.pagerank import pagerank
from wayline.operators.paths import reachable_within, shortest_paths

NAMES = ["a", "b", "c", "d", "e", "f", "g"]
edge_lists = st.lists(st.tuples(st.sampled_from(NAMES), st.sampled_from(NAMES)), min_size=0, max_size=14)
SETTINGS = settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))


def graph(spark, edges):
    e = spark.createDataFrame(edges, "src string, dst string")
    v = spark.createDataFrame([(n,) for n in NAMES], "id string")
    return Graph(v, e)


def reach(edges, start):
    seen, todo = {start}, [start]
    while todo:
        u = todo.pop()
        for s, d in edges:
            if s == u and d not in seen:
                seen.add(d)
                todo.append(d)
    return seen


def brute_weak(edges):
    und = edges + [(d, s) for s, d in edges]
    return {v: min(reach(und, v)) for v in NAMES}


def brute_strong(edges):
    r = {v: reach(edges, v) for v in NAMES}
    return {v: min(u for u in NAMES if u in r[v] and v in r[u]) for v in NAMES}


def brute_pagerank(edges, rounds=10, reset=0.15):
    out = {v: sum(1 for s, _ in edges if s == v) for v in NAMES}
    rank = {v: 1.0 for v in NAMES}
    for _ in range(rounds):
        rank = {
            v: reset + (1 - reset) * sum(rank[s] / out[s] for s, d in edges if d == v) for v in NAMES
        }
    total = sum(rank.values())
    return {v: r * len(NAMES) / total for v, r in rank.items()}


def brute_paths(edges, src, dst, max_hops):
    routes = set(edges)
    for h in range(0, max_hops + 1):
        found = []
        for mid in itertools.product(NAMES, repeat=max(h - 1, 0)):
            seq = (src, *mid, dst) if h >= 1 else (src,)
            if h == 0 and src != dst:
                continue
            if all((seq[i], seq[i + 1]) in routes for i in range(len(seq) - 1)):
                found.append(list(seq))
        if found:
            return found, h
    return [], None


@SETTINGS
@given(edges=edge_lists)
def test_weak_components(spark, edges):
    got = {r["id"]: r["component"] for r in weak_components(graph(spark, edges)).collect()}
    assert got == brute_weak(edges)


@SETTINGS
@given(edges=edge_lists)
def test_strong_components_refine_weak(spark, edges):
    g = graph(spark, edges)
    strong = {r["id"]: r["component"] for r in strong_components(g).collect()}
    assert strong == brute_strong(edges)
    weak = brute_weak(edges)
    for u, v in itertools.product(NAMES, repeat=2):
        if strong[u] == strong[v]:
            assert weak[u] == weak[v]


@SETTINGS
@given(edges=edge_lists)
def test_pagerank(spark, edges):
    got = {r["id"]: r["pagerank"] for r in pagerank(graph(spark, edges)).collect()}
    want = brute_pagerank(edges)
    assert all(abs(got[v] - want[v]) < 1e-9 for v in NAMES)


@SETTINGS
@given(edges=edge_lists, src=st.sampled_from(NAMES), dst=st.sampled_from(NAMES))
def test_shortest_paths(spark, edges, src, dst):
    rows = shortest_paths(graph(spark, edges), src, dst, 4).collect()
    want, h = brute_paths(edges, src, dst, 4)
    assert sorted(r["path"] for r in rows) == sorted(want)
    assert {r["hops"] for r in rows} == ({h} if h is not None else set())


@SETTINGS
@given(edges=edge_lists, src=st.sampled_from(NAMES))
def test_reachable_within(spark, edges, src):
    got = {r["id"]: r["hops"] for r in reachable_within(graph(spark, edges), src, 2).collect()}
    want = {}
    for h in range(3):
        for v in NAMES:
            if v not in want and brute_paths(edges, src, v, h)[1] == h:
                want[v] = h
    assert got == want


@SETTINGS
@given(edges=edge_lists)
def test_three_cycle_count_is_trace_of_cube(spark, edges):
    got = three_cycle_count(graph(spark, edges).edges).first()["matches"]
    want = sum(1 for ab, bc, ca in itertools.product(edges, repeat=3) if ab[1] == bc[0] and bc[1] == ca[0] and ca[1] == ab[0])
    assert got == want


def test_pagerank_until_stable_matches_plain_iteration(spark):
    from wayline.operators.pagerank import pagerank_until_stable

    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("c", "d"), ("e", "e"), ("f", "a"), ("a", "b")]
    out = {v: sum(1 for s, _ in edges if s == v) for v in NAMES}
    rank, rounds = {v: 1.0 for v in NAMES}, 0
    while True:
        new = {v: 0.15 + 0.85 * sum(rank[s] / out[s] for s, d in edges if d == v) for v in NAMES}
        rounds += 1
        done = max(abs(new[v] - rank[v]) for v in NAMES) <= 1e-9
        rank = new
        if done:
            break
    total = sum(rank.values())
    ranks, got_rounds = pagerank_until_stable(graph(spark, edges))
    got = {r["id"]: r["pagerank"] for r in ranks.collect()}
    assert got_rounds == rounds
    assert all(abs(got[v] - rank[v] * len(NAMES) / total) < 1e-9 for v in NAMES)


def test_three_cycle_count_never_pairs_a_hubs_routes(spark):
    spokes = spark.range(30_000).select(F.concat(F.lit("s"), "id").alias("s"))
    hub = F.lit("hub")
    routes = spokes.select(F.col("s").alias("src"), hub.alias("dst")).unionByName(
        spokes.select(hub.alias("src"), F.col("s").alias("dst"))
    )
    ring = spark.createDataFrame([("s0", "s1"), ("hub", "hub")], "src string, dst string")
    # One cycle s0 -> s1 -> hub, the hub's loop with every spoke there and back, and the loop alone.
    assert three_cycle_count(routes.unionByName(ring)).first()["matches"] == 3 + 3 * 30_000 + 1
