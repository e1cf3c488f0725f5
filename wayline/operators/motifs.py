"""Pattern matching on graphs and the same-vehicle three-cycle search.

``find_motif`` binds a pattern of named edges, such as the directed 3-cycle
``[("a", "ab", "b"), ("b", "bc", "c"), ("c", "ca", "a")]``, by folding over
the edges and joining each one on the vertex names already bound.  Each name
becomes a struct column, as in a pattern-match result.  Filters on those
struct fields written after the match are pushed into the joins by Catalyst,
so an equality such as ``ab.bike_id = bc.bike_id`` becomes a join key.

``vehicle_cycles`` is the flat, purpose-built form used by the round-trip
jobs: the vehicle and station equalities are join keys from the start and the
time order is a join residual, so no intermediate ever pairs legs of
different vehicles.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.operators.graph import Graph, route_counts
from wayline.session import cut_lineage, materialise


def find_motif(graph: Graph, pattern: Sequence[tuple[str, str, str]]) -> DataFrame:
    """All bindings of a connected pattern of ``(src name, edge name, dst name)``.

    Vertex names need not bind to different vertices, and edge names need
    not bind to different edges, so each cycle appears once per rotation
    and parallel edges multiply.  Every edge after the first must share a
    vertex name with the edges before it; a disconnected pattern would need a
    cross product and is refused.
    """
    edge_cols = graph.edges.columns
    vertex_cols = graph.vertices.columns
    result: DataFrame | None = None
    bound: set[str] = set()
    for src_name, edge_name, dst_name in pattern:
        wrapped = graph.edges.select(F.struct(*edge_cols).alias(edge_name))
        if result is None:
            result = wrapped
        else:
            conds = []
            if src_name in bound:
                conds.append(F.col(f"{edge_name}.src") == F.col(f"{src_name}.id"))
            if dst_name in bound:
                conds.append(F.col(f"{edge_name}.dst") == F.col(f"{dst_name}.id"))
            if not conds:
                raise ValueError(f"edge {edge_name} shares no vertex with the pattern so far")
            cond = conds[0]
            for c in conds[1:]:
                cond = cond & c
            result = result.join(wrapped, cond, "inner")
        for name, end in ((src_name, "src"), (dst_name, "dst")):
            if name in bound:
                continue
            if vertex_cols == ["id"]:
                result = result.withColumn(name, F.struct(F.col(f"{edge_name}.{end}").alias("id")))
            else:
                vs = graph.vertices.select(F.struct(*vertex_cols).alias(name))
                result = result.join(vs, F.col(f"{edge_name}.{end}") == F.col(f"{name}.id"), "inner")
            bound.add(name)
    if result is None:
        raise ValueError("empty pattern")
    return result


def three_cycle_count(edges: DataFrame) -> DataFrame:
    """One row ``matches``: ordered edge triples (ab, bc, ca) closing a directed 3-cycle.

    Equals trace(A^3) for the edge-count matrix A.  Parallel edges are
    collapsed into route counts before any join, so the join sizes depend on
    the number of distinct routes, not trips.

    A cycle through three different vertices is found once, from the one with the
    fewest routes, and counts for its three rotations.  A hub's routes are thus never
    paired with each other, which would take the square of their number.  The other
    matches hold a self-loop: three times the same, or one with a route there and back.
    """
    routes = _numbered_routes(edges)
    loops = routes.where("src = dst").select(F.col("src").alias("a"), F.col("count").alias("loops"))
    there = routes.where("src < dst").select(F.col("src").alias("a"), F.col("dst").alias("b"), F.col("count").alias("n1"))
    back = routes.where("src > dst").select(F.col("dst").alias("a"), F.col("src").alias("c"), F.col("count").alias("n3"))
    closing = routes.select(F.col("src").alias("b"), F.col("dst").alias("c"), F.col("count").alias("n2"))
    pairs = there.join(back, "a").where("b != c").select("b", "c", F.expr("3 * n1 * n3").alias("n"))
    # There are far more pairs than routes, so the routes are hashed and the pairs needn't be sorted.
    cycles = pairs.join(closing.hint("shuffle_hash"), ["b", "c"]).select((F.col("n") * F.col("n2")).alias("n"))
    both_ways = there.join(back.withColumnRenamed("c", "b"), ["a", "b"]).select(
        F.explode(F.array("a", "b")).alias("a"), F.expr("n1 * n3").alias("pairs")
    )
    one_loop = both_ways.join(loops, "a").select((3 * F.expr("pairs * loops")).alias("n"))
    found = cycles.unionByName(one_loop).unionByName(loops.select(F.expr("loops * loops * loops").alias("n")))
    return found.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("matches"))


def _numbered_routes(edges: DataFrame) -> DataFrame:
    """Route counts between numbered vertices; those with more routes have higher numbers."""
    routes = materialise(route_counts(edges), "routes")
    vertices = routes.select(F.explode(F.array("src", "dst")).alias("id")).groupBy("id").agg(F.count("*").alias("routes"))
    # Numbers follow the sorted order, and written out they stay the same for every reader.
    numbers = materialise(vertices.orderBy("routes").select("id", F.monotonically_increasing_id().alias("number")), "vertices")
    for end in ("src", "dst"):
        routes = routes.join(numbers.withColumnRenamed("id", end), end).drop(end).withColumnRenamed("number", end)
    return materialise(routes, "numbered-routes")


def vehicle_cycles(
    legs: DataFrame,
    vehicle: str,
    time: str,
    carry: Sequence[str] = (),
    within: int | None = None,
) -> DataFrame:
    """Same-vehicle round trips a -> b -> c -> a in strictly increasing time.

    ``legs`` has ``src``, ``dst``, the ``vehicle`` and ``time`` columns and any
    ``carry`` columns.  A match is legs ab, bc, ca of one vehicle with
    bc.src = ab.dst, ca.src = bc.dst, ca.dst = ab.src, a != b, b != c and
    t(ab) < t(bc) < t(ca); c may equal a and legs need not be consecutive.
    Output columns are every leg column prefixed ``ab_``, ``bc_``, ``ca_``.

    Join keys are (vehicle, station), so a busy station is spread over all
    vehicles and a busy vehicle over all stations; adaptive execution splits
    any (vehicle, station) partition that is still skewed.

    ``within`` keeps cycles whose last leg starts at most that long after the first.
    Legs then also join on their time, in steps of that length, so the work grows
    with the legs near each other and not with a vehicle's whole history.
    """
    cols = ["src", "dst", vehicle, time, *carry]
    legs = legs.select(*cols)

    def prefixed(p: str) -> DataFrame:
        return legs.select(*[F.col(c).alias(f"{p}_{c}") for c in cols])

    # All three sides are the same plan, so Spark computes the legs once and
    # reuses that exchange; the a != b and b != c tests are join residuals.
    ab, bc, ca = prefixed("ab"), prefixed("bc"), prefixed("ca")
    near = [F.lit(True), F.lit(True)]
    if within is not None:
        # What follows within a step lies in the same step or in the next one.
        ab, bc = (leg.withColumn(f"{p}_step", _step(F.col(f"{p}_{time}"), within)) for leg, p in ((ab, "ab"), (bc, "bc")))
        ca = ca.withColumn("ca_step", _step(F.col(f"ca_{time}"), within))
        ab = ab.withColumn("ab_step", F.explode(F.array("ab_step", F.col("ab_step") + 1)))
        near = [F.col("ab_step") == F.col("bc_step"), F.col("bc_next") == F.col("ca_step")]
        near[0] &= F.col(f"bc_{time}") - F.col(f"ab_{time}") <= within
        near[1] &= F.col(f"ca_{time}") - F.col(f"ab_{time}") <= within
    first_two = ab.join(
        bc,
        (F.col("ab_dst") == F.col("bc_src"))
        & (F.col(f"ab_{vehicle}") == F.col(f"bc_{vehicle}"))
        & (F.col(f"ab_{time}") < F.col(f"bc_{time}"))
        & (F.col("ab_src") != F.col("bc_src"))
        & near[0],
        "inner",
    )
    if within is not None:
        first_two = first_two.withColumn("bc_next", F.explode(F.array("bc_step", F.col("bc_step") + 1)))
    cycles = first_two.join(
        ca,
        (F.col("ca_src") == F.col("bc_dst"))
        & (F.col("ca_dst") == F.col("ab_src"))
        & (F.col(f"ca_{vehicle}") == F.col(f"bc_{vehicle}"))
        & (F.col(f"bc_{time}") < F.col(f"ca_{time}"))
        & (F.col("bc_src") != F.col("ca_src"))
        & near[1],
        "inner",
    )
    return cycles.drop("ab_step", "bc_step", "ca_step", "bc_next")


def cycles_with_new_legs(
    earlier: DataFrame, new: DataFrame, vehicle: str, time: str, carry: Sequence[str] = ()
) -> DataFrame:
    """Those of ``vehicle_cycles`` over both tables that use at least one ``new`` leg, with the same columns.

    Each is found from its first new leg, so the work grows with the new legs
    and what they connect to, and no two earlier legs are paired on their own.
    """
    cols = ["src", "dst", vehicle, time, *carry]

    def legs(rows: DataFrame, p: str) -> DataFrame:
        return rows.select(*[F.col(c).alias(f"{p}_{c}") for c in cols])

    def follows(p: str, q: str) -> Column:
        return (
            (F.col(f"{p}_dst") == F.col(f"{q}_src"))
            & (F.col(f"{p}_{vehicle}") == F.col(f"{q}_{vehicle}"))
            & (F.col(f"{p}_{time}") < F.col(f"{q}_{time}"))
            & (F.col(f"{p}_src") != F.col(f"{q}_src"))
        )

    both = new.select(*cols).unionByName(earlier.select(*cols))
    closed = F.col("ca_dst") == F.col("ab_src")
    first = legs(new, "ab").join(legs(both, "bc"), follows("ab", "bc")).join(legs(both, "ca"), follows("bc", "ca") & closed)
    second = legs(new, "bc").join(legs(earlier, "ab"), follows("ab", "bc"))
    second = second.join(legs(both, "ca"), follows("bc", "ca") & closed)
    third = legs(new, "ca").join(legs(earlier, "bc"), follows("bc", "ca"))
    third = third.join(legs(earlier, "ab"), follows("ab", "bc") & closed)
    return first.unionByName(second).unionByName(third)


def _step(time: Column, length: int) -> Column:
    return F.floor(time / length)


def quickest_cycles(
    legs: DataFrame, vehicle: str, time: str, order: Sequence[str], n: int = 10, within: int = 3600
) -> DataFrame:
    """The ``n`` quickest of ``vehicle_cycles``, by ``duration`` and then the ``order`` columns of ab, bc and ca.

    ``duration`` is the last leg's time minus the first one's.  The search keeps to
    cycles ``within`` a duration and allows eight times more until it finds enough.
    Longer cycles can't be among the quickest then, so the result is that of the full
    search.
    """
    legs = cut_lineage(legs.select("src", "dst", vehicle, time, *order))
    bounds = legs.agg(F.max(time).alias("last"), F.min(time).alias("first")).first()
    span = (bounds["last"] or 0) - (bounds["first"] or 0)
    ties = [f"{leg}_{column}" for leg in ("ab", "bc", "ca") for column in order]
    while True:
        cycles = vehicle_cycles(legs, vehicle, time, order, within)
        cycles = cycles.withColumn("duration", (F.col(f"ca_{time}") - F.col(f"ab_{time}")).cast("bigint"))
        best = cut_lineage(cycles.orderBy("duration", *ties).limit(n))
        if within >= span or best.count() == n:
            return best.orderBy("duration", *ties)
        within *= 8
