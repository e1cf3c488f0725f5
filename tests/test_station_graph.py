"""Golden cases of the station graph jobs on a hand-sized trip table."""

from __future__ import annotations

import pytest

from tests.trip_rows import GOLDEN, trips_frame
from wayline.plans import station_algorithms as sa
from wayline.plans import station_graph as sg


@pytest.fixture
def golden_dir(spark, table_dir):
    return table_dir(bike_trips=trips_frame(spark, GOLDEN))


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_degrees(spark, golden_dir):
    assert as_dict(sg.station_in_degrees(spark, golden_dir), "id", "inDegree") == {"A": 3, "B": 2, "C": 1, "D": 1, "F": 1}
    assert as_dict(sg.station_out_degrees(spark, golden_dir), "id", "outDegree") == {"A": 3, "B": 2, "C": 2, "E": 1}
    assert as_dict(sg.station_degree_ratio(spark, golden_dir), "id", "degreeRatio") == {"A": 1.0, "B": 1.0, "C": 0.5}


def test_pagerank_matches_known_values(spark, golden_dir):
    got = as_dict(sa.station_pagerank(spark, golden_dir), "id", "pagerank")
    want = {"A": 1.908391, "B": 1.431419, "C": 0.952601, "D": 0.746118, "E": 0.337358, "F": 0.624113}
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
    assert sum(got.values()) == pytest.approx(6.0)


def test_bfs_paths(spark, golden_dir):
    rows = sa.station_bfs_paths(spark, golden_dir, "A", "D").collect()
    assert [(r["path"], r["hops"]) for r in rows] == [(["A", "B", "C", "D"], 3)]
    assert sa.station_bfs_paths(spark, golden_dir, "A", "F").count() == 0
    assert [(r["path"], r["hops"]) for r in sa.station_bfs_paths(spark, golden_dir, "A", "A").collect()] == [(["A"], 0)]
    assert sa.station_bfs_paths(spark, golden_dir, "Z", "A").count() == 0


def test_reachable(spark, golden_dir):
    got = as_dict(sa.reachable_within_hops(spark, golden_dir, "A", 3), "id", "hops")
    assert got == {"A": 0, "B": 1, "C": 2, "D": 3}
    assert as_dict(sa.reachable_within_hops(spark, golden_dir, "A", 1), "id", "hops") == {"A": 0, "B": 1}


def test_components(spark, golden_dir):
    from wayline.operators.components import strong_components, weak_components
    from wayline.plans.trips import station_graph

    graph = station_graph(spark, golden_dir)
    weak = as_dict(weak_components(graph), "id", "component")
    assert weak == {"A": "A", "B": "A", "C": "A", "D": "A", "E": "E", "F": "E"}
    strong = as_dict(strong_components(graph), "id", "component")
    assert strong == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "E", "F": "F"}


def test_capped_strong_components(spark):
    from wayline.operators.components import strong_components
    from wayline.operators.graph import Graph

    edges = spark.createDataFrame(
        [("1", "2"), ("2", "1"), ("2", "3"), ("3", "4"), ("4", "3"), ("4", "5"), ("5", "6"), ("6", "5")], "src string, dst string"
    )
    vertices = spark.createDataFrame([(str(i),) for i in range(1, 7)], "id string")
    g = Graph(vertices, edges)
    cap3 = as_dict(strong_components(g, max_iter=3), "id", "component")
    assert cap3 == {"1": "1", "2": "1", "3": "3", "4": "3", "5": "5", "6": "6"}
    cap4 = as_dict(strong_components(g, max_iter=4), "id", "component")
    assert cap4 == {"1": "1", "2": "1", "3": "3", "4": "3", "5": "5", "6": "5"}
    assert as_dict(strong_components(g), "id", "component") == cap4


def test_motif_count_and_round_trips(spark, golden_dir):
    assert sg.round_trip_motif_count(spark, golden_dir).first()["matches"] == 13
    rows = sg.bike_round_trips(spark, golden_dir).collect()
    got = [(r["a_id"], r["b_id"], r["c_id"], r["duration"]) for r in rows]
    # c may equal a, and durations subtract whole seconds (fractions dropped first).
    assert got == [("A", "B", "A", 1200), ("A", "B", "C", 2400)]
    assert rows[0]["start_time"] == "2018-01-01 09:00:00.1000"
    assert rows[0]["end_time"] == "2018-01-01 09:25:00.0000"


def test_find_motif_raw_matches(spark, golden_dir):
    from wayline.operators.motifs import find_motif
    from wayline.plans.trips import station_graph

    matches = find_motif(station_graph(spark, golden_dir), sg.ROUND_TRIP_PATTERN)
    assert matches.count() == 13
    assert set(matches.columns) == {"a", "ab", "b", "bc", "c", "ca"}


def test_round_trip_join_keys_include_bike(spark, golden_dir):
    from wayline.operators.motifs import vehicle_cycles
    from wayline.plans.trips import round_trip_legs

    plan = vehicle_cycles(round_trip_legs(spark, golden_dir), "bike_id", "t")._jdf.queryExecution().optimizedPlan().toString()
    assert "ab_bike_id" in plan and "bc_bike_id" in plan
    assert "CartesianProduct" not in plan


def test_subgraph_keeps_all_vertices(spark, golden_dir):
    sub = sg.station_subgraph(spark, golden_dir, "C")
    assert {r["id"] for r in sub.vertices.collect()} == set("ABCDEF")
    assert sorted(r["trip_id"] for r in sub.edges.collect()) == [2, 3, 7]


def test_histogram_counts_self_loop_twice(spark, golden_dir):
    got = as_dict(sg.station_degree_histogram(spark, golden_dir), "degree", "stations")
    # A: in 3 + out 3 (the self-loop adds one to each); B: 4; C: 3; D, E, F: 1.
    assert got == {6: 1, 4: 1, 3: 1, 1: 3}


def test_graph_build_reports_dropped_trips(spark, table_dir):
    rows = GOLDEN + [(9, None, "B", 5, "2018-01-02 08:00:00.0000", "2018-01-02 08:10:00.0000")]
    d = table_dir(bike_trips=trips_frame(spark, rows))
    r = sg.trip_graph_build(spark, d).first().asDict()
    assert r == {"input_rows": 9, "current_trips": 9, "vertices": 6, "edges": 8, "dropped_trips": 1, "self_loops": 1}
