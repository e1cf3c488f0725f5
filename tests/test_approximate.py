"""Sketch-based and sampled jobs stay within their stated error bounds."""

from __future__ import annotations

import bisect
import math

import duckdb
import pytest

from wayline.plans import flight_reports, flights, station_graph, trip_reports


@pytest.fixture(scope="module")
def sf(data_root):
    return f"{data_root}/sf0.01"


def rank_ok(values: list, v, q: float, slack: float) -> bool:
    """Some 1-based rank of ``v`` in sorted ``values`` lies within ``slack * n + 1`` of ``q * n``."""
    n = len(values)
    lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
    if lo > hi:
        return False
    target, tol = q * n, slack * n + 1
    return not (hi < target - tol or lo > target + tol)


def exact_seconds(sf):
    con = duckdb.connect()
    rows = con.execute(
        f"""
        WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id
            ORDER BY loaded_at DESC, source_file DESC) rn FROM read_parquet('{sf}/bike_trips.parquet')) WHERE rn = 1)
        SELECT start_station_name,
          (epoch(try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S'))
           - epoch(try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S')))::BIGINT AS s
        FROM cur WHERE start_station_name IS NOT NULL
        """
    ).fetchall()
    out: dict[str, list] = {}
    for name, s in rows:
        if s is not None:
            out.setdefault(name, []).append(s)
    return {k: sorted(v) for k, v in out.items()}


def test_route_duration_quantiles_rank_error(spark, sf):
    exact = exact_seconds(sf)
    got = trip_reports.route_duration_quantiles(spark, sf).collect()
    assert {r["station"] for r in got} == set(exact)
    for r in got:
        vals = exact[r["station"]]
        assert r["trips"] == len(vals)
        assert rank_ok(vals, r["p50"], 0.5, 0.01) and rank_ok(vals, r["p90"], 0.9, 0.01)


def test_station_distinct_bikes_error(spark, sf):
    con = duckdb.connect()
    exact = dict(
        con.execute(
            f"""WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY trip_id
                ORDER BY loaded_at DESC, source_file DESC) rn FROM read_parquet('{sf}/bike_trips.parquet')) WHERE rn = 1)
            SELECT start_station_name, count(DISTINCT bike_id) FROM cur WHERE start_station_name IS NOT NULL GROUP BY 1"""
        ).fetchall()
    )
    got = {r["station"]: r["bikes"] for r in trip_reports.station_distinct_bikes(spark, sf).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.10 and sum(errors) / len(errors) <= 0.03


def test_heavy_routes_bounds(spark, sf):
    from wayline.operators.graph import route_counts
    from wayline.plans.trips import station_graph as build

    routes = {(r["src"], r["dst"]): r["count"] for r in route_counts(build(spark, sf).edges).collect()}
    total = sum(routes.values())
    got = {(r["src"], r["dst"]): r for r in trip_reports.heavy_routes_approx(spark, sf).collect()}
    for key, n in routes.items():
        if n >= 0.005 * total:
            assert key in got
    for key, r in got.items():
        assert routes[key] >= 0.0025 * total
        assert abs(r["approx_count"] - routes[key]) <= 0.0005 * total
        assert r["share"] == pytest.approx(r["approx_count"] / total)


def test_delay_quantiles_rank_error(spark, sf):
    typed = (
        flight_reports.completed_flights(flights.flight_typed_all(spark, sf))
        .select("Year", "UniqueCarrier", "ArrDelay")
        .collect()
    )
    groups: dict = {}
    for r in typed:
        groups.setdefault((r["Year"], r["UniqueCarrier"]), []).append(r["ArrDelay"])
    got = flight_reports.delay_quantiles_by_carrier(spark, sf).collect()
    assert len(got) == len(groups)
    for r in got:
        vals = sorted(groups[(r["Year"], r["UniqueCarrier"])])
        assert r["flights"] == len(vals)
        for q, c in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert rank_ok(vals, r[c], q, 0.005)


def test_sampled_graph_summary_bounds(spark, sf):
    r = station_graph.sampled_graph_summary(spark, sf).first()
    e = r["edges"]
    assert abs(r["sampled_edges"] - 0.2 * e) <= 4 * math.sqrt(0.16 * e) + 1


def test_sampled_round_trips_shape(spark, sf):
    df = station_graph.sampled_round_trips(spark, sf)
    assert df.columns == ["a_id", "b_id", "c_id", "start_time", "end_time", "duration"]
    rows = df.collect()
    assert len(rows) <= 10
    assert [r["duration"] for r in rows] == sorted(r["duration"] for r in rows)
