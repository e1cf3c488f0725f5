"""Single-pass jobs on the station graph of bike trips.

Each job reads ``bike_trips`` from ``data_dir``, keeps the current trips
and answers with one DataFrame.  Nothing here iterates; the iterative
algorithms live in ``station_algorithms``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators import graph as g
from wayline.operators.motifs import find_motif, quickest_cycles, three_cycle_count, vehicle_cycles
from wayline.operators.sampling import bernoulli_sample, hash_sample
from wayline.plans.trips import (
    HUB_STATION,
    current_trips,
    load_trips,
    round_trip_legs,
    station_graph,
    trip_graph,
    with_start_second,
)
from wayline.session import work_dir

ROUND_TRIP_PATTERN = [("a", "ab", "b"), ("b", "bc", "c"), ("c", "ca", "a")]


def bike_round_trips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` quickest same-bike round trips a -> b -> c -> a in time order.

    Legs need not be consecutive; c may equal a.  ``duration`` is the last
    leg's start minus the first leg's start in whole seconds; ties go to the
    smaller trip ids of ab, then bc, then ca.  Times are returned as given.

    The search joins narrow legs (ids, bike, stations, start second); the
    two text times are looked up afterwards for the ``n`` winners only.
    """
    legs = round_trip_legs(spark, data_dir)
    best = quickest_cycles(legs, "bike_id", "t", ["trip_id"], n).select(
        F.col("ab_src").alias("a_id"),
        F.col("bc_src").alias("b_id"),
        F.col("ca_src").alias("c_id"),
        "duration",
        "ab_trip_id",
        "bc_trip_id",
        "ca_trip_id",
    )
    # The top-n report is bounded by n; its 2n text times are fetched with a
    # trip-id filter that reaches the Parquet scan, so the wide time columns
    # never enter the search.
    winners = best.collect()
    ids = sorted({r["ab_trip_id"] for r in winners} | {r["ca_trip_id"] for r in winners})
    times = current_trips(
        load_trips(spark, data_dir)
        .select("trip_id", "loaded_at", "source_file", "start_time", "end_time")
        .where(F.col("trip_id").isin(ids))
    )
    found = spark.createDataFrame(winners, best.schema)
    starts = times.select(F.col("trip_id").alias("ab_trip_id"), "start_time")
    ends = times.select(F.col("trip_id").alias("ca_trip_id"), "end_time")
    return (
        found.join(starts, "ab_trip_id", "left")
        .join(ends, "ca_trip_id", "left")
        .orderBy("duration", "ab_trip_id", "bc_trip_id", "ca_trip_id")
        .select("a_id", "b_id", "c_id", "start_time", "end_time", "duration")
    )


def round_trips_per_bike(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike: how many round trips it rode and the quickest one's duration."""
    legs = round_trip_legs(spark, data_dir)
    cycles = vehicle_cycles(legs, "bike_id", "t", carry=["trip_id"])
    return cycles.groupBy(F.col("ab_bike_id").alias("bike_id")).agg(
        F.count("*").alias("round_trips"),
        F.min(F.col("ca_t") - F.col("ab_t")).cast("bigint").alias("min_duration"),
    )


def sampled_round_trips(spark: SparkSession, data_dir: str, n: int = 10, fraction: float = 0.2) -> DataFrame:
    """Quickest round trips searched only in a fresh random edge sample.

    Follows the pattern-match formulation: the directed 3-cycle is bound on
    the sampled graph, then bike, station and time filters select round
    trips.  Every run draws a new sample, so results differ between runs.
    """
    cur = current_trips(
        load_trips(spark, data_dir),
        ["bike_id", "start_station_name", "end_station_name", "start_time", "end_time"],
    )
    full = trip_graph(cur, ["trip_id", "bike_id", "start_time", "end_time"])
    edges = bernoulli_sample(with_start_second(full.edges), fraction)
    motifs = find_motif(g.Graph(full.vertices, edges), ROUND_TRIP_PATTERN)
    found = motifs.where(
        (F.col("ab.bike_id") == F.col("bc.bike_id"))
        & (F.col("bc.bike_id") == F.col("ca.bike_id"))
        & (F.col("a.id") != F.col("b.id"))
        & (F.col("b.id") != F.col("c.id"))
        & (F.col("ab.t") < F.col("bc.t"))
        & (F.col("bc.t") < F.col("ca.t"))
    )
    duration = (F.col("ca.t") - F.col("ab.t")).cast("bigint")
    return (
        found.orderBy(duration, "ab.trip_id", "bc.trip_id", "ca.trip_id")
        .select(
            F.col("a.id").alias("a_id"),
            F.col("b.id").alias("b_id"),
            F.col("c.id").alias("c_id"),
            F.col("ab.start_time").alias("start_time"),
            F.col("ca.end_time").alias("end_time"),
            duration.alias("duration"),
        )
        .limit(n)
    )


def round_trip_motif_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw matches of the directed 3-cycle pattern: trace of A^3."""
    return three_cycle_count(station_graph(spark, data_dir).edges)


def trip_graph_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the station graph's two tables and return one row sizing them against their input.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.

    ``input_rows`` counts landed rows, ``current_trips`` the trips after
    revisions, ``dropped_trips`` the current trips that make no edge because
    a station name is missing.
    """
    raw = load_trips(spark, data_dir).select(
        "trip_id", "loaded_at", "source_file", "start_station_name", "end_station_name"
    )
    cur = current_trips(raw)
    graph = write_trip_graph(spark, data_dir, out_dir or work_dir(spark, "trip-graph"))
    inputs = raw.agg(F.count("*").alias("input_rows"))
    trips = cur.agg(
        F.count("*").alias("current_trips"),
        F.count(
            F.when(F.col("start_station_name").isNull() | F.col("end_station_name").isNull(), 1)
        ).alias("dropped_trips"),
    )
    summary = g.graph_summary(graph)
    return inputs.crossJoin(trips).crossJoin(summary).select(
        "input_rows", "current_trips", "vertices", "edges", "dropped_trips", "self_loops"
    )


def write_trip_graph(spark: SparkSession, data_dir: str, out_dir: str) -> g.Graph:
    """Write the station graph as two Parquet tables, ``vertices`` and ``edges``.

    Edges keep every trip column next to ``src`` and ``dst``.
    """
    trips = load_trips(spark, data_dir)
    cur = current_trips(trips)
    other = [c for c in trips.columns if c not in ("start_station_name", "end_station_name")]
    graph = trip_graph(cur, other)
    graph.vertices.write.mode("overwrite").parquet(f"{out_dir}/vertices")
    graph.edges.write.mode("overwrite").parquet(f"{out_dir}/edges")
    return g.Graph(
        spark.read.parquet(f"{out_dir}/vertices"), spark.read.parquet(f"{out_dir}/edges")
    )


def distinct_station_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct start or end name, with whether it starts and ends trips."""
    cur = current_trips(load_trips(spark, data_dir), ["start_station_name", "end_station_name"])
    return g.endpoint_vertices(cur, "start_station_name", "end_station_name")


def station_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals per station, busiest first."""
    return g.in_degrees(station_graph(spark, data_dir).edges).orderBy(F.desc("inDegree"), "id")


def station_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures per station, busiest first."""
    return g.out_degrees(station_graph(spark, data_dir).edges).orderBy(F.desc("outDegree"), "id")


def station_degree_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-degree over out-degree for stations that have both."""
    return g.degree_ratio(station_graph(spark, data_dir).edges).orderBy(F.desc("degreeRatio"), "id")


def station_top_routes(spark: SparkSession, data_dir: str, station: str = HUB_STATION, n: int = 10) -> DataFrame:
    """The ``n`` busiest routes starting or ending at ``station``."""
    return g.top_routes(station_graph(spark, data_dir).edges, n, station)


def busiest_routes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` busiest routes of the whole network, self-loops included."""
    return g.top_routes(station_graph(spark, data_dir).edges, n)


def station_edge_subgraph(spark: SparkSession, data_dir: str, station: str = HUB_STATION) -> DataFrame:
    """Edges touching ``station`` (with their trip ids); the vertex set stays whole.

    ``station_subgraph`` returns the full :class:`Graph`; this job returns
    its edge table.
    """
    return station_subgraph(spark, data_dir, station).edges


def station_subgraph(spark: SparkSession, data_dir: str, station: str = HUB_STATION) -> g.Graph:
    """The subgraph of edges touching ``station``, keeping every vertex."""
    graph = station_graph(spark, data_dir, ["trip_id"])
    sub = graph.subgraph((F.col("src") == station) | (F.col("dst") == station))
    return g.Graph(sub.vertices, sub.edges.select("trip_id", "src", "dst"))


def route_reciprocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips each way between every pair of different connected stations."""
    return g.route_reciprocity(station_graph(spark, data_dir).edges)


def station_degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many stations have each total degree (in plus out)."""
    return g.degree_histogram(station_graph(spark, data_dir))


def trip_edge_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeatable 20% edge sample: MD5 of the trip id below a fixed cut."""
    return sampled_station_graph(spark, data_dir).edges


def sampled_station_graph(spark: SparkSession, data_dir: str) -> g.Graph:
    """Station graph with the repeatable 20% edge sample and every vertex."""
    graph = station_graph(spark, data_dir, ["trip_id"])
    edges = hash_sample(graph.edges, "trip_id").select("trip_id", "src", "dst")
    return g.Graph(graph.vertices, edges)


def sampled_graph_summary(spark: SparkSession, data_dir: str, fraction: float = 0.2) -> DataFrame:
    """Full graph size against a fresh, unseeded Bernoulli edge sample."""
    graph = station_graph(spark, data_dir)
    v = graph.vertices.agg(F.count("*").alias("vertices"))
    flagged = graph.edges.select(F.rand() < F.lit(fraction)).toDF("kept")
    e = flagged.agg(
        F.count("*").alias("edges"), F.count(F.when(F.col("kept"), 1)).alias("sampled_edges")
    )
    return v.crossJoin(e)
