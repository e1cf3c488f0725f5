"""Jobs that write tables: what they leave on disk, late deliveries and second merges."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.trip_rows import trips_frame
from wayline.functions.clock import minute_of_day
from wayline.operators.graph import Graph
from wayline.operators.pagerank import pagerank_until_stable
from wayline.plans import flights, station_graph, trip_landing


def test_flight_tables_and_quarantine(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    rows = flights.flight_etl(spark, folder, str(tmp_path / "etl"))
    first = rows.count()
    assert first == flights.load_clean_flights(spark, folder).count() > 0
    assert [r.year for r in spark.read.parquet(f"{tmp_path}/etl/training").select("year").distinct().collect()] == [2007]
    assert flights.flight_etl(spark, folder, str(tmp_path / "etl")).count() == first
    typed = flights.flight_typed_all(spark, folder, str(tmp_path / "typed"))
    expected = flights.load_typed_flights(spark, folder)
    assert typed.dtypes == expected.dtypes
    assert typed.exceptAll(expected).count() == expected.exceptAll(typed).count() == 0
    assert spark.read.parquet(f"{tmp_path}/typed/quarantine").columns == ["file", "line_no", "value"]


def test_trip_tables_and_graph(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    trips = trip_landing.trip_ingest(spark, folder, str(tmp_path / "trips"))
    before = trips.count()
    assert trip_landing.trip_ingest(spark, folder, str(tmp_path / "trips")).count() == before > 0
    bad = spark.read.parquet(f"{tmp_path}/trips/quarantine")
    assert bad.join(trips, "trip_id").count() == 0
    sizes = station_graph.trip_graph_build(spark, folder, str(tmp_path / "graph")).first()
    assert spark.read.parquet(f"{tmp_path}/graph/vertices").count() == sizes.vertices
    assert spark.read.parquet(f"{tmp_path}/graph/edges").count() == sizes.edges


def test_second_catalog_merge_keeps_stations(spark, table_dir, tmp_path):
    schema = "station_id bigint, station_name string, latitude double, longitude double"
    stations = spark.createDataFrame([(1, "One", 0.0, 0.0)], schema)

    def merge(station: str, name: str, day: int):
        ends = {"start_station_id": station, "end_station_id": station}
        trip = (day, name, name, 1, f"2018-01-{day:02d} 08:00:00", f"2018-01-{day:02d} 09:00:00", ends)
        folder = table_dir(stations=stations, bike_trips=trips_frame(spark, [trip]))
        merged = trip_landing.station_catalog_merge(spark, folder, str(tmp_path / "catalog"))
        return {r.station_id: r.station_name for r in merged.collect()}

    assert merge("12", "Twelve", 9) == {1: "One", 12: "Twelve"}
    assert merge("13", "Thirteen", 10) == {1: "One", 12: "Twelve", 13: "Thirteen"}
    assert merge("12", "Older name", 2) == {1: "One", 12: "Twelve", 13: "Thirteen"}


def test_text_before_a_line_end_is_no_number(spark):
    texts = spark.createDataFrame([("1100",), ("1100\r",), ("1100\n",)], "t string")
    assert [r[0] for r in texts.select(minute_of_day(F.col("t"))).collect()] == [660, None, None]


def test_pagerank_that_does_not_settle_is_an_error(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c")], "src string, dst string")
    graph = Graph(spark.createDataFrame([("a",), ("b",), ("c",)], "id string"), edges)
    with pytest.raises(RuntimeError, match="still moves"):
        pagerank_until_stable(graph, max_iter=3)
