"""Trip landing: typing and quarantine, keyed upserts, station directory merge."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.trip_rows import trips_frame
from wayline.plans import trip_landing as tl

T0 = "2018-01-01 08:00:00.1234"
T1 = "2018-01-01 08:10:00"


def test_typing_and_quarantine(spark):
    # Made-up trips, one with an impossible date and one without a start time.
    rows = [
        (1, "A", "B", 7, T0, T1, {"start_station_id": "10", "start_station_latitude": "0.0", "bike_share_for_all_trip": "Yes"}),
        (2, "A", "B", 7, "2018-02-30 08:00:00", T1),  # impossible date
        (3, "A", "B", 7, None, T1),
    ]
    cur = trips_frame(spark, rows)
    typed = tl.typed_trips(cur).collect()
    assert [r["trip_id"] for r in typed] == [1]
    r = typed[0]
    assert r["start_time"] == dt.datetime(2018, 1, 1, 8, 0, 0, 123400)
    assert r["start_station_id"] == 10 and r["start_station_latitude"] is None and r["bike_share_for_all_trip"] is True
    assert sorted(x["trip_id"] for x in tl.quarantined_trips(cur).collect()) == [2, 3]


def test_upsert_applies_revisions_once(spark, tmp_path):
    first = trips_frame(spark, [(1, "A", "B", 7, T0, T1), (2, "B", "C", 7, T0, T1)])
    late = dt.datetime(2018, 2, 12, 9, 30)
    revision = trips_frame(
        spark, [(2, "B", "C", 7, T0, "2018-01-01 08:20:00")], source_file="trips-2018-01-rev.csv", loaded_at=late
    )
    path = str(tmp_path / "table")
    tl.upsert_deliveries(spark, first, path)
    after = tl.upsert_deliveries(spark, first.unionByName(revision), path)
    got = {r["trip_id"]: r["end_time"] for r in after.collect()}
    assert got == {1: T1, 2: "2018-01-01 08:20:00"}
    again = tl.upsert_deliveries(spark, first.unionByName(revision), path)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, after.collect()))
    stale = trips_frame(spark, [(2, "B", "C", 7, T0, "2018-01-01 09:00:00")], source_file="old.csv", loaded_at=dt.datetime(2018, 1, 1))
    kept = {r["trip_id"]: r["end_time"] for r in tl.upsert_deliveries(spark, stale, path).collect()}
    assert kept[2] == "2018-01-01 08:20:00"


def test_station_catalog_merge(spark):
    # A made-up directory and trips; "x1" is a deliberately malformed station id.
    stations = spark.createDataFrame(
        [(10, "Old name", 1.0, 2.0, 5, "Central"), (11, "Quiet", 3.0, 4.0, None, "North")],
        "station_id bigint, station_name string, latitude double, longitude double, capacity int, district string",
    )
    trips = trips_frame(
        spark,
        [
            (1, "New name", "Elsewhere", 7, "2018-01-01 08:00:00", T1,
             {"start_station_id": "10", "end_station_id": "12", "start_station_latitude": "1.5",
              "start_station_longitude": "2.5", "end_station_latitude": "9.0", "end_station_longitude": "9.5"}),
            (2, "Bad", "Bad", 7, "2018-01-01 07:00:00", T1, {"start_station_id": "x1", "end_station_id": "10"}),
        ],
    )
    got = {r["station_id"]: r.asDict() for r in tl.station_catalog(stations, trips).collect()}
    assert set(got) == {10, 11, 12}
    assert got[10]["station_name"] == "New name" and got[10]["latitude"] == 1.5 and got[10]["in_directory"]
    assert got[11]["station_name"] == "Quiet" and got[11]["last_seen"] is None
    assert got[12]["station_name"] == "Elsewhere" and not got[12]["in_directory"]
