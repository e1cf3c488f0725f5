"""Airline cleaning and typing on hand-written lines."""

from __future__ import annotations

import pytest

from wayline.plans import flights
from wayline.sources.tables import FLIGHT_HEADER

# Made-up flight lines in the 29-field layout; lines 5-7 are cancelled,
# diverted and leaving ORD, line 8 holds a letter inside Distance.
LINES = [
    "2007,1,15,1,905,900,1115,1100,AA,10,N1,130,120,110,15,5,LGA,ORD,733,8,12,0,,0,0,0,0,0,0",
    "2007,2,3,6,2400,2330,146,130,UA,11,N2,106,120,90,16,30,DCA,ORD,612,6,10,0,,0,0,0,0,0,0",
    "2007,2,4,7,5,10,200,200,UA,12,N3,115,110,95,0,-5,DCA,ORD,612,9,11,0,,0,0,0,0,0,0",
    "2007,10,9,2,1200,1200,1359,1400,AA,13,N4,119,120,100,-1,0,LGA,ORD,733,9,10,0,,0,0,0,0,0,0",
    "2007,3,1,4,NA,700,NA,900,AA,14,N5,NA,120,NA,NA,NA,LGA,ORD,733,0,0,1,B,0,0,0,0,0,0",
    "2007,3,2,5,700,700,NA,900,AA,15,N6,NA,120,NA,NA,0,LGA,ORD,733,0,10,0,,1,0,0,0,0,0",
    "2007,3,3,6,700,700,900,900,AA,16,N7,120,120,100,0,0,ORD,LGA,733,10,10,0,,0,0,0,0,0,0",
    "2007,3,4,7,700,700,900,900,AA,17,N8,120,120,100,0,0,LGA,ORD,7O3,10,10,0,,0,0,0,0,0,0",
]


@pytest.fixture
def lines_dir(spark, table_dir):
    rows = [("2007/flights-1.csv", 1, FLIGHT_HEADER)]
    rows += [("2007/flights-1.csv", i + 2, v) for i, v in enumerate(LINES)]
    rows += [("2007/flights-1.csv", 2, LINES[0])]  # a repeated copy of line 2
    rows += [("2008/flights-2.csv", 1, FLIGHT_HEADER + "\r"), ("2008/flights-2.csv", 2, LINES[0].replace("2007", "2008", 1) + "\r")]
    df = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    return table_dir(flight_lines=df)


def test_clean_rows(spark, lines_dir):
    rows = {(r["file"], r["line_no"]): r for r in flights.flight_etl(spark, lines_dir).collect()}
    assert len(rows) == 5
    first = rows[("2007/flights-1.csv", 2)]
    assert (first["DepTime"], first["ArrTime"], first["ArrDelay"], first["year"]) == (545, 675, 15.0, 2007)
    assert rows[("2007/flights-1.csv", 3)]["DepTime"] == 1440
    assert rows[("2007/flights-1.csv", 4)]["DepTime"] == 5
    assert rows[("2008/flights-2.csv", 2)]["year"] == 2008


def test_bad_numbers_are_quarantined(spark, lines_dir):
    bad = flights.flight_bad_numbers(spark, lines_dir).collect()
    assert [(r["line_no"], r["field_index"], r["field_value"]) for r in bad] == [(9, 18, "7O3")]
    q = flights.quarantined_flights(flights.load_flight_lines(spark, lines_dir)).collect()
    assert [r["line_no"] for r in q] == [9]


def test_header_removal_keeps_carriage_return_header(spark, lines_dir):
    kept = flights.flight_header_removal(spark, lines_dir).collect()
    assert len(kept) == 11  # 12 rows, one of them the 2007 header
    assert any(r["value"] == FLIGHT_HEADER + "\r" for r in kept)


def test_typed_all(spark, lines_dir):
    typed = {(r["file"], r["line_no"]): r for r in flights.flight_typed_all(spark, lines_dir).collect()}
    assert ("2007/flights-1.csv", 9) not in typed  # letter inside Distance
    cancelled = typed[("2007/flights-1.csv", 6)]
    assert cancelled["Cancelled"] is True and cancelled["DepTime"] is None and cancelled["CancellationCode"] == "B"
    assert typed[("2008/flights-2.csv", 2)]["LateAircraftDelay"] == 0


def test_file_report(spark, lines_dir):
    r = {x["file"]: x.asDict() for x in flights.flight_file_report(spark, lines_dir).collect()}
    assert r["2007/flights-1.csv"]["repeated_rows"] == 1
    assert r["2007/flights-1.csv"]["data_lines"] == 8
    assert r["2008/flights-2.csv"]["crlf_lines"] == 2 and r["2008/flights-2.csv"]["header_lines"] == 1


def test_minute_of_day_expression(spark):
    from pyspark.sql import functions as F

    from wayline.functions.clock import minute_of_day

    df = spark.createDataFrame([("5",), ("905",), ("2400",), ("-905",), ("NA",), ("9O5",)], "v string")
    got = [r[0] for r in df.select(minute_of_day(F.col("v"))).collect()]
    assert got == [5, 545, 1440, -545, None, None]
