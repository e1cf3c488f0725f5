"""Streams resume after a stop without losing or repeating rows."""

from __future__ import annotations

import datetime as dt

from wayline.plans.flights import clean_flights
from wayline.sources.tables import FLIGHT_HEADER
from wayline.streaming.flights import run_flight_cleaning, run_text_cleaning

# Made-up airline lines (same layout as the landed text).
LINE = "2007,1,15,1,905,900,1115,1100,AA,10,N1,130,120,110,15,5,LGA,ORD,733,8,12,0,,0,0,0,0,0,0"


def test_flight_stream_restarts(spark, tmp_path):
    landing, out, ck = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ck")
    first = spark.createDataFrame([("2007/a.csv", i, LINE) for i in range(1, 4)], "file string, line_no bigint, value string")
    second = spark.createDataFrame(
        [("2007/a.csv", 2, LINE), ("2008/b.csv", 1, LINE.replace("2007", "2008", 1))], "file string, line_no bigint, value string"
    )
    first.write.mode("append").parquet(landing)
    assert run_flight_cleaning(spark, landing, out, ck).count() == 3
    second.write.mode("append").parquet(landing)
    result = run_flight_cleaning(spark, landing, out, ck)
    want = clean_flights(first.unionByName(second))
    assert sorted(map(tuple, result.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_text_files_are_cleaned_as_they_arrive(spark, tmp_path):
    landing, out, ck = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ck")

    def deliver(name: str, lines: list[str]) -> None:
        (landing / name).parent.mkdir(parents=True, exist_ok=True)
        (landing / name).write_text("\n".join(lines) + "\n")

    def clean() -> list[tuple]:
        rows = run_text_cleaning(spark, str(landing), out, ck)
        return sorted((r["file"], r["line_no"], r["year"], r["ArrDelay"]) for r in rows.collect())

    deliver("2007/a.csv", [FLIGHT_HEADER, LINE, "", LINE.replace("733", "7O3"), LINE])
    first = [("2007/a.csv", 2, 2007, 15.0), ("2007/a.csv", 5, 2007, 15.0)]
    assert clean() == first
    assert clean() == first
    deliver("2008/b c.csv", [LINE])
    assert clean() == first + [("2008/b c.csv", 1, 2008, 15.0)]
    bad = spark.read.parquet(f"{out}/quarantine").select("file", "line_no", "value").collect()
    assert [tuple(r) for r in bad] == [("2007/a.csv", 4, LINE.replace("733", "7O3"))]
