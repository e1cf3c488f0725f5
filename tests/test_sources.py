"""Raw readers: airline text files to (file, line_no, value) and trip CSV files."""

from __future__ import annotations

import bz2

from wayline.plans.flights import clean_flights
from wayline.sources import FLIGHT_HEADER, land_csv, land_text, read_landed

# Made-up airline lines in the 29-field layout.
LINE = "2007,1,15,1,905,900,1115,1100,AA,10,N1,130,120,110,15,5,LGA,ORD,733,8,12,0,,0,0,0,0,0,0"


def test_landed_airline_text_keeps_line_numbers_and_carriage_returns(spark, tmp_path):
    (tmp_path / "in" / "2007").mkdir(parents=True)
    (tmp_path / "in" / "2008").mkdir()
    (tmp_path / "in" / "2007" / "a.csv.bz2").write_bytes(bz2.compress(f"{FLIGHT_HEADER}\n{LINE}\n{LINE}\n".encode()))
    (tmp_path / "in" / "2008" / "b.csv.bz2").write_bytes(
        bz2.compress(f"{FLIGHT_HEADER}\r\n{LINE.replace('2007', '2008', 1)}\r\n".encode())
    )
    land_text(spark, str(tmp_path / "in"), str(tmp_path / "table"))
    lines = read_landed(spark, str(tmp_path / "table"))
    got = sorted((r["file"], r["line_no"], r["value"]) for r in lines.collect())
    assert got == [
        ("2007/a.csv", 1, FLIGHT_HEADER),
        ("2007/a.csv", 2, LINE),
        ("2007/a.csv", 3, LINE),
        ("2008/b.csv", 1, FLIGHT_HEADER + "\r"),
        ("2008/b.csv", 2, LINE.replace("2007", "2008", 1) + "\r"),
    ]
    years = sorted(r["year"] for r in clean_flights(lines).collect())
    assert years == [2007, 2007, 2008]


def test_landed_trip_csv_keeps_text(spark, tmp_path):
    path = tmp_path / "in" / "trips-2018-01.csv"
    path.parent.mkdir()
    path.write_text(
        "duration_sec,start_time,end_time,start_station_name,end_station_name,bike_id\n"
        "573,2018-01-01 00:14:58.7348,2018-01-01 00:24:31.2421,A ,B,0042\n"
    )
    land_csv(spark, str(path.parent), str(tmp_path / "table"), ["start_station_name", "bike_id"])
    rows = read_landed(spark, str(tmp_path / "table")).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r["bike_id"] == "0042" and r["start_station_name"] == "A " and r["source_file"] == "trips-2018-01.csv"
