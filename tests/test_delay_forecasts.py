"""Tuned and preflight delay models; the small flights are made up."""

from __future__ import annotations

import pytest

from wayline.plans import delay_forecasts

# file, line_no, TailNum, CRSDepTime, CRSArrTime, Origin, Dest, ArrDelay, Cancelled
FLIGHTS = [
    ("f", 1, "N1", 100, 200, "AAA", "BBB", 50, False),
    ("f", 2, "N1", 230, 300, "BBB", "CCC", 5, False),  # 50 late, but only 30 are known at 230
    ("f", 3, "N1", 400, 500, "CCC", "DDD", -9, False),
    ("f", 4, "N1", 510, 600, "XXX", "EEE", 0, False),  # comes from elsewhere
    ("f", 5, "N1", 620, 700, "EEE", "FFF", 0, True),
    ("f", 6, "N1", 630, 700, "EEE", "FFF", None, False),  # the cancelled one is passed over
    ("f", 7, "N1", 720, 800, "FFF", "GGG", 0, False),  # nothing known of the one before
    ("f", 8, "N2", 720, 800, "GGG", "HHH", 7, False),
    ("f", 9, "N2", 790, 900, "HHH", "III", 7, False),  # planned before the aircraft is there
]


def test_inbound_delay_is_what_is_known_at_departure(spark):
    columns = "file string, line_no long, TailNum string, CRSDepTime int, CRSArrTime int, Origin string, Dest string"
    typed = spark.createDataFrame(FLIGHTS, f"{columns}, ArrDelay int, Cancelled boolean")
    typed = typed.selectExpr("*", "false AS Diverted", "2008 AS Year", "1 AS Month", "2 AS DayofMonth")
    found = {row.line_no: row.inbound_delay for row in delay_forecasts.inbound_delays(typed).collect()}
    assert found == {1: None, 2: 30, 3: 5, 4: None, 6: 0, 7: None, 8: None, 9: None}
