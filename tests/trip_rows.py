"""Build small bike_trips tables in the landed layout (all data columns text)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wayline.sources.tables import TRIP_TEXT_COLUMNS

LOADED = dt.datetime(2018, 2, 1, 3, 0)


def trips_frame(spark: SparkSession, rows, source_file: str = "trips-2018-01.csv", loaded_at=LOADED) -> DataFrame:
    """``rows`` are (trip_id, start name, end name, bike, start_time, end_time[, extra dict])."""
    out = []
    for r in rows:
        trip_id, start, end, bike, t0, t1 = r[:6]
        extra = r[6] if len(r) > 6 else {}
        rec = {c: None for c in TRIP_TEXT_COLUMNS}
        rec.update(
            duration_sec="0",
            start_time=t0,
            end_time=t1,
            start_station_name=start,
            end_station_name=end,
            bike_id=str(bike),
            user_type="Subscriber",
            bike_share_for_all_trip="No",
        )
        rec.update(extra)
        out.append(
            (trip_id, *[rec[c] for c in TRIP_TEXT_COLUMNS], extra.get("source_file", source_file), extra.get("loaded_at", loaded_at))
        )
    schema = (
        "trip_id bigint, "
        + ", ".join(f"{c} string" for c in TRIP_TEXT_COLUMNS)
        + ", source_file string, loaded_at timestamp_ntz"
    )
    return spark.createDataFrame(out, schema)


# A hand-sized trip graph made up for the golden cases: stations A-F, four bikes.
GOLDEN = [
    (1, "A", "B", 1, "2018-01-01 08:00:00.1000", "2018-01-01 08:10:00.0000"),
    (2, "B", "C", 1, "2018-01-01 08:20:00.9000", "2018-01-01 08:30:00.0000"),
    (3, "C", "A", 1, "2018-01-01 08:40:00.0000", "2018-01-01 08:50:00.0000"),
    (4, "A", "B", 2, "2018-01-01 09:00:00.1000", "2018-01-01 09:05:00.0000"),
    (5, "B", "A", 2, "2018-01-01 09:10:00.0000", "2018-01-01 09:15:00.0000"),
    (6, "A", "A", 2, "2018-01-01 09:20:00.0000", "2018-01-01 09:25:00.0000"),
    (7, "C", "D", 3, "2018-01-01 10:00:00.0000", "2018-01-01 10:05:00.0000"),
    (8, "E", "F", 4, "2018-01-01 11:00:00.0000", "2018-01-01 11:05:00.0000"),
]
