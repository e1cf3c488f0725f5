"""Trip preparation shared by the bike-share jobs.

Landed trip rows may repeat (a file delivered twice) and may be revised (a
later ``-rev`` file with the same ``trip_id``).  The *current* trips keep,
per ``trip_id``, the row with the latest ``loaded_at``; this one window is the
entry point of every trip job.  Station names are the graph's vertex
identity and are compared exactly, spaces and case included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import epoch_seconds, whole_second_time
from wayline.operators.dedup import latest_per_key
from wayline.operators.graph import Graph, build_graph
from wayline.sources.tables import read_table

# The busiest hub; default station of the single-station route jobs.
HUB_STATION = "Central Rail Terminal (Main Concourse)"


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ``bike_trips`` table."""
    return read_table(spark, data_dir, "bike_trips")


def current_trips(trips: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``trip_id`` the row with the latest ``loaded_at``.

    Ties (copies of one delivery) go to the larger ``source_file`` so the
    choice is deterministic.  ``columns`` narrows the rows before the
    shuffle; the keys are always kept.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["trip_id", "loaded_at", "source_file", *columns]))
        trips = trips.select(*keep)
    return latest_per_key(
        trips, ["trip_id"], [F.col("loaded_at").desc(), F.col("source_file").desc()]
    )


def with_start_second(trips: DataFrame, name: str = "t") -> DataFrame:
    """Add ``name``: start time in whole seconds since the epoch (NULL if invalid)."""
    return trips.withColumn(name, epoch_seconds(whole_second_time(F.col("start_time"))))


def trip_graph(current: DataFrame, edge_columns: Sequence[str] = ()) -> Graph:
    """Station graph of current trips: names are vertices, trips are edges."""
    return build_graph(current, "start_station_name", "end_station_name", edge_columns)


def station_graph(spark: SparkSession, data_dir: str, edge_columns: Sequence[str] = ()) -> Graph:
    """Read ``bike_trips`` and build the station graph of its current trips."""
    cur = current_trips(
        load_trips(spark, data_dir),
        ["start_station_name", "end_station_name", *edge_columns],
    )
    return trip_graph(cur, edge_columns)


def round_trip_legs(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Legs for round-trip search: current trips with both names and a valid start.

    Columns: ``trip_id``, ``bike_id``, ``src``, ``dst``, ``t`` (whole seconds)
    and any ``extra`` trip columns.
    """
    cur = current_trips(
        load_trips(spark, data_dir),
        ["bike_id", "start_station_name", "end_station_name", "start_time", *extra],
    )
    legs = with_start_second(cur).select(
        "trip_id",
        "bike_id",
        F.col("start_station_name").alias("src"),
        F.col("end_station_name").alias("dst"),
        "t",
        *[c for c in extra if c != "start_time"],
        *(["start_time"] if "start_time" in extra else []),
    )
    return legs.where(F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("t").isNotNull())
