"""How flights depend on each other: aircraft that pass delays on, and connections through a hub."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.plans.flight_reports import flight_date
from wayline.plans.flights import load_typed_flights

# Arrival delay in minutes from which a flight counts as late, exclusive.
LATE_AFTER = 15
HUB = "ORD"
# Minutes between a connection's planned arrival and departure.
SHORTEST_STOP, LONGEST_STOP = 30, 180
# Minutes that passengers need to change planes.
CHANGE_TIME = 30


def delay_cascades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of late flights by one aircraft on one day, each late flight feeding the next.

    A late flight continues the run of the aircraft's flight just before it if that
    was late, too, and arrived where this one leaves.  One row per run, with its
    first flight, length and total delay; runs of one flight are included.
    """
    day = ["TailNum", "Year", "Month", "DayofMonth"]
    order = ["CRSDepTime", "file", "line_no"]
    legs = load_typed_flights(spark, data_dir).where("NOT Cancelled AND NOT Diverted")
    legs = legs.select(*day, *order, "Origin", "Dest", "ArrDelay").dropna()
    in_day = Window.partitionBy(*day).orderBy(*order)
    late = F.col("ArrDelay") > LATE_AFTER
    follows = F.lag(late).over(in_day) & (F.lag("Dest").over(in_day) == F.col("Origin"))
    legs = legs.withColumns({"late": late, "starts": late & ~F.coalesce(follows, F.lit(False))})
    legs = legs.withColumn("run", F.count_if("starts").over(in_day)).where("late")
    place = F.struct(*order)
    runs = legs.groupBy(*day, "run").agg(
        F.min_by(F.struct("file", "line_no", "Origin", "ArrDelay"), place).alias("first"),
        F.max_by("Dest", place).alias("last_dest"),
        F.count("*").alias("legs"),
        F.sum("ArrDelay").alias("total_delay"),
    )
    return runs.select(
        "first.file",
        "first.line_no",
        "TailNum",
        "Year",
        F.col("first.Origin").alias("origin"),
        "last_dest",
        "legs",
        F.col("first.ArrDelay").alias("first_delay"),
        "total_delay",
    )


def ord_missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, carrier and pair of airports: connections through the hub, and those missed for a late arrival.

    A connection is an arrival and a flight of the same carrier planned 30 to 180
    minutes after it, not back to where it came from.  It is missed if the plane
    leaves less than 30 minutes after the landing.

    Flights are matched by carrier and stretches of time as long as the longest stop,
    so each arrival only meets the departures of two stretches.
    """
    flights = load_typed_flights(spark, data_dir).where("NOT Cancelled")
    midnight = F.unix_date(flight_date()).cast("bigint") * 1440
    next_day = F.when(F.col("CRSArrTime") < F.col("CRSDepTime") - 720, 1440).otherwise(0)
    due = midnight + F.col("CRSArrTime") + next_day
    planned = midnight + F.col("CRSDepTime")
    arrivals = flights.where((F.col("Dest") == HUB) & ~F.col("Diverted")).select(
        "Year", "UniqueCarrier", "Origin", due.alias("due"), (due + F.col("ArrDelay")).alias("landed")
    )
    onward = flights.where(F.col("Origin") == HUB).select(
        "UniqueCarrier", "Dest", planned.alias("planned"), (planned + F.col("DepDelay")).alias("leaves")
    )
    first, last = (F.floor((F.col("due") + stop) / LONGEST_STOP) for stop in (SHORTEST_STOP, LONGEST_STOP))
    arrivals = arrivals.dropna().withColumn("stretch", F.explode(F.sequence(first, last)))
    onward = onward.dropna().withColumn("stretch", F.floor(F.col("planned") / LONGEST_STOP))
    connections = arrivals.join(onward, ["UniqueCarrier", "stretch"]).where(
        (F.col("planned") - F.col("due")).between(SHORTEST_STOP, LONGEST_STOP) & (F.col("Dest") != F.col("Origin"))
    )
    missed = F.count_if(F.col("leaves") < F.col("landed") + CHANGE_TIME)
    counts = connections.groupBy("Year", "UniqueCarrier", "Origin", "Dest").agg(
        F.count("*").alias("connections"), missed.alias("missed")
    )
    return counts.withColumn("missed_share", F.col("missed") / F.col("connections"))
