"""Summaries of typed and cleaned flights, and the aircraft rotation jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.operators.motifs import quickest_cycles
from wayline.plans.flights import load_clean_flights, load_typed_flights
from wayline.sources.tables import read_table

# Rank error of the percentile sketch is 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10000


def completed_flights(typed: DataFrame) -> DataFrame:
    """Flights that were neither cancelled nor diverted and have an arrival delay."""
    return typed.where(
        (F.col("Cancelled") == F.lit(False)) & (F.col("Diverted") == F.lit(False)) & F.col("ArrDelay").isNotNull()
    )


def route_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and route: flights, late flights (> 15 min) and delay averages."""
    done = completed_flights(load_typed_flights(spark, data_dir))
    return done.groupBy("Year", "Origin", "Dest").agg(
        F.count("*").alias("flights"),
        F.count(F.when(F.col("ArrDelay") > 15, 1)).alias("late_flights"),
        F.avg("ArrDelay").alias("mean_arr_delay"),
        F.avg("DepDelay").alias("mean_dep_delay"),
        F.max("ArrDelay").alias("max_arr_delay"),
    )


def ord_arrival_delay_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned ORD arrivals per year, month and carrier in the three delay classes."""
    clean = load_clean_flights(spark, data_dir)
    d = F.col("ArrDelay")
    return clean.groupBy("year", "Month", "UniqueCarrier").agg(
        F.count("*").alias("flights"),
        F.count(F.when(d < 0, 1)).alias("early"),
        F.count(F.when((d >= 0) & (d < 15), 1)).alias("on_time"),
        F.count(F.when(d >= 15, 1)).alias("late"),
        F.count(F.when(d > 15, 1)).alias("binary_late"),
    )


def carrier_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per carrier and year: scheduled, cancelled and diverted flights with reasons.

    Counting happens before the carrier names are attached, so the join
    sees one row per (year, carrier).
    """
    typed = load_typed_flights(spark, data_dir)
    cancelled = F.col("Cancelled") == F.lit(True)
    counts = typed.groupBy("Year", "UniqueCarrier").agg(
        F.count("*").alias("scheduled"),
        F.count(F.when(cancelled, 1)).alias("cancelled"),
        F.count(F.when(F.col("Diverted") == F.lit(True), 1)).alias("diverted"),
        *[
            F.count(F.when(cancelled & (F.col("CancellationCode") == code), 1)).alias(f"code_{code.lower()}")
            for code in ("A", "B", "C", "D")
        ],
    )
    carriers = read_table(spark, data_dir, "carriers").select(
        F.col("code").alias("UniqueCarrier"), "description"
    )
    return counts.join(carriers, "UniqueCarrier", "left").select(
        "Year",
        "UniqueCarrier",
        "description",
        "scheduled",
        "cancelled",
        "diverted",
        "code_a",
        "code_b",
        "code_c",
        "code_d",
        (F.col("cancelled") / F.col("scheduled")).alias("cancel_rate"),
    )


def delay_by_departure_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of late ORD arrivals per scheduled departure hour (0-24) and year."""
    clean = load_clean_flights(spark, data_dir).withColumn("hour", F.expr("CRSDepTime div 60").cast("int"))
    return (
        clean.groupBy("year", "hour")
        .agg(
            F.count("*").alias("flights"),
            F.count(F.when(F.col("ArrDelay") > 15, 1)).alias("late"),
            F.avg("DepDelay").alias("mean_dep_delay"),
        )
        .select("year", "hour", "flights", "late", (F.col("late") / F.col("flights")).alias("late_share"), "mean_dep_delay")
    )


def delay_quantiles_by_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year and carrier: approximate 50th, 90th and 99th arrival-delay percentiles."""
    done = completed_flights(load_typed_flights(spark, data_dir))
    q = F.percentile_approx("ArrDelay", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        done.groupBy("Year", "UniqueCarrier")
        .agg(F.count("*").alias("flights"), q.alias("q"))
        .select(
            "Year",
            "UniqueCarrier",
            "flights",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def flight_date() -> Column:
    """Calendar date of a typed flight row; NULL for an impossible date."""
    text = F.format_string("%04d-%02d-%02d", F.col("Year"), F.col("Month"), F.col("DayofMonth"))
    return F.try_to_date(text, "yyyy-MM-dd")


def tail_daily_rotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per aircraft and day: legs, first origin, last destination and broken links.

    Legs are ordered by scheduled departure, then file and line.  A group is
    one aircraft's day, so its size is bounded by what one plane can fly.
    """
    typed = load_typed_flights(spark, data_dir)
    legs = typed.where((F.col("Cancelled") == F.lit(False)) & F.col("TailNum").isNotNull()).select(
        "TailNum", flight_date().alias("date"), "CRSDepTime", "file", "line_no", "Origin", "Dest", "DepDelay"
    )
    w = Window.partitionBy("TailNum", "date").orderBy("CRSDepTime", "file", "line_no")
    linked = legs.withColumn("prev_dest", F.lag("Dest").over(w))
    order_key = F.struct(
        F.col("CRSDepTime").isNotNull(), "CRSDepTime", "file", "line_no"
    )
    return linked.groupBy("TailNum", "date").agg(
        F.count("*").alias("legs"),
        F.min_by("Origin", order_key).alias("first_origin"),
        F.max_by("Dest", order_key).alias("last_dest"),
        F.count(F.when(F.col("Origin") != F.col("prev_dest"), 1)).alias("broken_links"),
        F.coalesce(F.sum("DepDelay"), F.lit(0)).cast("bigint").alias("total_dep_delay"),
    )


def aircraft_round_trips(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` quickest same-aircraft rotations a -> b -> c -> a in time order.

    Time is minutes since 2007-01-01 00:00 of the scheduled departure.
    """
    typed = load_typed_flights(spark, data_dir)
    start = F.lit("2007-01-01").cast("date")
    legs = typed.where(
        (F.col("Cancelled") == F.lit(False))
        & F.col("TailNum").isNotNull()
        & F.col("Origin").isNotNull()
        & F.col("Dest").isNotNull()
        & F.col("CRSDepTime").isNotNull()
    ).select(
        F.col("Origin").alias("src"),
        F.col("Dest").alias("dst"),
        "TailNum",
        (F.datediff(flight_date(), start).cast("bigint") * 1440 + F.col("CRSDepTime")).alias("t"),
        "file",
        "line_no",
    ).where(F.col("t").isNotNull())
    cycles = quickest_cycles(legs, "TailNum", "t", ["file", "line_no"], n, within=12 * 60)
    return cycles.select(
        F.col("ab_TailNum").alias("TailNum"),
        F.col("ab_src").alias("a"),
        F.col("bc_src").alias("b"),
        F.col("ca_src").alias("c"),
        F.col("duration").alias("minutes"),
        "ab_file",
        "ab_line_no",
    )


def airport_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airport and flight date: departures, arrivals and net change, over flown legs.

    Each leg that was not cancelled counts as a departure at its origin and
    an arrival at its destination on its scheduled date.  Diverted legs landed
    elsewhere, so they only depart.
    """
    typed = load_typed_flights(spark, data_dir)
    legs = typed.where(F.col("Cancelled") == F.lit(False)).select(flight_date().alias("day"), "Origin", "Dest", "Diverted")
    moves = legs.select(
        "day",
        F.explode(
            F.array(
                F.struct(F.col("Origin").alias("airport"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(
                    F.when(~F.col("Diverted"), F.col("Dest")).alias("airport"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("m"),
    ).select("day", "m.*")
    flow = (
        moves.where(F.col("airport").isNotNull() & F.col("day").isNotNull())
        .groupBy("airport", "day")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))
