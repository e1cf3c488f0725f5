"""Reports over current bike trips: timing, flows, usage, data quality.

All jobs take ``(spark, data_dir)``, read ``bike_trips`` and keep the
current trips first.  ``t`` is the start time cut to whole seconds; trip
``seconds`` is the whole-second end minus the whole-second start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import epoch_seconds, whole_second_time
from wayline.functions.text import integer_or_null
from wayline.operators.graph import route_counts
from wayline.operators.sequence import consecutive_pairs
from wayline.plans.trips import current_trips, load_trips, station_graph
from wayline.sources.tables import read_table

# Rank error of the percentile sketches is 1 / QUANTILE_ACCURACY of the group size.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def _timed(cur: DataFrame) -> DataFrame:
    """Add whole-second ``start_second``/``end_second`` and ``seconds`` between them."""
    start = whole_second_time(F.col("start_time"))
    end = whole_second_time(F.col("end_time"))
    return cur.select(
        "*",
        start.alias("start_second"),
        end.alias("end_second"),
        (epoch_seconds(end) - epoch_seconds(start)).alias("seconds"),
    )


def trip_start_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per current trip: start and end cut to whole seconds and the seconds between."""
    cur = current_trips(load_trips(spark, data_dir), ["start_time", "end_time"])
    return _timed(cur).select("trip_id", "start_second", "end_second", "seconds")


def route_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route: trips with a known duration and their min, max and mean seconds."""
    cur = current_trips(
        load_trips(spark, data_dir),
        ["start_station_name", "end_station_name", "start_time", "end_time"],
    )
    timed = _timed(cur).where(
        F.col("start_station_name").isNotNull()
        & F.col("end_station_name").isNotNull()
        & F.col("seconds").isNotNull()
    )
    return timed.groupBy(
        F.col("start_station_name").alias("src"), F.col("end_station_name").alias("dst")
    ).agg(
        F.count("*").alias("trips"),
        F.min("seconds").alias("min_seconds"),
        F.max("seconds").alias("max_seconds"),
        F.avg("seconds").alias("mean_seconds"),
    )


def route_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station: approximate median and 90th-percentile ride seconds.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hub
    station is summarised map-side like any other.
    """
    cur = current_trips(load_trips(spark, data_dir), ["start_station_name", "start_time", "end_time"])
    timed = _timed(cur).where(F.col("start_station_name").isNotNull() & F.col("seconds").isNotNull())
    q = F.percentile_approx("seconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        timed.groupBy(F.col("start_station_name").alias("station"))
        .agg(F.count("*").alias("trips"), q.alias("q"))
        .select("station", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def station_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station: exact trips and a HyperLogLog estimate of distinct bikes."""
    cur = current_trips(load_trips(spark, data_dir), ["start_station_name", "bike_id"])
    return (
        cur.where(F.col("start_station_name").isNotNull())
        .groupBy(F.col("start_station_name").alias("station"))
        .agg(
            F.count("*").alias("trips"),
            F.approx_count_distinct("bike_id", DISTINCT_RSD).alias("bikes"),
        )
    )


def heavy_routes_approx(spark: SparkSession, data_dir: str, min_share: float = 0.005) -> DataFrame:
    """Routes carrying at least ``min_share`` of all trips, with their counts.

    Counts are exact: one aggregate with map-side partial counts, so the
    reported count has no error and the share cut is exact.  The total is a
    one-row aggregate over the same route counts.
    """
    routes = route_counts(station_graph(spark, data_dir).edges)
    total = routes.agg(F.sum("count").alias("total"))
    return (
        routes.crossJoin(total)
        .where(F.col("count") >= F.col("total") * F.lit(min_share))
        .select(
            "src",
            "dst",
            F.col("count").alias("approx_count"),
            (F.col("count") / F.col("total")).alias("share"),
        )
    )


def station_daily_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and day: departures, arrivals and net change (arrivals - departures)."""
    cur = current_trips(
        load_trips(spark, data_dir),
        ["start_station_name", "end_station_name", "start_time", "end_time"],
    )
    moves = cur.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_name").alias("station"),
                    F.to_date(whole_second_time(F.col("start_time"))).alias("day"),
                    F.lit(1).alias("dep"),
                    F.lit(0).alias("arr"),
                ),
                F.struct(
                    F.col("end_station_name").alias("station"),
                    F.to_date(whole_second_time(F.col("end_time"))).alias("day"),
                    F.lit(0).alias("dep"),
                    F.lit(1).alias("arr"),
                ),
            )
        ).alias("m")
    ).select("m.*")
    flow = (
        moves.where(F.col("station").isNotNull() & F.col("day").isNotNull())
        .groupBy("station", "day")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    return flow.withColumn("net", F.col("arrivals") - F.col("departures"))


def station_hourly_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start station and hour of day (0-23): departures over the whole period."""
    cur = current_trips(load_trips(spark, data_dir), ["start_station_name", "start_time"])
    t = whole_second_time(F.col("start_time"))
    return (
        cur.where(F.col("start_station_name").isNotNull() & t.isNotNull())
        .groupBy(F.col("start_station_name").alias("station"), F.hour(t).alias("hour"))
        .agg(F.count("*").alias("departures"))
    )


def bike_daily_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bike and day of the start: trips started and seconds ridden."""
    cur = current_trips(load_trips(spark, data_dir), ["bike_id", "start_time", "end_time"])
    timed = _timed(cur).where(F.col("start_second").isNotNull())
    return timed.groupBy("bike_id", F.to_date("start_second").alias("day")).agg(
        F.count("*").alias("trips"),
        F.coalesce(F.sum("seconds"), F.lit(0)).cast("bigint").alias("ride_seconds"),
    )


def bike_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive trips of a bike where the next starts away from where the last ended.

    Trips are ordered per bike by start second, then trip id.  Pairs are
    formed day by day and across day boundaries, so one very busy bike is
    spread over many tasks.
    """
    cur = current_trips(
        load_trips(spark, data_dir),
        ["bike_id", "start_station_name", "end_station_name", "start_time"],
    )
    legs = cur.select(
        "bike_id",
        "trip_id",
        "start_station_name",
        "end_station_name",
        epoch_seconds(whole_second_time(F.col("start_time"))).alias("t"),
    ).where(F.col("t").isNotNull())
    pairs = consecutive_pairs(
        legs,
        group="bike_id",
        chunk=F.floor(F.col("t") / 86400),
        order=["t", "trip_id"],
        columns=["start_station_name", "end_station_name"],
    )
    return pairs.where(
        F.col("prev_end_station_name").isNotNull()
        & F.col("next_start_station_name").isNotNull()
        & (F.col("prev_end_station_name") != F.col("next_start_station_name"))
    ).select(
        "bike_id",
        F.col("prev_trip_id").alias("from_trip_id"),
        F.col("next_trip_id").alias("to_trip_id"),
        F.col("prev_end_station_name").alias("from_station"),
        F.col("next_start_station_name").alias("to_station"),
    )


def _endpoints(cur: DataFrame) -> DataFrame:
    """Start and end (station_id, name) pairs of trips, ignoring incomplete pairs."""
    pairs = cur.select(
        F.explode(
            F.array(
                F.struct(
                    F.col("start_station_id").alias("station_id"),
                    F.col("start_station_name").alias("name"),
                ),
                F.struct(
                    F.col("end_station_id").alias("station_id"),
                    F.col("end_station_name").alias("name"),
                ),
            )
        ).alias("p")
    ).select("p.*")
    return pairs.where(F.col("station_id").isNotNull() & F.col("name").isNotNull())


def station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station ids reported under two or more distinct names, with those names."""
    cur = current_trips(
        load_trips(spark, data_dir),
        ["start_station_id", "start_station_name", "end_station_id", "end_station_name"],
    )
    per_name = _endpoints(cur).groupBy("station_id", "name").agg(F.count("*").alias("n"))
    return (
        per_name.groupBy("station_id")
        .agg(
            F.array_sort(F.collect_list("name")).alias("names"),
            F.sum("n").cast("bigint").alias("endpoints"),
        )
        .where(F.size("names") >= 2)
    )


def station_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip station ids checked against the directory: presence and name mismatches."""
    cur = current_trips(
        load_trips(spark, data_dir),
        ["start_station_id", "start_station_name", "end_station_id", "end_station_name"],
    )
    per_name = _endpoints(cur).groupBy("station_id", "name").agg(F.count("*").alias("n"))
    directory = read_table(spark, data_dir, "stations").select(
        F.col("station_id").alias("dir_id"), F.col("station_name").alias("dir_name")
    )
    checked = per_name.join(
        directory, integer_or_null(F.col("station_id"), "bigint") == F.col("dir_id"), "left"
    )
    return checked.groupBy("station_id").agg(
        F.max(F.col("dir_id").isNotNull()).alias("in_directory"),
        F.sum("n").cast("bigint").alias("endpoints"),
        F.sum(
            F.when(F.col("dir_id").isNotNull() & (F.col("name") != F.col("dir_name")), F.col("n")).otherwise(0)
        )
        .cast("bigint")
        .alias("mismatched"),
    )


QUALITY_ISSUES = (
    "repeated_rows",
    "revised_trips",
    "late_rows",
    "null_start_station",
    "null_end_station",
    "bad_start_time",
    "end_before_start",
    "over_one_day",
    "zero_coordinates",
    "untidy_names",
)


def trip_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per known defect of the landed trips with its count (zero included)."""
    raw = load_trips(spark, data_dir)
    distinct_rows = raw.distinct()
    rows = raw.agg(F.count("*").alias("rows"))
    distinct = distinct_rows.agg(F.count("*").alias("distinct_rows"))
    revised = (
        distinct_rows.groupBy("trip_id")
        .agg(F.count("*").alias("versions"))
        .agg(F.count(F.when(F.col("versions") >= 2, 1)).alias("revised_trips"))
    )
    cur = current_trips(raw)
    t = whole_second_time(F.col("start_time"))
    end = whole_second_time(F.col("end_time"))
    file_month = F.regexp_extract("source_file", r"(\d{4}-\d{2})", 1)
    untidy = r"^ | $|  "
    coords = [
        "start_station_latitude",
        "start_station_longitude",
        "end_station_latitude",
        "end_station_longitude",
    ]
    zero = F.lit(False)
    for c in coords:
        zero = zero | F.coalesce(F.col(c) == "0.0", F.lit(False))
    seconds = epoch_seconds(end) - epoch_seconds(t)
    current = cur.agg(
        F.count(F.when((file_month != "") & (file_month > F.date_format(t, "yyyy-MM")), 1)).alias("late_rows"),
        F.count(F.when(F.col("start_station_name").isNull(), 1)).alias("null_start_station"),
        F.count(F.when(F.col("end_station_name").isNull(), 1)).alias("null_end_station"),
        F.count(F.when(t.isNull(), 1)).alias("bad_start_time"),
        F.count(F.when(end < t, 1)).alias("end_before_start"),
        F.count(F.when(seconds > 86400, 1)).alias("over_one_day"),
        F.count(F.when(zero, 1)).alias("zero_coordinates"),
        F.count(
            F.when(
                F.coalesce(F.col("start_station_name").rlike(untidy), F.lit(False))
                | F.coalesce(F.col("end_station_name").rlike(untidy), F.lit(False)),
                1,
            )
        ).alias("untidy_names"),
    )
    wide = (
        rows.crossJoin(distinct)
        .crossJoin(revised)
        .crossJoin(current)
        .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows"))
    )
    stack = ", ".join(f"'{name}', CAST({name} AS BIGINT)" for name in QUALITY_ISSUES)
    return wide.selectExpr(f"stack({len(QUALITY_ISSUES)}, {stack}) AS (issue, trips)")


def bike_idle_gaps(spark: SparkSession, data_dir: str, long_idle_seconds: int = 86400) -> DataFrame:
    """Idle time of each bike between consecutive trips.

    Trips with a valid start are ordered per bike by start second, then trip
    id; ``idle_seconds`` is the next trip's start minus the previous trip's
    end (whole seconds; NULL when that end is invalid, negative when trips
    overlap).  ``long_idle`` flags gaps of at least ``long_idle_seconds``.
    """
    cur = current_trips(load_trips(spark, data_dir), ["bike_id", "start_time", "end_time"])
    legs = cur.select(
        "bike_id",
        "trip_id",
        epoch_seconds(whole_second_time(F.col("start_time"))).alias("t"),
        epoch_seconds(whole_second_time(F.col("end_time"))).alias("end_t"),
    ).where(F.col("t").isNotNull())
    pairs = consecutive_pairs(legs, group="bike_id", chunk=F.floor(F.col("t") / 86400), order=["t", "trip_id"], columns=["end_t"])
    idle = F.col("next_t") - F.col("prev_end_t")
    return pairs.select(
        "bike_id",
        F.col("prev_trip_id").alias("from_trip_id"),
        F.col("next_trip_id").alias("to_trip_id"),
        idle.cast("bigint").alias("idle_seconds"),
        (idle >= long_idle_seconds).alias("long_idle"),
    )
