"""Landing bike trips: typing, quarantine, upserts and the station directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import precise_time, whole_second_time
from wayline.functions.text import integer_or_null
from wayline.operators.dedup import latest_per_key
from wayline.operators.merge import VersionedTable, keep_latest
from wayline.plans.trips import current_trips, load_trips
from wayline.session import work_dir
from wayline.sources.tables import read_table

DIGITS = r"^[0-9]+\z"


def _coordinate(text: Column) -> Column:
    """Decimal degrees; the placeholder '0.0' means unknown."""
    return F.when(text == "0.0", F.lit(None).cast("double")).otherwise(text.try_cast("double"))


def typed_trip_columns() -> list[Column]:
    """Typed columns of a landed trip row, in table order."""
    c = F.col
    return [
        c("trip_id").cast("bigint").alias("trip_id"),
        integer_or_null(c("duration_sec")).alias("duration_sec"),
        precise_time(c("start_time")).alias("start_time"),
        precise_time(c("end_time")).alias("end_time"),
        integer_or_null(c("start_station_id"), "bigint").alias("start_station_id"),
        c("start_station_name"),
        _coordinate(c("start_station_latitude")).alias("start_station_latitude"),
        _coordinate(c("start_station_longitude")).alias("start_station_longitude"),
        integer_or_null(c("end_station_id"), "bigint").alias("end_station_id"),
        c("end_station_name"),
        _coordinate(c("end_station_latitude")).alias("end_station_latitude"),
        _coordinate(c("end_station_longitude")).alias("end_station_longitude"),
        integer_or_null(c("bike_id"), "bigint").alias("bike_id"),
        c("user_type"),
        integer_or_null(c("member_birth_year")).alias("member_birth_year"),
        c("member_gender"),
        (c("bike_share_for_all_trip") == "Yes").alias("bike_share_for_all_trip"),
        c("source_file"),
        c("loaded_at"),
    ]


def _times_parse() -> Column:
    return precise_time(F.col("start_time")).isNotNull() & precise_time(F.col("end_time")).isNotNull()


def typed_trips(current: DataFrame) -> DataFrame:
    """Current trips whose start and end times parse, typed to the microsecond."""
    return current.where(_times_parse()).select(*typed_trip_columns())


def quarantined_trips(current: DataFrame) -> DataFrame:
    """Current trips with an unparsable start or end time, as landed."""
    return current.where(~F.coalesce(_times_parse(), F.lit(False)))


def trip_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed trips with revisions applied, and the quarantine; return the trips written.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    path = out_dir or work_dir(spark, "trip-ingest")
    write_trip_ingest(load_trips(spark, data_dir), path)
    return spark.read.parquet(f"{path}/trips").drop("start_month")


def write_trip_ingest(raw: DataFrame, out_dir: str) -> None:
    """Write the typed table partitioned by start month, and the quarantine.

    Both writes overwrite, so re-running on the same deliveries leaves the
    tables unchanged.  The current trips are found once and kept for both.
    """
    current = current_trips(raw).persist()
    typed = typed_trips(current).withColumn("start_month", F.date_format("start_time", "yyyy-MM"))
    try:
        typed.write.mode("overwrite").partitionBy("start_month").parquet(f"{out_dir}/trips")
        quarantined_trips(current).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        current.unpersist()


# Columns of the upserted trips table.
UPSERT_COLUMNS = (
    "trip_id",
    "start_time",
    "end_time",
    "duration_sec",
    "start_station_name",
    "end_station_name",
    "bike_id",
    "source_file",
    "loaded_at",
)


def upsert_deliveries(spark: SparkSession, deliveries: DataFrame, table_path: str) -> DataFrame:
    """Merge every not-yet-applied delivery into the trips table at ``table_path``.

    A delivery is the rows sharing ``(source_file, loaded_at)``.  Deliveries
    already in the commit log are skipped, so a rerun or a resume after a
    stop never applies one twice.  Pending deliveries are merged in one
    pass: per ``trip_id`` the latest ``loaded_at`` wins and ties go to the
    stored row, then to the earlier-applied delivery, which is the outcome of
    applying them one by one in ``(loaded_at, source_file)`` order.
    """
    table = VersionedTable(spark, table_path)
    rows = deliveries.select(*UPSERT_COLUMNS)
    applied = table.log()
    if applied is not None:
        rows = rows.join(applied.select("source_file", "loaded_at"), ["source_file", "loaded_at"], "left_anti")
    pending_keys = rows.select("source_file", "loaded_at").distinct()
    if pending_keys.limit(1).count() == 0:
        current = table.read()
        return current if current is not None else spark.createDataFrame([], deliveries.select(*UPSERT_COLUMNS).schema)
    merged = keep_latest(
        table.read(),
        rows,
        ["trip_id"],
        [F.col("loaded_at").desc()],
        [F.col("source_file").asc()],
    )
    return table.commit(merged, table.current_version() + 1, tags=pending_keys)


def trip_upsert(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Apply every landed delivery to a trips table keyed by ``trip_id``.

    ``table_path`` defaults to a new table under the shared checkpoint folder.
    """
    path = table_path or work_dir(spark, "trips-upsert")
    return upsert_deliveries(spark, load_trips(spark, data_dir), path).select(*UPSERT_COLUMNS)


def station_catalog(stations: DataFrame, trips: DataFrame) -> DataFrame:
    """The station directory refreshed from trips, one row per known id.

    Each current trip with a valid start gives two endpoints; ids must be
    digits.  Per id the latest endpoint (largest start second, then trip id,
    the end before the start) supplies name and position; ids only in the
    directory keep their directory values, and no directory id is dropped.
    """
    current = current_trips(
        trips,
        [
            "start_time",
            "start_station_id",
            "start_station_name",
            "start_station_latitude",
            "start_station_longitude",
            "end_station_id",
            "end_station_name",
            "end_station_latitude",
            "end_station_longitude",
        ],
    )
    t = whole_second_time(F.col("start_time"))

    def side(prefix: str, rank: int) -> Column:
        return F.struct(
            F.col(f"{prefix}_station_id").alias("id_text"),
            F.col(f"{prefix}_station_name").alias("name"),
            F.col(f"{prefix}_station_latitude").try_cast("double").alias("lat"),
            F.col(f"{prefix}_station_longitude").try_cast("double").alias("lon"),
            F.lit(rank).alias("side"),
        )

    endpoints = (
        current.where(t.isNotNull())
        .select("trip_id", t.alias("t"), F.explode(F.array(side("start", 0), side("end", 1))).alias("e"))
        .select("trip_id", "t", "e.*")
        .where(F.col("id_text").rlike(DIGITS))
        .withColumn("station_id", F.col("id_text").try_cast("bigint"))
        .where(F.col("station_id").isNotNull())
    )
    latest = latest_per_key(
        endpoints, ["station_id"], [F.col("t").desc(), F.col("trip_id").desc(), F.col("side").desc()]
    ).select("station_id", "name", "lat", "lon", F.col("t").alias("last_seen"))
    directory = stations.select(
        "station_id",
        F.col("station_name").alias("dir_name"),
        F.col("latitude").alias("dir_lat"),
        F.col("longitude").alias("dir_lon"),
        F.lit(True).alias("in_directory"),
    )
    both = directory.join(latest, "station_id", "full_outer")
    seen = F.col("last_seen").isNotNull()
    return both.select(
        "station_id",
        F.when(seen, F.col("name")).otherwise(F.col("dir_name")).alias("station_name"),
        F.when(seen, F.col("lat")).otherwise(F.col("dir_lat")).alias("latitude"),
        F.when(seen, F.col("lon")).otherwise(F.col("dir_lon")).alias("longitude"),
        "last_seen",
        F.coalesce("in_directory", F.lit(False)).alias("in_directory"),
    )


def station_catalog_merge(spark: SparkSession, data_dir: str, table_path: str | None = None) -> DataFrame:
    """Merge trip endpoints into the station directory table and return it.

    Stations already in the table stay, also when neither the directory nor the
    trips mention them any more; of two states of a station the one seen last
    wins, and the new one if they are equally old.  The merged directory is committed as a new version of the table at
    ``table_path`` (default: a new table under the shared checkpoint folder).
    """
    path = table_path or work_dir(spark, "station-catalog")
    catalog = station_catalog(read_table(spark, data_dir, "stations"), load_trips(spark, data_dir))
    table = VersionedTable(spark, path)
    stored = table.read()
    if stored is not None:
        both = stored.withColumn("_new", F.lit(0)).unionByName(catalog.withColumn("_new", F.lit(1)))
        catalog = latest_per_key(both, ["station_id"], [F.desc_nulls_last("last_seen"), F.desc("_new")]).drop("_new")
    return table.commit(catalog, table.current_version() + 1)
