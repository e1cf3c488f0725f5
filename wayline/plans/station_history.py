"""What happens at a station over time: its balance of bikes, and the names it goes by.

A busy station has a large share of all trips.  Both jobs first settle each station's
days on their own, so no task gets more than one day of it, and then join the days'
summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.functions.clock import whole_second_time
from wayline.functions.text import integer_or_null
from wayline.plans.trips import current_trips, load_trips
from wayline.session import work_dir
from wayline.sources.tables import read_table


def station_dock_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: bikes taken and brought, and the lowest and highest running balance against its docks.

    The balance starts at 0; changes within one second apply together.
    """
    trips = current_trips(load_trips(spark, data_dir), ["start_station_id", "end_station_id", "start_time", "end_time"])
    ends = F.array(
        *(
            F.struct(
                integer_or_null(F.col(f"{end}_station_id"), "bigint").alias("station_id"),
                whole_second_time(F.col(f"{end}_time")).alias("t"),
                F.lit(change).alias("change"),
            )
            for end, change in (("start", -1), ("end", 1))
        )
    )
    moves = trips.select(F.explode(ends).alias("m")).select("m.*").dropna()
    seconds = moves.groupBy("station_id", F.to_date("t").alias("day"), "t").agg(
        F.count_if(F.col("change") < 0).alias("departures"), F.count_if(F.col("change") > 0).alias("arrivals")
    )
    net = F.col("arrivals") - F.col("departures")
    in_day = Window.partitionBy("station_id", "day").orderBy("t")
    days = seconds.withColumn("balance", F.sum(net).over(in_day)).groupBy("station_id", "day")
    days = days.agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.min("balance").alias("lowest"),
        F.max("balance").alias("highest"),
    )
    earlier = Window.partitionBy("station_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("before", F.coalesce(F.sum(net).over(earlier), F.lit(0)))
    balances = days.groupBy("station_id").agg(
        F.sum("departures").alias("departures"),
        F.sum("arrivals").alias("arrivals"),
        F.min(F.col("before") + F.col("lowest")).alias("lowest"),
        F.max(F.col("before") + F.col("highest")).alias("highest"),
    )
    stations = read_table(spark, data_dir, "stations").select("station_id", "station_name", "capacity")
    known = stations.join(balances, "station_id", "left")
    zero = F.lit(0).cast("bigint")
    known = known.withColumns(
        {
            "departures": F.coalesce("departures", zero),
            "arrivals": F.coalesce("arrivals", zero),
            "lowest": F.least(F.coalesce("lowest", zero), zero),
            "highest": F.greatest(F.coalesce("highest", zero), zero),
        }
    )
    known = known.withColumn("swing", F.col("highest") - F.col("lowest"))
    return known.withColumn("over_capacity", F.col("swing") > F.col("capacity"))


def station_name_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dated versions of each station's name as trips give them, and return them.

    Names count as the same if they differ only in case and spaces.  A version is an
    unbroken run of trip ends with one name; it is called by its most frequent
    spelling and lasts until the next one begins.  ``out_dir`` defaults to a new folder
    under the shared checkpoint folder.
    """
    columns = ["start_station_id", "end_station_id", "start_station_name", "end_station_name", "start_time"]
    trips = current_trips(load_trips(spark, data_dir), columns)
    ends = F.array(
        *(
            F.struct(F.col(f"{end}_station_id").alias("station_id"), F.lit(i).alias("end"), tidy.alias("name"))
            for i, end in enumerate(("start", "end"))
            for tidy in [F.regexp_replace(F.btrim(f"{end}_station_name", F.lit(" ")), " +", " ")]
        )
    )
    seen = trips.select("trip_id", whole_second_time(F.col("start_time")).alias("t"), F.explode(ends).alias("e"))
    seen = seen.select("e.*", "t", "trip_id").dropna().withColumns({"day": F.to_date("t"), "key": F.lower("name")})

    place = F.struct("t", "trip_id", "end")
    in_day = Window.partitionBy("station_id", "day").orderBy("t", "trip_id", "end")
    changed = ~F.lag("key").over(in_day).eqNullSafe(F.col("key"))
    seen = seen.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(in_day))
    # Spellings of each run within a day; from here on a day has few rows.
    spellings = seen.groupBy("station_id", "day", "run", "key", "name").agg(F.count("*").alias("n"), F.min(place).alias("at"))
    runs = spellings.groupBy("station_id", "day", "run", "key").agg(
        F.min("at").alias("at"), F.collect_list(F.struct("name", "n")).alias("spellings")
    )
    by_day = Window.partitionBy("station_id").orderBy("day", "run")
    runs = runs.withColumn("renamed", ~F.lag("key").over(by_day).eqNullSafe(F.col("key")))
    runs = runs.withColumn("version", F.count_if("renamed").over(by_day).cast("int"))
    names = runs.select("station_id", "version", "at.t", F.explode("spellings").alias("s"))
    names = names.groupBy("station_id", "version", "s.name").agg(F.sum("s.n").alias("n"), F.min("t").alias("t"))
    versions = names.groupBy("station_id", "version").agg(
        F.min_by("name", F.struct(-F.col("n"), "name")).alias("station_name"),
        F.min("t").alias("valid_from"),
        F.sum("n").alias("endpoints"),
    )
    following = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("version"))
    history = versions.select(
        "station_id", "version", "station_name", "valid_from", following.alias("valid_to"), "endpoints"
    )
    path = out_dir or work_dir(spark, "station-names")
    history.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
