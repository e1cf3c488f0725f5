"""Sources: landed Parquet tables and the layouts of the raw deliveries.

The jobs work on two raw layouts:

* airline text as ``(file, line_no, value)``: one row per physical line of a
  delivered file, line break removed (a Windows line end leaves its ``\\r``);
* bike trips as CSV rows read with their header, every column a string.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 29 column names of the airline on-time files, in field order.
FLIGHT_HEADER = (
    "Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,"
    "UniqueCarrier,FlightNum,TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,"
    "ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,TaxiOut,Cancelled,"
    "CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
    "LateAircraftDelay"
)

FLIGHT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType(), False),
        T.StructField("line_no", T.LongType(), False),
        T.StructField("value", T.StringType(), False),
    ]
)

# Columns of a landed trip row; all data columns are text as delivered.
TRIP_TEXT_COLUMNS = (
    "duration_sec",
    "start_time",
    "end_time",
    "start_station_id",
    "start_station_name",
    "start_station_latitude",
    "start_station_longitude",
    "end_station_id",
    "end_station_name",
    "end_station_latitude",
    "end_station_longitude",
    "bike_id",
    "user_type",
    "member_birth_year",
    "member_gender",
    "bike_share_for_all_trip",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the landed Parquet table ``name`` from the folder ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
