"""Airline on-time text: cleaning, typing and delivery checks.

Input rows are ``(file, line_no, value)``, one per physical line of a
delivered file; the file's folder is its year (``2007/...``).  A line is
split at every comma with no quote handling and no trimming, and fields are
read by 0-based position.  Rows repeating a ``(file, line_no)`` are copies of
one line and count once.

Two typed outputs:

* ``clean_flights`` - the model input: ORD arrivals that were not
  cancelled and have a known arrival delay, 15 typed fields;
* ``typed_flights`` - every data line, all 29 fields typed, for the
  summaries and the airport graph.

A line whose numbers do not parse is quarantined with its text, never
silently dropped or coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.functions.clock import minute_of_day
from wayline.functions.text import DECIMAL_TEXT, INTEGER_TEXT, integer_or_null, split_fields
from wayline.session import work_dir
from wayline.sources.tables import FLIGHT_HEADER, read_table

HEADER_NAMES = FLIGHT_HEADER.split(",")
N_FIELDS = len(HEADER_NAMES)

# Integer fields of the cleaned table: ActualElapsedTime, CRSElapsedTime, AirTime, DepDelay, Distance.
CLEAN_INT_FIELDS = {11: "ActualElapsedTime", 12: "CRSElapsedTime", 13: "AirTime", 15: "DepDelay", 18: "Distance"}
# Clock fields turned into minutes after midnight.
CLOCK_FIELDS = {4: "DepTime", 5: "CRSDepTime", 6: "ArrTime", 7: "CRSArrTime"}
# Fields checked when cleaning: clocks, the integers and ArrDelay (14).
CLEAN_CHECKED = (4, 5, 6, 7, 11, 12, 13, 14, 15, 18)

# Text fields of the fully typed table.
TEXT_FIELDS = (8, 10, 16, 17, 22)
FLAG_FIELDS = (21, 23)


def load_flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed ``flight_lines`` table."""
    return read_table(spark, data_dir, "flight_lines")


def field(i: int) -> Column:
    """Field ``i`` of the split line in column ``f``; NULL when the line is shorter."""
    return F.get(F.col("f"), i)


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``f``, the comma-split fields of ``value``."""
    return lines.withColumn("f", split_fields("value"))


def file_year(file: Column) -> Column:
    """The year folder holding ``file`` (``2008/flights-1.csv`` gives 2008)."""
    return F.regexp_extract(file, r"(?:^|/)([0-9]{4})/[^/]*\z", 1).try_cast("int")


def once(f: Column, test) -> Column:
    """Evaluate ``test`` on the split fields ``f`` with the split computed once.

    Filters are pushed below projections with the split substituted into
    every reference; binding the array through a one-element ``forall``
    keeps it a single evaluation per line.
    """
    return F.forall(F.array(f), test)


def _passes_filter(a: Column) -> Column:
    return (F.size(a) >= 22) & (F.get(a, 21) == "0") & (F.get(a, 17) == "ORD") & (F.get(a, 14) != "NA")


def _ord_arrival(lines: DataFrame) -> DataFrame:
    """Lines passing the cleaning filter: not cancelled, into ORD, known arrival delay."""
    return with_fields(lines).where(once(F.col("f"), _passes_filter))


def _valid_number(text: Column, i: int) -> Column:
    if i == 14:
        return F.coalesce(text.rlike(DECIMAL_TEXT) & text.try_cast("double").isNotNull(), F.lit(False))
    return F.coalesce(text.rlike(INTEGER_TEXT) & text.try_cast("int").isNotNull(), F.lit(False))


def _clean_valid(i: int) -> Column:
    return _valid_number(field(i), i)


def _clean_all_valid() -> Column:
    def test(a: Column) -> Column:
        cond = F.lit(True)
        for i in CLEAN_CHECKED:
            cond = cond & _valid_number(F.get(a, i), i)
        return cond

    return once(F.col("f"), test)


def clean_flights(lines: DataFrame) -> DataFrame:
    """Typed ORD arrivals with a known delay, one row per distinct line.

    The filter runs before the duplicate removal, so only the kept tenth of
    the text is shuffled; repeated rows are whole-row copies, so they
    collapse in a hash aggregate on the three raw columns.  Lines with an unparsable number are excluded
    here and listed by ``quarantined_flights``.
    """
    kept = _ord_arrival(lines).where(_clean_all_valid()).select("file", "line_no", "value").distinct()
    typed = with_fields(kept).select(
        "file",
        "line_no",
        file_year(F.col("file")).alias("year"),
        field(1).alias("Month"),
        field(2).alias("DayofMonth"),
        field(3).alias("DayOfWeek"),
        *[minute_of_day(field(i)).alias(name) for i, name in CLOCK_FIELDS.items()],
        field(8).alias("UniqueCarrier"),
        field(11).cast("int").alias("ActualElapsedTime"),
        field(12).cast("int").alias("CRSElapsedTime"),
        field(13).cast("int").alias("AirTime"),
        field(14).cast("double").alias("ArrDelay"),
        field(15).cast("int").alias("DepDelay"),
        field(16).alias("Origin"),
        field(18).cast("int").alias("Distance"),
    )
    return typed


def quarantined_flights(lines: DataFrame) -> DataFrame:
    """ORD-arrival lines that pass the filter but hold an unparsable number."""
    bad = _ord_arrival(lines).where(~_clean_all_valid())
    return bad.select("file", "line_no", "value").distinct()


def load_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned ORD arrivals of a data folder; ``year`` 2007 is training, 2008 test."""
    return clean_flights(load_flight_lines(spark, data_dir))


def flight_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the training table (2007), the test table (2008) and the quarantine; return both tables' rows.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    path = out_dir or work_dir(spark, "flight-etl")
    write_flight_etl(load_flight_lines(spark, data_dir), path)
    return spark.read.parquet(f"{path}/training", f"{path}/test")


def write_flight_etl(lines: DataFrame, out_dir: str) -> None:
    """Write ``training`` (2007), ``test`` (2008) and ``quarantine`` Parquet tables.

    The delivered text is read once; the three tables are written from its few
    ORD arrivals, which Spark keeps until the last is done.
    """
    arrivals = _ord_arrival(lines).select("file", "line_no", "value").persist()
    clean = clean_flights(arrivals)
    try:
        clean.where(F.col("year") == 2007).write.mode("overwrite").parquet(f"{out_dir}/training")
        clean.where(F.col("year") == 2008).write.mode("overwrite").parquet(f"{out_dir}/test")
        quarantined_flights(arrivals).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    finally:
        arrivals.unpersist()


def flight_bad_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ORD-arrival line and invalid number field: its position and text."""
    lines = load_flight_lines(spark, data_dir).dropDuplicates(["file", "line_no"])
    considered = _ord_arrival(lines)
    checks = F.array(
        *[
            F.struct(F.lit(i).alias("field_index"), field(i).alias("field_value"), _clean_valid(i).alias("ok"))
            for i in CLEAN_CHECKED
        ]
    )
    return (
        considered.select("file", "line_no", F.explode(checks).alias("c"))
        .where(~F.coalesce(F.col("c.ok"), F.lit(False)))
        .select("file", "line_no", "c.field_index", "c.field_value")
    )


def _missing_to_null(text: Column) -> Column:
    return F.when((text == "NA") | (text == ""), F.lit(None)).otherwise(text)


INT_FIELDS = [i for i in range(N_FIELDS) if i not in TEXT_FIELDS and i not in FLAG_FIELDS]


def _is_data_line(a: Column) -> Column:
    return (F.size(a) >= N_FIELDS) & (F.get(a, 0) != "Year")


def _integer_fields_valid(a: Column) -> Column:
    """Every integer field is missing ('NA' or empty) or an optional minus and digits fitting an int."""
    ints = F.array(*[F.get(a, i) for i in INT_FIELDS])
    return F.forall(ints, lambda x: x.rlike(r"^(NA)?\z") | (x.rlike(INTEGER_TEXT) & x.try_cast("int").isNotNull()))


def _minutes(v: Column) -> Column:
    rem = v % 100
    return (((v - rem) / 100).cast("int") * 60 + rem).cast("int")


def _typed_columns() -> tuple[list[Column], Column]:
    """Typed columns of all 29 fields, read from ``g``, and the validity test on ``f``.

    ``g`` holds the fields with 'NA' and empty text as NULL.  Rows are typed
    only after the validity test, so integer fields need a plain cast.
    """
    cols: list[Column] = []
    for i, name in enumerate(HEADER_NAMES):
        text = F.get(F.col("g"), i)
        if i in TEXT_FIELDS:
            cols.append(text.alias(name))
        elif i in FLAG_FIELDS:
            cols.append((text == "1").alias(name))
        elif i in CLOCK_FIELDS:
            cols.append(_minutes(text.try_cast("int")).alias(name))
        else:
            cols.append(text.try_cast("int").alias(name))
    return cols, once(F.col("f"), _integer_fields_valid)


def _typed_input(lines: DataFrame) -> DataFrame:
    """Data lines with ``f`` (fields, a final carriage return removed) and ``g`` (missing as NULL)."""
    split = F.split(F.regexp_replace("value", "\r\\z", ""), ",", -1)
    rows = lines.select("file", "line_no", "value", split.alias("f"))
    rows = rows.where(once(F.col("f"), _is_data_line))
    return rows.withColumn("g", F.transform("f", lambda x: F.when(~x.isin("NA", ""), x)))


def typed_flights(lines: DataFrame) -> DataFrame:
    """Every data line (29 or more fields, not a header) typed into named columns.

    'NA' and empty fields are NULL; clock fields become minutes after
    midnight; flags become booleans.  Lines with a non-integer in an integer
    field are left to ``quarantined_typed_flights``.
    """
    cols, valid = _typed_columns()
    return _typed_input(lines.distinct()).where(valid).select("file", "line_no", *cols)


def quarantined_typed_flights(lines: DataFrame) -> DataFrame:
    """Data lines holding a non-integer in an integer field; only these are shuffled to drop repeats."""
    _, valid = _typed_columns()
    return _typed_input(lines).where(~valid).select("file", "line_no", "value").distinct()


def load_typed_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """All airline data lines of a data folder, typed into the 29 named columns."""
    return typed_flights(load_flight_lines(spark, data_dir))


def flight_typed_all(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all airline data lines typed into the 29 named columns, and the quarantine; return the lines written.

    ``out_dir`` defaults to a new folder under the shared checkpoint folder.
    """
    path = out_dir or work_dir(spark, "flights-typed")
    lines = load_flight_lines(spark, data_dir)
    write_typed_flights(lines, path)
    return spark.read.parquet(f"{path}/flights").select(typed_flights(lines).columns)


def write_typed_flights(lines: DataFrame, out_dir: str) -> None:
    """Write the typed table partitioned by Year and Month, plus its quarantine."""
    typed_flights(lines).write.mode("overwrite").partitionBy("Year", "Month").parquet(f"{out_dir}/flights")
    quarantined_typed_flights(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def flight_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: line counts by kind, to catch bad deliveries early."""
    raw = load_flight_lines(spark, data_dir)
    per_file_rows = raw.groupBy("file").agg(F.count("*").alias("rows"))
    lines = raw.dropDuplicates(["file", "line_no"])
    n = F.size(split_fields("value"))
    is_header = F.regexp_replace("value", "\r\\z", "") == FLIGHT_HEADER
    kinds = lines.groupBy("file").agg(
        F.count("*").alias("lines"),
        F.count(F.when(is_header, 1)).alias("header_lines"),
        F.count(F.when(F.col("value") == "", 1)).alias("empty_lines"),
        F.count(F.when((n < N_FIELDS) & (F.col("value") != ""), 1)).alias("short_lines"),
        F.count(F.when(n > N_FIELDS, 1)).alias("long_lines"),
        F.count(F.when(F.col("value").endswith("\r"), 1)).alias("crlf_lines"),
        F.count(F.when((n == N_FIELDS) & ~is_header, 1)).alias("data_lines"),
        F.max("line_no").alias("max_line_no"),
    )
    return per_file_rows.join(kinds, "file").select(
        "file",
        "rows",
        "lines",
        (F.col("rows") - F.col("lines")).alias("repeated_rows"),
        "header_lines",
        "empty_lines",
        "short_lines",
        "long_lines",
        "crlf_lines",
        "data_lines",
        "max_line_no",
    )


def flight_header_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row whose text differs from the first line of the 2007 input.

    The header is found with one global ``min_by`` aggregate; its one-row
    result is joined to every line (a single-row side, so a broadcast).
    """
    raw = load_flight_lines(spark, data_dir)
    header = (
        raw.where(file_year(F.col("file")) == 2007)
        .agg(F.min_by("value", F.struct("file", "line_no")).alias("header"))
    )
    return (
        raw.crossJoin(F.broadcast(header))
        .where(F.col("header").isNull() | (F.col("value") != F.col("header")))
        .select("file", "line_no", "value")
    )


def flight_field_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct line split into its fields, with three fields picked out."""
    lines = with_fields(load_flight_lines(spark, data_dir).dropDuplicates(["file", "line_no"]))
    return lines.select(
        "file",
        "line_no",
        F.col("f").alias("fields"),
        F.size("f").alias("n_fields"),
        field(21).alias("cancelled"),
        field(17).alias("dest"),
        field(14).alias("arr_delay"),
    )


def flight_minute_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four clock fields of every data line as minutes after midnight."""
    lines = with_fields(load_flight_lines(spark, data_dir).dropDuplicates(["file", "line_no"]))
    return lines.where((F.size("f") >= 8) & (field(0) != "Year")).select(
        "file",
        "line_no",
        minute_of_day(field(4)).alias("dep"),
        minute_of_day(field(5)).alias("crs_dep"),
        minute_of_day(field(6)).alias("arr"),
        minute_of_day(field(7)).alias("crs_arr"),
    )
