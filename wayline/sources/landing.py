"""Landing delivered files: every file enters its table once.

A landed table is a folder with two parts.  ``data`` holds the rows, one
sub-folder per run; ``landed`` lists the files of every run that was
completed.  The list is written last and in one file, so a run that fails
half-way leaves rows that nobody reads, and its files land again next time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayline.session import discard, work_dir

LANDED_SCHEMA = "file string, run string"


def _landed_files(spark: SparkSession, table_dir: str) -> DataFrame:
    try:
        return spark.read.schema(LANDED_SCHEMA).parquet(f"{table_dir}/landed")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LANDED_SCHEMA)


def read_landed(spark: SparkSession, table_dir: str) -> DataFrame:
    """All rows of a landed table.  An error tells if no file has landed yet."""
    runs = sorted(row["run"] for row in _landed_files(spark, table_dir).select("run").distinct().collect())
    if not runs:
        raise FileNotFoundError(f"no file has landed in {table_dir}")
    return spark.read.parquet(*(f"{table_dir}/data/{run}" for run in runs))


def _land(
    spark: SparkSession, delivery_dir: str, table_dir: str, suffix: str, shape: Callable[[DataFrame], DataFrame]
) -> None:
    """Land the files below ``delivery_dir`` that haven't landed yet, and note them.

    ``shape`` gets their lines as ``(file, path, line_no, value)`` and returns the table's rows.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": f"*{suffix}"}
    # Of each file only its path is read here, not its content.
    files = spark.read.format("binaryFile").options(**options).load(delivery_dir).select(F.col("path").alias("file"))
    new = files.join(_landed_files(spark, table_dir), "file", "left_anti")
    paths = sorted(row["file"] for row in new.collect())
    if not paths:
        return
    run = uuid.uuid4().hex
    folders = [work_dir(spark, "lines"), work_dir(spark, "line-counts")]
    lines = _numbered_lines(spark, paths, *folders).withColumn("file", path_below(delivery_dir, F.col("path")))
    shape(lines).write.parquet(f"{table_dir}/data/{run}")
    noted = spark.createDataFrame([(path, run) for path in paths], LANDED_SCHEMA)
    noted.coalesce(1).write.mode("append").parquet(f"{table_dir}/landed")
    for folder in folders:
        discard(spark, folder)


def _numbered_lines(spark: SparkSession, paths: list[str], lines_dir: str, counts_dir: str) -> DataFrame:
    """The files' lines with their numbers from 1: ``(path, line_no, value)``.

    A large file is read by several tasks, also if bzip2 compresses it.  Each task
    numbers the lines of its part; how many lie before that part follows from the
    counts of the parts before it.  The files are read once, into ``lines_dir``.
    """
    text = spark.read.option("lineSep", "\n").text(paths).select("value", *text_places())
    return number_lines(text, lines_dir, counts_dir)


def text_places() -> list[Column]:
    """Where a line that Spark reads from a text file stands: the file's ``path`` and the start of its ``part``."""
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return [path.alias("path"), F.col("_metadata.file_block_start").alias("part")]


def number_lines(text: DataFrame, lines_dir: str, counts_dir: str) -> DataFrame:
    """Number the lines of whole files, given as ``(value, path, part)`` in the order in which tasks read them."""
    spark = text.sparkSession
    text.withColumn("row", F.monotonically_increasing_id()).write.parquet(lines_dir)
    lines = spark.read.parquet(lines_dir)
    parts = lines.groupBy("path", "part").agg(F.min("row").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    parts.write.parquet(counts_dir)
    # Written out, the counts have a known size, by which Spark chooses the join.
    numbered = lines.join(spark.read.parquet(counts_dir), ["path", "part"])
    return numbered.select("path", (F.col("before") + F.col("row") - F.col("first") + 1).alias("line_no"), "value")


def path_below(folder: str, path: Column) -> Column:
    """The part of ``path`` after ``folder``, whatever scheme stands before them."""
    root = folder.rstrip("/").split("://")[-1].removeprefix("file:")
    return F.substring_index(path, f"{root}/", -1)


def land_text(spark: SparkSession, delivery_dir: str, table_dir: str, suffix: str = ".bz2") -> None:
    """Land text files, plain or compressed, as ``(file, line_no, value)`` with one row per line.

    A line ends at a line feed and nowhere else: a carriage return stays in
    ``value``, and empty lines count.  ``file`` is the path within the
    delivery without ``suffix``.  Files that landed before are skipped.
    """
    name = F.expr(f"left(file, length(file) - {len(suffix)})")
    _land(spark, delivery_dir, table_dir, suffix, lambda lines: lines.select(name.alias("file"), "line_no", "value"))


def land_csv(
    spark: SparkSession, delivery_dir: str, table_dir: str, columns: Sequence[str], suffix: str = ".csv"
) -> None:
    """Land CSV files as a table of text: ``columns`` and ``source_file``, the file's name.

    Columns are found by the names in each file's first line, whatever their order.
    A field keeps its text, spaces included; it is null when it is empty or
    its column is missing.  Quoted fields may hold commas and doubled quotes, but no
    line feeds.  Files that landed before are skipped.
    """
    headers_dir = work_dir(spark, "headers")

    def shape(lines: DataFrame) -> DataFrame:
        lines = lines.withColumn("value", F.regexp_replace("value", "\r$", ""))
        lines.where("line_no = 1").select("path", F.col("value").alias("header")).write.parquet(headers_dir)
        # Written out, the headers have a known size, so that a large file's records needn't meet in one task.
        headers = spark.read.parquet(headers_dir)
        width = headers.agg(F.max(F.size(F.split("header", ",")))).first()[0]
        fields = ", ".join(f"c{i} string" for i in range(width))

        def parsed(rows: DataFrame, text: str, name: str) -> DataFrame:
            """Text split into an array; the record is a column of its own, so that each line is parsed once."""
            rows = rows.withColumn("record", F.from_csv(text, fields, {"escape": '"'}))
            return rows.withColumn(name, F.array(*(f"record.c{i}" for i in range(width)))).drop(text, "record")

        # Looked up once a file, not once a record.
        places = {name: F.nullif(F.array_position("names", name).cast("int") - 1, F.lit(-1)) for name in columns}
        found = F.struct(*(place.alias(name) for name, place in places.items()))
        headers = parsed(headers, "header", "names").select("path", found.alias("places"))
        records = parsed(lines.where("line_no > 1 and value != ''"), "value", "fields").join(headers, "path")
        return records.select(
            *(F.nullif(F.get("fields", F.col("places")[c]), F.lit("")).alias(c) for c in columns),
            F.substring_index("path", "/", -1).alias("source_file"),
        )

    _land(spark, delivery_dir, table_dir, suffix, shape)
    discard(spark, headers_dir)
