"""Continuous airline cleaning with Structured Streaming.

``run_text_cleaning`` takes the delivered text files themselves.  A file arrives
whole, so its lines are numbered within the batch that reads it, and no state is
kept between batches.

``run_flight_cleaning`` takes lines that were landed as a table.  New Parquet files of ``(file, line_no, value)`` rows landing in a folder are
cleaned with exactly the batch rules (``clean_flights``) and appended to a
cleaned table partitioned by year; bad lines go to a quarantine table.  Both
sinks are Parquet file sinks with checkpoints, so a stopped stream resumes
where it left off and each line is written once; a streaming duplicate drop
on ``(file, line_no)`` keeps repeats of a line out across micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wayline.plans.flights import clean_flights, quarantined_flights
from wayline.session import discard, work_dir
from wayline.sources.landing import number_lines, path_below, text_places
from wayline.sources.tables import FLIGHT_LINE_SCHEMA


def read_line_stream(spark: SparkSession, landing_dir: str, files_per_batch: int = 4) -> DataFrame:
    """Stream new line files from ``landing_dir`` with the fixed line schema."""
    return (
        spark.readStream.schema(FLIGHT_LINE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_dir)
    )


def start_flight_cleaning(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_batch: int = 4,
) -> list[StreamingQuery]:
    """Start the cleaning and quarantine streams; returns both running queries.

    ``out_dir/clean`` receives cleaned rows partitioned by ``year`` and
    ``out_dir/quarantine`` the lines with unparsable numbers.  With
    ``available_now`` the streams process what has landed and stop.
    """
    lines = read_line_stream(spark, landing_dir, files_per_batch)

    def start(df: DataFrame, name: str, partition: list[str]) -> StreamingQuery:
        writer = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_dir}/{name}")
            .outputMode("append")
        )
        if partition:
            writer = writer.partitionBy(*partition)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
        return writer.start(f"{out_dir}/{name}")

    return [
        start(clean_flights(lines), "clean", ["year"]),
        start(quarantined_flights(lines), "quarantine", []),
    ]


def run_flight_cleaning(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Process everything landed so far, wait for it, and return the cleaned table."""
    for query in start_flight_cleaning(spark, landing_dir, out_dir, checkpoint_dir):
        query.awaitTermination()
    return spark.read.parquet(f"{out_dir}/clean")


def _clean_text_batch(text: DataFrame, batch: int, landing_dir: str, out_dir: str) -> None:
    """Write one batch of new files; a batch that is repeated after a stop replaces what it wrote before."""
    spark = text.sparkSession
    folders = [work_dir(spark, "lines"), work_dir(spark, "line-counts")]
    lines = number_lines(text, *folders)
    lines = lines.select(path_below(landing_dir, F.col("path")).alias("file"), "line_no", "value")
    clean_flights(lines).write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/clean/batch={batch}")
    quarantined_flights(lines).write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch={batch}")
    for folder in folders:
        discard(spark, folder)


def run_text_cleaning(
    spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Clean the text files that are new below ``landing_dir``, and return the whole cleaned table.

    Files lie in yearly folders (``2007/...``), plain or compressed.  Each is read
    once, also if the stream stops half-way and starts again.  ``out_dir/clean``
    gets the cleaned rows, by batch and year, and ``out_dir/quarantine`` the lines
    with unparsable numbers.
    """
    text = (
        spark.readStream.option("lineSep", "\n")
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", files_per_batch)
        .text(landing_dir)
        .select("value", *text_places())
    )
    stream = text.writeStream.foreachBatch(lambda rows, batch: _clean_text_batch(rows, batch, landing_dir, out_dir))
    stream.option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()
    return spark.read.parquet(f"{out_dir}/clean").drop("batch")
