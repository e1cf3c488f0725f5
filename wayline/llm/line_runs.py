"""Line dedup over levelled sorted runs of line hashes.

A run is a table of line hashes in order, each with the number of documents
that hold the line and the largest of their ids.  Every batch of documents adds
one run to level 0; when a level is full, its runs are merged into one run of
the next level.  So the counts grow batch by batch without rereading old texts.
Documents are cleaned when all batches are in, by one join of their line hashes
against the runs: any later batch can hold the last copy that makes a line count.
Everything runs as built-in column functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm.text import fingerprint, line_key, lines
from wayline.session import materialise

# Code points from which a line's key counts; shorter lines are never dropped.
MIN_CHARS = 20


class LineRuns:
    """The runs of one corpus, kept in the session's shared folder.

    ``fanout`` runs of a level are merged into one of the next, so a hash is
    rewritten once per level: log(batches) times in all.
    """

    def __init__(self, spark: SparkSession, fanout: int = 4, min_chars: int = MIN_CHARS):
        self.spark, self.fanout, self.min_chars = spark, fanout, min_chars
        self.levels: list[list[DataFrame]] = [[]]

    def line_hashes(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """The distinct (document, line) pairs of a batch whose line is long enough to count."""
        keys = F.transform(lines(F.col(text)), line_key)
        long_keys = F.filter(keys, lambda k: F.length(k) >= self.min_chars)
        hashes = F.array_distinct(F.transform(long_keys, lambda k: fingerprint(k)))
        return docs.select(F.col(key).alias("doc"), F.explode(hashes).alias("line"))

    def add(self, held: DataFrame) -> None:
        """Add a batch's line hashes as a new run.  Its documents must not be in earlier batches."""
        run = held.distinct().groupBy("line").agg(F.count("*").alias("docs"), F.max("doc").alias("last_doc"))
        self._place(run, 0)

    def _place(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(materialise(run.sortWithinPartitions("line"), f"line-run-{level}"))
        if len(self.levels[level]) == self.fanout:
            full, self.levels[level] = self.levels[level], []
            self._place(_merged(full), level + 1)

    def repeated(self, min_docs: int) -> DataFrame:
        """Lines that at least ``min_docs`` documents of all batches hold: (line, last_doc)."""
        runs = [run for level in self.levels for run in level]
        whole = runs[0] if len(runs) == 1 else _merged(runs)
        return whole.where(F.col("docs") >= min_docs).select("line", "last_doc")


def _merged(runs: list[DataFrame]) -> DataFrame:
    together = reduce(DataFrame.unionByName, runs)
    return together.groupBy("line").agg(F.sum("docs").alias("docs"), F.max("last_doc").alias("last_doc"))


def drop_repeated_lines(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    min_docs: int = 3,
    min_chars: int = MIN_CHARS,
    batches: int = 4,
) -> DataFrame:
    """Keep lines that many documents hold only in the document with the largest id.

    A line counts if its key (ends stripped, A to Z lower-cased) has at least
    ``min_chars`` code points and at least ``min_docs`` documents hold it; then
    all its occurrences go, except in the document with the largest id.  The
    documents enter the runs in ``batches`` parts by id.

    Adds ``n_lines``, ``n_dropped`` (long) and ``kept_text``, the other lines
    joined by line feeds.  Null text counts as one empty line.  Repeated rows of
    an id count as one document; rows without an id are one document, smaller
    than all others.  Columns of the same names are replaced.
    """
    runs = LineRuns(docs.sparkSession, min_chars=min_chars)
    held = materialise(runs.line_hashes(docs, key, text), "line-hashes")
    for batch in range(batches):
        runs.add(held.where(F.pmod(F.xxhash64("doc"), F.lit(batches)) == batch))
    elsewhere = held.join(runs.repeated(min_docs), "line").where(~F.col("doc").eqNullSafe(F.col("last_doc")))
    gone = elsewhere.groupBy(F.col("doc").alias("_doc")).agg(F.collect_set("line").alias("_gone"))
    joined = docs.join(gone, F.col(key).eqNullSafe(F.col("_doc")), "left")
    joined = joined.withColumn("_lines", lines(F.col(text)))
    kept = F.when(F.col("_gone").isNull(), F.col("_lines")).otherwise(
        F.filter("_lines", lambda line: ~F.array_contains("_gone", fingerprint(line_key(line))))
    )
    joined = joined.withColumn("_kept", kept)
    return joined.withColumns(
        {
            "n_lines": F.size("_lines").cast("long"),
            "n_dropped": (F.size("_lines") - F.size("_kept")).cast("long"),
            "kept_text": F.array_join("_kept", "\n"),
        }
    ).drop("_doc", "_gone", "_lines", "_kept")
