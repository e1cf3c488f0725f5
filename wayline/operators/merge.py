"""Keyed upserts into versioned Parquet tables, without a table format library.

A table folder holds immutable snapshots ``data/v=<n>/`` and a commit log
``log/`` of one Parquet row per committed version (plus any tags, such as
the deliveries a version applied).  A snapshot becomes visible only once
its log row exists, so a job that dies mid-write leaves the previous
version current, and re-running the same step rewrites the same version.

``keep_latest`` is the merge rule: per key, the row with the largest
version column wins and, on equal versions, the row already stored stays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.operators.dedup import latest_per_key


def keep_latest(
    stored: DataFrame | None,
    incoming: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tiebreak: Sequence[Column] = (),
) -> DataFrame:
    """Merge ``incoming`` into ``stored`` by ``keys``; ties keep the stored row.

    ``order`` ranks rows of one key (first wins).  On equal ``order`` values
    the stored row wins, then ``tiebreak`` decides among incoming rows.
    """
    marked_in = incoming.withColumn("_incoming", F.lit(1))
    if stored is None:
        both = marked_in
    else:
        both = stored.withColumn("_incoming", F.lit(0)).unionByName(marked_in)
    return latest_per_key(both, keys, [*order, F.col("_incoming").asc(), *tiebreak]).drop("_incoming")


class VersionedTable:
    """A folder of committed Parquet snapshots with a small commit log."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")

    def _log(self) -> DataFrame | None:
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(f"{self.path}/log")
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(hpath):
            return None
        return self.spark.read.parquet(f"{self.path}/log")

    def log(self) -> DataFrame | None:
        """Committed log rows (``version`` and tags), or None for a new table."""
        return self._log()

    def current_version(self) -> int:
        """The latest committed version, 0 for a new table."""
        log = self._log()
        if log is None:
            return 0
        v = log.agg(F.max("version")).first()[0]
        return int(v) if v is not None else 0

    def read(self, version: int | None = None) -> DataFrame | None:
        """The committed snapshot (latest by default), or None if nothing is committed."""
        v = self.current_version() if version is None else version
        if v == 0:
            return None
        return self.spark.read.parquet(f"{self.path}/data/v={v}")

    def commit(self, df: DataFrame, version: int, tags: DataFrame | None = None) -> DataFrame:
        """Write snapshot ``version`` and then its log row(s); returns the snapshot."""
        df.write.mode("overwrite").parquet(f"{self.path}/data/v={version}")
        entry = (tags if tags is not None else self.spark.range(1).select()).withColumn(
            "version", F.lit(version).cast("bigint")
        )
        entry.write.mode("append").parquet(f"{self.path}/log")
        return self.spark.read.parquet(f"{self.path}/data/v={version}")
