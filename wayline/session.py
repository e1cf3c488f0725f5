"""Session-level helpers: the shared folder for lineage cuts and job outputs.

Iterative graph jobs cut their lineage with ``DataFrame.checkpoint``, which
writes to the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
Jobs that persist tables of their own (saved models, merged tables, stream
state) default to fresh sub-folders of that same shared folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    The folder comes from the session: either the context already has one or
    ``spark.checkpoint.dir`` names it.  A missing setting is an error, because a
    machine-local fallback would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set: iterative jobs need a shared folder "
        "to cut lineage; set it when building the session"
    )


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Used once per round of the iterative algorithms so that plans do not
    grow with the number of rounds and a lost executor only recomputes the
    current round.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialise(df: DataFrame, name: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet in the shared folder and read it back.

    For an expensive intermediate that several later jobs read (edges
    parsed from raw text, say): one job computes it, and later scans read
    files with known sizes, which adaptive execution uses for join choices.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system ``path`` names."""
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(file)


def discard(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``work_dir`` named in this run, once no plan reads it any more."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
