"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before kept and returns documents
with the same columns; the last returns the pieces of the packed sequences.
Between stages the documents are written out and read again, so a lost executor
never costs more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import line_runs, packing, quality, secret_scan, set_join
from wayline.llm.text import line_key, lines
from wayline.session import materialise
from wayline.sources import read_table


def _with_text(docs: DataFrame, text: Column, columns: list[str]) -> DataFrame:
    """The documents' own columns with another text and its length."""
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; the others lose their host's boilerplate lines."""
    judged = quality.apply_quality_rules(docs)
    return _with_text(judged.where("kept"), F.col("clean_text"), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep lines that three or more documents share only in the last of them.

    Documents go if they lost lines and have no line left that is long enough to be
    judged: all they said stands in others, such as the last of several copies.
    """
    cleaned = line_runs.drop_repeated_lines(docs)
    own = F.exists(lines(F.col("kept_text")), lambda line: F.length(line_key(line)) >= line_runs.MIN_CHARS)
    return _with_text(cleaned.where((F.col("n_dropped") == 0) | own), F.col("kept_text"), docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Of rows that repeat an id and its text one stays, too.
    """
    groups = set_join.jaccard_groups(docs)
    firsts = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_first"))
    kept = docs.join(firsts.distinct(), F.col("doc_id").eqNullSafe(F.col("_first")), "left_semi")
    return kept.dropDuplicates(["doc_id", "text"])


def secret_redaction(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret, encoded ones included, by a mark."""
    found = docs.withColumn("_found", secret_scan.find_secrets(F.col("text")))
    return _with_text(found, secret_scan.redact_secrets(F.col("text"), F.col("_found")), docs.columns)


def sequence_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("secret redaction", secret_redaction),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialise(stage(spark, docs, sf_dir), "documents")
    return STAGES[-1][1](spark, docs, sf_dir)
