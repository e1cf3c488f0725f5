"""The operators applied to the landed tables: one function of (spark, data_dir) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wayline.llm import (
    byte_model,
    licenses,
    line_runs,
    main_text,
    neighbours,
    packing,
    pieces,
    quality,
    secret_scan,
    set_join,
    shared_passages,
)
from wayline.sources import read_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    judged = quality.apply_quality_rules(read_table(spark, data_dir, "documents"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )


def document_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document because documents with larger ids hold them too."""
    kept = line_runs.drop_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_pieces(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as counts and digests."""
    model = _tokenizer_file("piece_bpe_32k.model", tokenizers)
    docs = read_table(spark, data_dir, "documents")
    docs = docs.select("doc_id", pieces.round_trip(F.col("text"), model).alias("pieces"))
    return docs.select(
        "doc_id",
        F.size("pieces.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("pieces.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("pieces.text", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    ranks = _tokenizer_file("byte_bpe_50k.tiktoken", tokenizers)
    return packing.pack_documents(read_table(spark, data_dir, "documents"), ranks)


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the plain ones, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_scan.find_secrets(F.col("text")).alias("found"))
    docs = docs.withColumn("plain", F.filter("found", lambda f: f["depth"] == 0))
    counts = {f"n_{k}": F.size(F.filter("plain", lambda f: f["kind"] == k)).cast("long") for k in secret_scan.KINDS}
    return docs.select(
        "doc_id",
        *(count.alias(name) for name, count in counts.items()),
        F.sha2(_joined("plain"), 256).alias("base_sha256"),
        _joined("found").alias("spans"),
    )


def _joined(spans: str) -> Column:
    written = F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string")))
    return F.array_join(written, ",")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page, without the page's furniture."""
    pages = read_table(spark, data_dir, "pages")
    pages = pages.select("page_id", "url", main_text.extract_main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in a document, with its place and how much of it stands there."""
    docs = read_table(spark, data_dir, "documents")
    found = docs.select("doc_id", F.explode(licenses.find_licenses(F.col("text"))).alias("match"))
    return found.select("doc_id", "match.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 90 % of their three-word shingles."""
    groups = set_join.jaccard_groups(read_table(spark, data_dir, "documents"), size=3, percent=90)
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def document_language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under models learned from nine tenths of them."""
    return byte_model.score_documents(read_table(spark, data_dir, "documents"))


def document_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words dropped from every document because a document with a smaller id holds the same 50 in a row."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    kept = shared_passages.drop_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
