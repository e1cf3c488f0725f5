"""The corpus pipeline on made-up documents."""

from __future__ import annotations

import random

import corpus_pipeline


def test_copies_leave_one_document_and_short_remains_go(spark):
    rng = random.Random(1)

    def prose() -> str:
        lines = [" ".join(f"word{rng.randrange(5000)}" for _ in range(12)) for _ in range(8)]
        return "\n".join(["Yes.", *lines])

    copied = prose()
    texts = [copied] * 5 + [prose() for _ in range(3)] + ["Yes.", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "0L AS n_chars")
    kept = {row.doc_id: row.text for row in corpus_pipeline.line_dedup(spark, docs, "").collect()}
    # The last copy keeps the lines; documents that lost nothing stay as they are.
    assert kept == {4: copied, 5: texts[5], 6: texts[6], 7: texts[7], 8: "Yes.", 9: ""}
