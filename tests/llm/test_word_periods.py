"""Periodic runs of words against a search through all periods."""

from __future__ import annotations

import random
from fractions import Fraction

import numpy as np
from pyspark.sql import functions as F

from wayline.llm.word_periods import find_periodic_runs, most_repeated, periodic_runs


def all_runs(words: list, least_words: int, repeats: int) -> list[tuple]:
    """(start, length, period) of every run, found by comparing all words a period apart."""
    found: dict[tuple, int] = {}
    for period in range(1, len(words) // repeats + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                length = i - start + period
                if i > start and length >= max(least_words, repeats * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted(((*run, period) for run, period in found.items()), key=lambda r: (r[0], r[2]))


def looping(rng: random.Random, size: int, vocabulary: int) -> list[int]:
    words = [rng.randrange(vocabulary) for _ in range(size)]
    if size > 4 and rng.random() < 0.6:
        start, period = rng.randrange(size), rng.randint(1, size // 4)
        words = [words[i if i < start else start + (i - start) % period] for i in range(size)]
    return words


def test_runs_of_random_rows_are_exact():
    rng = random.Random(5)
    for _ in range(150):
        parts = [looping(rng, rng.choice([0, 1, 6, 40, 300]), rng.choice([1, 2, 3, 50])) for _ in range(5)]
        parts.append(parts[0])
        for least_words, repeats in ((6, 4), (2, 2)):
            found = periodic_runs([np.array(p, np.int64) for p in parts], least_words, repeats).tolist()
            for i, part in enumerate(parts):
                assert [tuple(run[1:]) for run in found if run[0] == i] == all_runs(part, least_words, repeats)


def test_texts_lose_repetitions_and_odd_rows_have_results(spark):
    rng = random.Random(6)
    long_text = " ".join(map(str, looping(rng, 3000, 2000)))
    texts = [None, "", " \t\n", "a b", "x\ta b a b\na b a b y", "no " * 6, "é é é é é é é", long_text, long_text]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    found = docs.select("doc_id", find_periodic_runs(F.col("text")).alias("f")).select("doc_id", "f.*")
    rows = found.withColumn("top", most_repeated(F.col("runs"))).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for row, text in zip(rows, texts):
        words = (text or "").encode().split()
        runs = all_runs(words, 6, 4)
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.n_words == len(words)
        assert [tuple(run) for run in row.runs] == runs
        assert row.collapsed == b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        best = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
        assert (row.top and tuple(row.top)) == best
    assert rows[4].collapsed == "x a b y"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string")
    assert docs.select(find_periodic_runs(F.col("text"))).collect() == []
