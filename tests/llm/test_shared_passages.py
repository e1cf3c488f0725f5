"""Repeated passages against a comparison of all windows; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wayline.llm.shared_passages import drop_repeated_passages


def quoting(rng: random.Random) -> list[tuple]:
    """Texts that quote three passages, each in words of its own; some repeat themselves, an id or a whole text."""
    passages = [" ".join(f"p{rng.randrange(30)}" for _ in range(n)) for n in (49, 50, 120)]

    def own(sizes: list[int]) -> str:
        return " ".join(f"w{rng.randrange(40)}" for _ in range(rng.choice(sizes)))

    texts = [f"{own([0, 3, 80])}\n {rng.choice([*passages, ''])}\t{own([0, 10, 70])}" for _ in range(200)]
    rows = [(rng.randrange(170) if i % 20 else None, text if i % 17 else None) for i, text in enumerate(texts)]
    return rows + rows[:5] + [(7, "a b " * 300), (900, "é b " * 99 + "a b " * 100), (1000, ""), (1001, texts[3])]


def without_repeats(rows: list[tuple], size: int) -> Counter:
    texts = [(-(2**63) if doc is None else doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in rows]
    first: dict[tuple, int] = {}
    for doc, words in texts:
        for i in range(len(words) - size + 1):
            window = tuple(words[i : i + size])
            first[window] = min(first.get(window, doc), doc)
    out = Counter()
    for (doc, words), (key, _) in zip(texts, rows):
        starts = [i for i in range(len(words) - size + 1) if first[tuple(words[i : i + size])] < doc]
        gone = {i for start in starts for i in range(start, start + size)}
        out[key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    return out


@pytest.mark.parametrize("frequent_share", [None, 0.0, 1.0])
@pytest.mark.parametrize("window_words", [50, 12])
def test_repeated_windows_go(spark, frequent_share, window_words):
    rows = quoting(random.Random(4))
    docs = spark.createDataFrame([(*row, "x") for row in rows], "doc_id long, text string, n_words string")
    kept = drop_repeated_passages(docs.repartition(3), window_words=window_words, frequent_share=frequent_share)
    found = Counter(tuple(row) for row in kept.select("doc_id", "n_words", "n_removed", "kept_text").collect())
    expected = without_repeats(rows, window_words)
    assert found == expected
    assert sum(key[2] for key in expected) > 5000


def test_empty_table(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []
