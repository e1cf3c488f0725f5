"""Small documents for the tests; all text is made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, block string, kept boolean, n_words string"


def documents() -> list[tuple]:
    """Copies, near copies, shared lines, odd white space, nulls, repeated rows; extra columns have clashing names."""
    rng = random.Random(7)
    vocabulary = [a + b for a in ("ka", "Lo", "mi", "ÉT", "ß", "ne") for b in ("ra", "SO", "ti", "vu", "n", "x.")]

    def prose(words: int) -> str:
        text = [rng.choice(vocabulary) for _ in range(words)]
        return " ".join(w + ("\n" if i % 12 == 11 else "") for i, w in enumerate(text))

    texts = [prose(rng.randint(1, 150)) for _ in range(30)]
    base = prose(200).split(" ")
    for i in range(12):
        changed = list(base)
        for _ in range(i % 5):
            changed[rng.randrange(200)] = "other"
        texts.append(" ".join(changed))
    notice = "All the pages of this site SHARE this line"
    texts += [prose(60) + f"\n  {notice.lower() if i % 2 else notice}\t" for i in range(6)]
    texts += ["", " \n\t ", "one", "one", "two words", "a\x1cb c d e", "long " * 30_000, None, None]
    rows = [(i, text, f"host{i % 2}" if i % 7 else None, "x", None, "y") for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[3], (None, texts[4], None, None, None, None)]
