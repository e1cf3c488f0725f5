"""Scores of the byte model against a context tree walked node by node; the texts are made up."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import pytest

from wayline.llm.byte_model import score_documents


class Tree:
    """Context-tree weighting by its definition, on exact counts."""

    def __init__(self, texts: list[bytes], depth: int):
        self.depth, self.counts, self.children = depth, Counter(), {}
        for text in texts:
            for context, decision, bit in self.decisions(text):
                for known in range(depth + 1):
                    self.counts[context[:known], decision, bit] += 1
                    if known:
                        self.children.setdefault((context[: known - 1], decision), set()).add(context[known - 1])

    def decisions(self, text: bytes):
        row = b"\xff" * self.depth + text + b"\xff"
        for at in range(self.depth, len(row)):
            context, bits = row[at - self.depth : at][::-1], f"{row[at]:08b}"
            yield from ((context, bits[:i], int(bits[i])) for i in range(8))

    def own(self, context: bytes, decision: str) -> float:
        a, b = (self.counts[context, decision, bit] for bit in (0, 1))
        return math.exp(math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1)) / math.pi

    def weighted(self, context: bytes, decision: str) -> float:
        own = self.own(context, decision)
        if len(context) == self.depth:
            return own
        known = self.children.get((context, decision), ())
        return (own + math.prod(self.weighted(context + bytes([byte]), decision) for byte in known)) / 2

    def score(self, text: bytes) -> float:
        total = 0.0
        for context, decision, bit in self.decisions(text):
            chance, left = 0.0, 1.0
            for known in range(self.depth + 1):
                node = context[:known]
                a, b = (self.counts[node, decision, x] for x in (0, 1))
                last = known == self.depth
                share = 1.0 if last else self.own(node, decision) / 2 / self.weighted(node, decision)
                chance += left * share * ((a, b)[bit] + 0.5) / (a + b + 1)
                left *= 1 - share
            total += math.log10(chance)
        return total


@pytest.mark.parametrize("block_bytes", [32_000_000, 100])
def test_scores_are_those_of_the_whole_tree(spark, block_bytes):
    rng = random.Random(2)
    texts = ["".join(rng.choice("aaBbé ") for _ in range(rng.randint(0, 12))) for _ in range(24)]
    docs = spark.createDataFrame(list(enumerate([*texts, None])), "doc_id long, text string")
    lowered = [text.encode().lower() for text in [*texts, ""]]
    tree = Tree([t for i, t in enumerate(lowered) if zlib.crc32(str(i).encode()) % 10], 3)
    found = {row.doc_id: row.score for row in score_documents(docs, depth=3, block_bytes=block_bytes).collect()}
    assert found == {i: pytest.approx(tree.score(text)) for i, text in enumerate(lowered)}
