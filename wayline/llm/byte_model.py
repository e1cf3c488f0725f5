"""Scores documents with a byte-level language model learned from the other documents.

The model is context-tree weighting (see ``context_tree``), and a word unigram
model stands beside it as a baseline.  Both need counts from the whole corpus,
which can outgrow any one machine.  So documents are scored in blocks: a block
counts its own words and grams, the counts are added up over all blocks, and each
block gets back the figures for just what it holds.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm import context_tree
from wayline.llm.hashing import word_hashes
from wayline.session import materialise

WORD, GRAM = 0, 1
# Texts are handled together up to this many bytes.
GROUP_BYTES = 2_000_000
# Grams are priced in groups that share so many of their nearest bytes.
SHARED = 2


def score_documents(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    depth: int = 5,
    held_out_of: int = 10,
    block_bytes: int = 32_000_000,
) -> DataFrame:
    """The log10 probability of every text by both models.

    The models learn from documents whose crc32 of the key as text isn't
    divisible by ``held_out_of``.  A to Z count as lower case.  Returns a row per
    input row: the key, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (of them, those seen in training), ``train_tokens``,
    ``base_score`` (unigrams, each count raised by 0.1) and ``score`` (bytes and
    an end, given up to ``depth`` bytes before, two at least).  Null counts as the empty text,
    a missing key as an empty one.
    """
    held_out = F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % held_out_of == 0
    rows = docs.select(F.col(key).alias("id"), F.coalesce(text, F.lit("")).alias("text"), held_out.alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // block_bytes + 1)))

    tally = "block bigint, kind int, item bigint, n bigint"
    counted = rows.groupBy("block").applyInArrow(_with(_tally, depth=depth), tally)
    counted = materialise(counted, "block-counts")
    totals = counted.groupBy("kind", "item").agg(F.sum("n").alias("n"))
    words = totals.where(F.col("kind") == WORD).select("kind", "item", F.col("n").cast("double").alias("value"))
    trained = rows.where(~F.col("held_out")).count()
    known = words.agg(F.sum("value"), F.count_if(F.col("value") > 0)).first()
    tokens, distinct = int(known[0] or 0) + trained, known[1] + (trained > 0)

    nearest = F.shiftrightunsigned("item", 8 * (depth + 1 - SHARED))
    grams = totals.where(F.col("kind") == GRAM).withColumn("nearest", nearest)
    grams = materialise(grams.select("nearest", "item", "n"), "grams").groupBy("nearest")
    tops = grams.applyInArrow(_with(_tops, depth=depth), "node bigint, n0 double, n1 double, weighted double")
    # At most 255 nodes for each of 256 bytes, whatever the corpus.
    tops = tops.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n0", "n1", "weighted")))
    upper = _upper_levels(tops.toArrow())
    priced = grams.applyInArrow(_with(_price, depth=depth, upper=upper), "kind int, item bigint, value double")
    figures = counted.select("block", "kind", "item").join(words.unionByName(priced), ["kind", "item"])

    def score(table: pa.Table, own_figures: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        return _score(table, own_figures, depth, trained, tokens, distinct)

    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, held_out boolean, n_tokens bigint, n_known bigint, base_score double, score double"
    scored = rows.groupBy("block").cogroup(figures.groupBy("block")).applyInArrow(score, schema)
    return scored.select(
        F.col("id").alias(key),
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _with(function: Callable[..., pa.Table], **fixed) -> Callable[[pa.Table], pa.Table]:
    """The function of a group alone, with the type hints that Spark reads."""

    def of_group(table: pa.Table) -> pa.Table:
        # Workers live on; without this, Arrow keeps what the group before needed.
        pa.default_memory_pool().release_unused()
        return function(table, **fixed)

    return of_group


def _text_groups(table: pa.Table):
    """Parts of a block of a few megabytes: the texts, and which are held out."""
    sizes = np.cumsum(pc.binary_length(table["text"]).to_numpy())
    parts = sizes // GROUP_BYTES
    bounds = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), len(table)]
    for start, stop in zip(bounds, bounds[1:]):
        part = table.slice(start, stop - start)
        yield part["text"].combine_chunks(), part["held_out"].to_numpy(zero_copy_only=False)


def _grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The grams of several texts in a row, and how many each has."""
    lowered = (text.encode().lower() for text in texts.to_pylist())
    each = [context_tree.text_grams(np.frombuffer(text, np.uint8), depth) for text in lowered]
    return np.concatenate(each), np.array([len(grams) for grams in each])


def _tally(table: pa.Table, depth: int) -> pa.Table:
    """How often a block's training texts hold each of its words and grams; those only held-out texts have count 0."""
    found: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {WORD: [], GRAM: []}
    for texts, held_out in _text_groups(table):
        hashes = list(word_hashes(texts))
        words = np.concatenate([w for w, _ in hashes]), np.concatenate([c for _, c in hashes])
        for kind, (items, counts) in ((WORD, words), (GRAM, _grams(texts, depth))):
            found[kind].append(_added([(items, np.repeat(~held_out, counts).astype(np.int64))]))
            if len(found[kind]) == 8:
                found[kind] = [_added(found[kind])]
    parts = []
    for kind, pairs in found.items():
        items, n = _added(pairs)
        parts.append((np.full(len(items), kind, np.int32), items.view(np.int64), n))
    kinds, items, n = (np.concatenate(column) for column in zip(*parts))
    block = np.full(len(kinds), table["block"][0].as_py())
    return pa.table({"block": block, "kind": kinds, "item": items, "n": n})


def _added(pairs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct items in order with their counts added up."""
    items, n = (np.concatenate(column) for column in zip(*pairs))
    if not len(items):
        return items, n
    order = np.argsort(items)
    items, n = items[order], n[order]
    starts = np.flatnonzero(np.r_[True, items[1:] != items[:-1]])
    return items[starts], np.add.reduceat(n, starts)


def _subtree(table: pa.Table, depth: int):
    grams = table["item"].to_numpy().view(np.uint64)
    return grams, *context_tree.subtree(grams, table["n"].to_numpy(), depth, SHARED)


def _tops(table: pa.Table, depth: int) -> pa.Table:
    """What a group's nodes add to the nodes that know one byte."""
    _, _, top = _subtree(table, depth)
    nodes = context_tree.shorter(top.keys).astype(np.int64)
    return pa.table({"node": nodes, "n0": top.counts[0], "n1": top.counts[1], "weighted": top.weighted})


def _upper_levels(tops: pa.Table) -> list[context_tree.Level]:
    """The nodes that know one byte, and those without context."""
    order = np.argsort(tops["node"].to_numpy())
    keys, n0, n1, below = (tops[c].to_numpy()[order] for c in ("node", "n0", "n1", "weighted"))
    one = context_tree.level(keys.astype(np.uint64), np.stack([n0, n1]), below)
    keys, at = np.unique(one.keys & np.uint64(255), return_inverse=True)
    n0, n1, below = (np.bincount(at, values, len(keys)) for values in (*one.counts, one.weighted))
    return [one, context_tree.level(keys, np.stack([n0, n1]), below)]


def _price(table: pa.Table, depth: int, upper: list[context_tree.Level]) -> pa.Table:
    """The log10 probability of each gram's last byte after its context."""
    grams, mixed, _ = _subtree(table, depth)
    nodes, bits = context_tree.decisions(grams & np.uint64(255))
    nearest = (grams >> np.uint64(8 * depth)) << np.uint64(8)
    for level, keys in zip(upper, (nearest | nodes, nodes)):
        at = np.searchsorted(level.keys, keys)
        share = level.share()[at]
        mixed = share * level.estimate()[bits, at] + (1 - share) * mixed
    value = np.log10(mixed).sum(axis=0)
    return pa.table({"kind": np.full(len(grams), GRAM, np.int32), "item": grams.view(np.int64), "value": value})


def _sorted_figures(figures: pa.Table, kind: int) -> tuple[np.ndarray, np.ndarray]:
    of_kind = figures["kind"].to_numpy() == kind
    items = figures["item"].to_numpy()[of_kind].view(np.uint64)
    order = np.argsort(items)
    return items[order], figures["value"].to_numpy()[of_kind][order]


def _score(table: pa.Table, figures: pa.Table, depth: int, trained: int, tokens: int, distinct: int) -> pa.Table:
    """Score a block's texts with the figures for its words and grams."""
    known = {kind: _sorted_figures(figures, kind) for kind in (WORD, GRAM)}
    scale = math.log10(tokens + 0.1 * (distinct + 1))
    columns = []
    for texts, _ in _text_groups(table):
        hashes = list(word_hashes(texts))
        words, counts = (np.concatenate(column) for column in zip(*hashes))
        seen = known[WORD][1][np.searchsorted(known[WORD][0], words)] if len(words) else np.zeros(0)
        grams, lengths = _grams(texts, depth)
        distinct_grams, at = np.unique(grams, return_inverse=True)
        prices = known[GRAM][1][np.searchsorted(known[GRAM][0], distinct_grams)][at]
        columns.append(
            (
                counts + 1,
                _sums(seen > 0, counts).astype(np.int64) + (trained > 0),
                _sums(np.log10(seen + 0.1), counts) + math.log10(trained + 0.1) - scale * (counts + 1),
                _sums(prices, lengths),
            )
        )
    n_tokens, n_known, base, score = (np.concatenate(column) for column in zip(*columns))
    return pa.table(
        {
            "id": table["id"],
            "held_out": table["held_out"],
            "n_tokens": n_tokens,
            "n_known": n_known,
            "base_score": base,
            "score": score,
        }
    )


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums over consecutive runs of ``counts`` values."""
    return np.bincount(np.repeat(np.arange(len(counts)), counts), values, len(counts))
