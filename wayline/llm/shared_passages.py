"""Removes passages that documents with smaller ids also hold.

A window is a fixed number of consecutive words.  Its minimiser is the least hash of
the short word runs in it, so equal windows have equal minimisers, and neighbouring
windows mostly share one.  Consecutive windows of a text that share a minimiser travel
to its bucket as one packed string, with 64 bits for each window: the words themselves
would take twice the room, as neighbouring strings overlap by almost a window.  In the
bucket the windows are sorted and counted; two are equal if minimiser and hash are.

Strings that several texts of one task share are settled there and sent once.  A few
minimisers may still have a large share of all strings, such as those at the ends of a
passage that very many texts quote, each in other words.  They are counted first; their
windows go out one by one, each with a second hash for its bucket, and so spread.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wayline.llm.hashing import mix, shingle_hashes, word_hashes

# Words in the runs whose least hash is a window's minimiser.
RUN_WORDS = 8
# Texts are handled together up to this many bytes; a longer text is handled alone.
GROUP_BYTES = 4_000_000

_STRINGS = "bucket long, packed binary, doc long, version long, first long, last long"
_STRING_TYPE = pa.schema(
    [("bucket", pa.int64()), ("packed", pa.binary())]
    + [(name, pa.int64()) for name in ("doc", "version", "first", "last")]
)
_SPANS = "doc long, version long, first long, last long"
_SPAN_TYPE = pa.schema([(name, pa.int64()) for name in ("doc", "version", "first", "last")])


def _all_word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    groups = list(word_hashes(pa.array(texts, pa.binary()).cast(pa.string()), lower=False))
    return np.concatenate([words for words, _ in groups]), np.concatenate([counts for _, counts in groups])


def _run_hashes(words: np.ndarray, size: int, base: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, texts' ends disregarded."""
    if size == 1:
        return words
    half = size // 2
    halves = _run_hashes(words, half, base)
    runs = halves[:-half] * np.uint64(pow(base, half, 2**64)) + halves[half:]
    return runs[:-1] * np.uint64(base) + words[2 * half :] if size % 2 else runs


def _window_hashes(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(mix(_run_hashes(words, size, base)) for base in (0x9E3779B97F4A7C15, 0xD1342543DE82EF95))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` values in a row."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _within(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as often as its count says."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _strings(texts: list[bytes], docs: np.ndarray, versions: np.ndarray, size: int, frequent: np.ndarray) -> dict:
    """The strings of texts in order of their documents, with spans that are settled here (without string)."""
    words, counts = _all_word_hashes(texts)
    text_starts = np.cumsum(counts) - counts

    runs, _ = shingle_hashes(words, counts, RUN_WORDS)
    # A text has RUN_WORDS - 1 fewer runs than words; with those gaps put back, runs are numbered like words.
    by_word = np.full(len(words), np.iinfo(np.uint64).max, np.uint64)
    by_word[_within(text_starts, counts - RUN_WORDS + 1)] = runs
    at = _within(text_starts, counts - size + 1)
    minimiser = _least(by_word, size - RUN_WORDS + 1)[at].view(np.int64)
    text = np.repeat(np.arange(len(texts)), counts - size + 1)
    heads = np.flatnonzero(np.r_[True, (minimiser[1:] != minimiser[:-1]) | (text[1:] != text[:-1])])
    lengths = np.diff(np.r_[heads, len(at)])
    first, bucket, text = at[heads], minimiser[heads], text[heads]
    last = first + lengths + size - 1

    high, low = (hashes.view(np.int64)[at] for hashes in _window_hashes(words, size))
    data = low.tobytes()
    packed = [data[a:b] for a, b in zip((8 * heads).tolist(), (8 * (heads + lengths)).tolist())]
    owner: dict[bytes, int] = {}
    earliest = np.fromiter(map(owner.setdefault, packed, docs[text].tolist()), np.int64, len(packed))
    settled = earliest < docs[text]
    alone = ~settled & np.isin(bucket, frequent)
    sent = ~settled & ~alone

    parts = [(bucket[sent], list(compress(packed, sent)), text[sent], first[sent], last[sent])]
    spans = [np.stack([text[settled], first[settled], last[settled]])]
    if alone.any():
        windows = _within(heads[alone], lengths[alone])
        starts, high, low = at[windows], high[windows], low[windows]
        of = np.repeat(text[alone], lengths[alone])
        order = np.lexsort((of, low, high))
        group = np.r_[True, (high[order][1:] != high[order][:-1]) | (low[order][1:] != low[order][:-1])]
        least = np.empty(len(order), np.int64)
        least[order] = docs[of[order]][np.flatnonzero(group)][np.cumsum(group) - 1]
        known = least < docs[of]
        spans.append(np.stack([of[known], starts[known], starts[known] + size]))
        rest = ~known
        parts.append((high[rest], [x.tobytes() for x in low[rest]], of[rest], starts[rest], starts[rest] + size))
    text, first, last = _joined(np.concatenate(spans, axis=1))
    parts.append((mix(docs[text].view(np.uint64)).view(np.int64), [None] * len(text), text, first, last))

    bucket, text, first, last = (np.concatenate([part[i] for part in parts]) for i in (0, 2, 3, 4))
    return {
        "bucket": bucket,
        "packed": pa.array([string for part in parts for string in part[1]], pa.binary()),
        "doc": docs[text],
        "version": versions[text],
        "first": first - text_starts[text],
        "last": last - text_starts[text],
    }


def _joined(spans: np.ndarray) -> np.ndarray:
    """Spans (text, first, last) with those that touch or overlap made one; they are equally long or don't nest."""
    spans = spans[:, np.lexsort((spans[1], spans[0]))]
    text, first, last = spans
    apart = np.r_[True, (text[1:] != text[:-1]) | (first[1:] > last[:-1])][: len(text)]
    heads = np.flatnonzero(apart)
    ends = np.r_[heads[1:], len(text)] - 1
    return np.stack([text[heads], first[heads], last[ends]]) if len(heads) else spans


def _send(batches: Iterable[pa.RecordBatch], size: int, frequent: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        order = pc.sort_indices(batch["doc"])
        docs, versions = (batch[name].take(order).to_numpy() for name in ("doc", "version"))
        texts, kept, held = [], [], 0
        for i, text in enumerate(batch["text"].take(order)):
            words = text.as_py().encode().split()
            if len(words) >= size:
                texts.append(b" ".join(words))
                kept.append(i)
                held += len(texts[-1])
            if texts and (held > GROUP_BYTES or i == len(docs) - 1):
                rows = _strings(texts, docs[kept], versions[kept], size, frequent)
                yield from pa.table(rows, schema=_STRING_TYPE).to_batches(max_chunksize=20_000)
                texts, kept, held = [], [], 0


def _whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by bucket, cut only between buckets."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        buckets = batch["bucket"].to_numpy()
        cut = int(np.searchsorted(buckets, buckets[-1]))
        if held and (cut or held[-1]["bucket"][-1].as_py() != buckets[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def _repeated(rows: pa.Table, size: int) -> pa.Table:
    """The spans of all windows that also stand in a smaller document."""
    settled = rows.filter(pc.is_null(rows["packed"])).select(_SPAN_TYPE.names)
    rows = rows.filter(pc.is_valid(rows["packed"]))
    # A bucket that only one document reaches has nothing to compare.
    bucket, doc = rows["bucket"].to_numpy(), rows["doc"].to_numpy()
    if not len(bucket):
        return settled
    heads = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    several = np.minimum.reduceat(doc, heads) < np.maximum.reduceat(doc, heads)
    several = np.repeat(several, np.diff(np.r_[heads, len(bucket)]))
    rows = rows.filter(pa.array(several))
    bucket, doc, first = (rows[name].to_numpy() for name in ("bucket", "doc", "first"))
    if not len(bucket):
        return settled

    packed = rows["packed"].to_pylist()
    counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 8
    window = np.frombuffer(b"".join(packed), np.uint64)
    row = np.repeat(np.arange(len(bucket)), counts)
    # Windows are compared within their bucket.
    window = mix(window ^ mix(bucket.view(np.uint64))[row])
    order = np.argsort(window)
    heads = np.flatnonzero(np.r_[True, window[order][1:] != window[order][:-1]])
    least = np.minimum.reduceat(doc[row[order]], heads)
    earliest = np.empty(len(order), np.int64)
    earliest[order] = np.repeat(least, np.diff(np.r_[heads, len(order)]))
    again = earliest < doc[row]
    at = _within(first, counts)[again]
    row, start, end = _joined(np.stack([row[again], at, at + size]))
    found = {"doc": doc[row], "version": rows["version"].to_numpy()[row], "first": start, "last": end}
    return pa.concat_tables([settled, pa.table(found, schema=_SPAN_TYPE)])


def repeated_spans(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window_words: int = 50, frequent_share: float | None = None
) -> DataFrame:
    """Spans of words covered by windows that a document with a smaller id also holds.

    Returns ``doc`` (the key; the smallest long for null), ``version`` (a hash of the
    text), ``first`` and ``last`` (word numbers, ``last`` not included); spans can
    overlap.  Minimisers with more than ``frequent_share`` of all strings have their
    windows sent one by one; by default that is a quarter of an average shuffle
    partition, so there are at most four such minimisers for each partition.
    """
    spark = docs.sparkSession
    if frequent_share is None:
        frequent_share = 0.25 / int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(document_key(F.col(key)).alias("doc"), F.xxhash64(text).alias("version"), F.col(text).alias("text"))
    texts = texts.where("text is not null")

    def strings(frequent: np.ndarray) -> DataFrame:
        return texts.mapInArrow(lambda batches: _send(batches, window_words, frequent), _STRINGS)

    sizes = strings(np.zeros(0, np.int64)).where("packed is not null").groupBy("bucket").count()
    total = sizes.agg(F.sum("count").alias("total"))
    frequent = sizes.crossJoin(F.broadcast(total)).where(F.col("count") > F.col("total") * frequent_share)
    frequent = np.array([row["bucket"] for row in frequent.select("bucket").collect()], np.int64)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _whole_buckets(batches):
            yield from _repeated(rows, window_words).to_batches()

    return strings(frequent).repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, _SPANS)


def document_key(key: Column) -> Column:
    return F.coalesce(key.cast("long"), F.lit(-(2**63)))


def _without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, gone in zip(texts, spans):
        words = (text.as_py() or "").encode().split()
        kept = words
        if gone.is_valid:
            change = np.zeros(len(words) + 1, np.int64)
            first, last = (gone.values.field(i).to_numpy() for i in (0, 1))
            np.add.at(change, first, 1)
            np.add.at(change, last, -1)
            kept = list(compress(words, np.cumsum(change[:-1]) == 0))
        rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
    kinds = ("n_words", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())
    columns = list(zip(*rows)) or [[], [], []]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, (_, k) in zip(columns, kinds)], [n for n, _ in kinds])


def drop_repeated_passages(
    docs: DataFrame, key: str = "doc_id", text: str = "text", window_words: int = 50, frequent_share: float | None = None
) -> DataFrame:
    """Remove every word in a window that also stands in a document with a smaller id.

    A window is ``window_words`` consecutive words, separated by ASCII white space.
    All windows are judged on the given texts, not on what is left of them.  Adds
    ``n_words``, ``n_removed`` (long) and ``kept_text``, the kept words joined by one
    space; columns of the same names are replaced.

    Null text has no words.  Rows with the same id don't remove each other's words.
    Rows without an id count as the smallest document.
    """
    spans = repeated_spans(docs, key, text, window_words, frequent_share)
    spans = spans.groupBy(F.col("doc").alias("_doc"), F.col("version").alias("_version")).agg(
        F.collect_list(F.struct("first", "last")).alias("_spans")
    )
    same = (document_key(F.col(key)) == F.col("_doc")) & (F.xxhash64(text) == F.col("_version"))
    cleaned = F.arrow_udf(_without, "n_words long, n_removed long, kept_text string")(F.col(text), F.col("_spans"))
    joined = docs.drop("n_words", "n_removed", "kept_text").join(spans, same, "left")
    return joined.withColumn("_cleaned", cleaned).select(
        *(c for c in docs.columns if c not in ("n_words", "n_removed", "kept_text")), "_cleaned.*"
    )
