"""Exact n-gram Jaccard join that skips along index lists and reuses answers of similar sets.

Two texts link when their sets of word shingles have a Jaccard similarity of at
least ``t``.  The join never looks at all pairs:

* Texts with the same set are one set.
* Every set is ordered by the rarest shingles first.  Linked sets then share one
  of their first ``(1 - t) n + 1`` shingles, so only these are indexed.  To find
  the rare ones, shingles in a fixed part of the hash range are counted; this
  part holds enough of them for nearly every set, and others add what is missing.
* An index list is sorted by position.  A shingle late in a set leaves too little
  room for an overlap, so the rest of the list is skipped.
* A set found similar to another takes over its answer: it joins that set's
  group and isn't compared with the rest of the group again.
* Parity sketches bound how far two sets differ from below, which discards most
  other pairs.  What is left is checked on the full sets.

Links found first form groups; a second pass over the lists compares only sets
that are still in different groups, so no two linked sets end in different groups.
Every link then lies inside a group.  There all sets are compared, block by block,
to count the links of each.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.llm.hashing import mix, shingle_hashes, word_hashes
from wayline.operators.components import weak_components
from wayline.operators.graph import Graph
from wayline.session import materialise

# A sketch is part of every index row, so its width is fixed: a long text has many rows.
SKETCH_BITS = 512
# One task compares two blocks of a group at a time; so many sets, and shingles in all, are in a block.
BLOCK_SETS = 512
BLOCK_SHINGLES = 1_000_000
# How many different shingles are compared at once.
COLUMNS = 4096
_SETS = "id bigint, set_id bigint, n bigint, counted bigint, sketch binary, shingles array<bigint>"


def _text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text; a text with fewer words has one, the whole of it."""
    for words, counts in word_hashes(texts):
        shingles, sizes = shingle_hashes(words, counts, size)
        ends, word_ends = np.cumsum(sizes), np.cumsum(counts)
        for n, words_in, end, word_end in zip(sizes.tolist(), counts.tolist(), ends.tolist(), word_ends.tolist()):
            if n or not words_in:
                yield np.unique(shingles[end - n : end])
            else:
                whole = shingle_hashes(words[word_end - words_in : word_end], np.array([words_in]), words_in)[0]
                yield mix(whole + np.uint64(words_in))


def _set_id(shingles: np.ndarray) -> int:
    return int(mix(mix(shingles).sum(keepdims=True) + np.uint64(len(shingles)))[0].view(np.int64))


def _sketch(shingles: np.ndarray) -> bytes:
    """For each value of a hash whether an odd number of shingles has it; two bits a shingle, SKETCH_BITS at most."""
    bits = min(64 << max(0, int(2 * len(shingles) - 1).bit_length() - 6), SKETCH_BITS)
    odd = np.bincount((mix(shingles) & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool), bitorder="little").tobytes()


def _counted(percent: int) -> int:
    """Shingles whose hash modulo 16 is below this are counted and indexed first: more than a set's first ones."""
    return -(-16 * (100 - percent) // 100) + 1


def _describe(batches: Iterator[pa.RecordBatch], size: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Each text's set: its id, size and sketch, and the shingles that may be indexed."""
    for batch in batches:
        rows = []
        for key, s in zip(batch.column(0).to_pylist(), _text_sets(batch.column(1), size)):
            counted = s % np.uint64(16) < _counted(percent)
            missing = _prefix(len(s), percent) - int(counted.sum())
            first = np.concatenate([s[counted], s[~counted][: max(0, missing)]])
            rows.append((key, _set_id(s), len(s), int(counted.sum()), _sketch(s), first.view(np.int64)))
        columns = list(zip(*rows)) or [()] * 6
        kinds = [pa.int64()] * 4 + [pa.binary(), pa.list_(pa.int64())]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(c), k) for c, k in zip(columns, kinds)],
            ["id", "set_id", "n", "counted", "sketch", "shingles"],
        )


def _prefix(n: int, percent: int) -> int:
    """How many of a set's first shingles must hold one of any linked set."""
    return n - -(-n * percent // 100) + 1 if n else 0


def _index(sets: DataFrame, percent: int) -> DataFrame:
    """Index lists: (shingle, set_id, n, position, sketch), only of shingles that several sets have."""
    held = sets.select("set_id", F.explode("shingles").alias("shingle"))
    same = Window.partitionBy("shingle")
    held = held.withColumns(
        {"count": F.count("*").over(same), "a": F.min("set_id").over(same), "b": F.max("set_id").over(same)}
    )
    late = F.pmod("shingle", F.lit(16)) >= _counted(percent)
    # Hashes are unsigned: those that read as negative come last, in the order in which a set takes its late ones.
    high = (F.col("shingle") < 0).alias("high")
    rank = F.struct(late.alias("late"), F.when(late, 0).otherwise(F.col("count")).alias("count"), high, "shingle")
    found = held.where("a < b").groupBy("set_id").agg(F.sort_array(F.collect_set(rank)).alias("found"))
    described = sets.groupBy("set_id").agg(*(F.first(c).alias(c) for c in ("n", "counted", "sketch")))
    # Counted shingles that no other set has come first and need no list.  Late ones without a list may be in
    # other sets beyond their first shingles, so they don't add to a position.
    alone = F.col("counted") - F.size(F.filter("found", lambda x: ~x["late"]))
    prefix = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1
    first = F.slice("found", 1, F.greatest(prefix - alone, F.lit(0)).cast("int"))
    listed = found.join(described, "set_id").select("set_id", "n", "sketch", alone.alias("alone"), F.posexplode(first))
    return listed.select("col.shingle", "set_id", "n", (F.col("alone") + F.col("pos")).alias("position"), "sketch")


def _link_lists(batches: Iterator[pa.RecordBatch], percent: int, grouped: bool) -> Iterator[pa.RecordBatch]:
    """Pairs worth checking, from index lists sorted by shingle.

    First pass: each set with the one whose answer it takes over.  With
    ``grouped`` the lists carry a group, and all pairs across groups count.
    """
    seen: set[tuple[int, int]] = set()
    for members in _lists(batches):
        if len(members["set_id"]) > 1:
            seen.update(_across_groups(members, percent) if grouped else _takeovers(members, percent))
        if len(seen) > 100_000:
            yield _pairs(seen)
            seen = set()
    yield _pairs(seen)


def _pairs(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*pairs) if pairs else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _lists(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One shingle's members at a time, those with the most room for an overlap first."""
    for table in _whole_runs(batches, "shingle"):
        yield from _split(table)


def _whole_runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """The rows, sorted by ``key``, in tables that hold all rows of each of their keys."""
    rest: pa.Table | None = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        rest = table if rest is None else pa.concat_tables([rest, table])
        keys = rest[key].to_numpy()
        if len(keys) and keys[0] != keys[-1]:
            last = int(np.flatnonzero(keys != keys[-1])[-1]) + 1
            yield rest.slice(0, last)
            rest = rest.slice(last)
    if rest is not None and len(rest):
        yield rest


def _split(table: pa.Table) -> Iterator[dict]:
    columns = {name: table[name].to_numpy() for name in table.column_names if name != "sketch"}
    sketches = table["sketch"].to_pylist()
    columns["room"] = columns["n"] - columns["position"]
    bounds = np.flatnonzero(np.diff(columns["shingle"])) + 1
    for start, stop in zip([0, *bounds.tolist()], [*bounds.tolist(), len(sketches)]):
        if stop - start > 1:
            order = start + np.lexsort((columns["set_id"][start:stop], -columns["room"][start:stop]))
            yield {name: column[order] for name, column in columns.items()} | {"sketch": [sketches[i] for i in order]}


class _Sketches:
    """Lower bounds for how much sets differ, for sketches of several widths."""

    def __init__(self, sketches: list[bytes]):
        self.widths = np.array([len(s) for s in sketches])
        self.rows = {}
        for width in np.unique(self.widths).tolist():
            owners = np.flatnonzero(self.widths >= width)
            folded = np.zeros((len(sketches), width // 8), np.uint64)
            for i in owners.tolist():
                folded[i] = np.bitwise_xor.reduce(np.frombuffer(sketches[i], np.uint64).reshape(-1, width // 8), axis=0)
            self.rows[width] = folded

    def differ(self, one: int, others: np.ndarray) -> np.ndarray:
        found = np.zeros(len(others), np.int64)
        widths = np.minimum(self.widths[others], self.widths[one])
        for width in np.unique(widths).tolist():
            at = widths == width
            rows = self.rows[width]
            found[at] = np.bitwise_count(rows[others[at]] ^ rows[one]).sum(axis=1, dtype=np.int64)
        return found


def _similar(members: dict, sketches: _Sketches, one: int, others: np.ndarray, percent: int) -> np.ndarray:
    """Which of ``others`` may be linked with ``one``."""
    n, room = members["n"], members["room"]
    # Lists are sorted by room: past the first with too little, the rest is skipped.
    least = -(-n[one] * percent // 100)
    others = others[: int(np.searchsorted(-room[others], -least, "right"))]
    together = n[one] + n[others]
    overlap = -(-together * percent // (100 + percent))
    fits = np.minimum(room[one], room[others]) >= overlap
    others, most = others[fits], (together - 2 * overlap)[fits]
    return others[sketches.differ(one, others) <= most] if len(others) else others


def _takeovers(members: dict, percent: int) -> Iterator[tuple[int, int]]:
    ids, sketches = members["set_id"].tolist(), _Sketches(members["sketch"])
    waiting = np.arange(len(ids))
    while len(waiting):
        front = [int(waiting[0])]
        waiting = waiting[1:]
        while front and len(waiting):
            one = front.pop()
            joined = _similar(members, sketches, one, waiting, percent)
            yield from ((min(ids[one], ids[i]), max(ids[one], ids[i])) for i in joined.tolist())
            waiting = np.setdiff1d(waiting, joined, assume_unique=True)
            front += joined.tolist()


def _across_groups(members: dict, percent: int) -> Iterator[tuple[int, int]]:
    groups = members["group"]
    if (groups == groups[0]).all():
        return
    ids, sketches = members["set_id"].tolist(), _Sketches(members["sketch"])
    for one in range(len(ids) - 1):
        others = np.arange(one + 1, len(ids))
        others = others[groups[others] != groups[one]]
        for i in _similar(members, sketches, one, others, percent).tolist():
            yield min(ids[one], ids[i]), max(ids[one], ids[i])


def _check(pairs: DataFrame, full: DataFrame, percent: int) -> DataFrame:
    """The pairs that really link, by their full sets."""
    one, other = full.toDF("a", "one"), full.toDF("b", "other")
    both = pairs.join(one, "a").join(other, "b").withColumn("common", F.size(F.array_intersect("one", "other")))
    union = F.size("one") + F.size("other") - F.col("common")
    return both.where(100 * F.col("common") >= percent * union).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _links_per_set(full: DataFrame, groups: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """``(set_id, n_links)``: with how many other sets each set links, for the sets of all groups of several.

    A large group is dealt into blocks, and each two of its blocks are compared in one place.
    """
    grouped = groups.select(F.col("id").alias("set_id"), "component").join(sizes, "set_id")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES))
    several = grouped.groupBy("component").agg(F.count("*").alias("members"), blocks.alias("blocks")).where("members > 1")
    dealt = grouped.join(several, "component").select("set_id", "component", "blocks")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks"))
    dealt = full.join(dealt, "set_id").withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    both = F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other"))
    dealt = dealt.select(both.alias("both"), "set_id", (F.col("other") - F.col("block")).alias("side"), "shingles")
    counted = (
        dealt.repartition("both")
        .sortWithinPartitions("both")
        .mapInArrow(functools.partial(_count_links, percent=percent), "set_id bigint, n_links bigint")
    )
    return counted.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))


def _count_links(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for table in _whole_runs(batches, "both"):
        both, side = table["both"].to_numpy(), table["side"].to_numpy()
        shingles = pa.concat_arrays(table["shingles"].chunks)
        values, sizes = shingles.flatten().to_numpy(), pc.list_value_length(shingles).to_numpy().astype(np.int64)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        counts = np.zeros(len(both), np.int64)
        for start, stop in itertools.pairwise([0, *(np.flatnonzero(np.diff(both)) + 1).tolist(), len(both)]):
            at = slice(start, stop)
            counts[at] = _linked(values[ends[start] : ends[stop]], sizes[at], side[at], percent)
        yield pa.RecordBatch.from_arrays([pa.concat_arrays(table["set_id"].chunks), pa.array(counts)], ["set_id", "n_links"])


def _linked(values: np.ndarray, sizes: np.ndarray, side: np.ndarray, percent: int) -> np.ndarray:
    """With how many sets of the other side each set links; sets with side 0 are compared with each other.

    ``values`` holds the sets' shingles in a row.
    """
    _, columns, times = np.unique(values, return_inverse=True, return_counts=True)
    # Only shingles of several sets count, numbered from 0 and in order.
    columns = np.where(times > 1, np.cumsum(times > 1) - 1, -1)[columns]
    order = np.argsort(columns, kind="stable")[np.count_nonzero(columns < 0) :]
    columns, owners = columns[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    one, other = np.flatnonzero(side >= 0), np.flatnonzero(side <= 0)
    common = np.zeros((len(one), len(other)))
    for first in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        start, stop = np.searchsorted(columns, [first, first + COLUMNS])
        held = np.zeros((len(sizes), int(columns[stop - 1]) + 1 - first), np.float32)
        held[owners[start:stop], columns[start:stop] - first] = 1
        common += held[one] @ held[other].T
    union = sizes[one][:, None] + sizes[other] - common
    links = (100 * common >= percent * union) & (one[:, None] != other)
    counts = np.zeros(len(sizes), np.int64)
    counts[one] = links.sum(axis=1)
    if side.any():
        counts[other] = links.sum(axis=0)
    return counts


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after further links: only groups that such a link touches are searched again."""
    one, other = groups.toDF("src", "one"), groups.toDF("dst", "other")
    between = links.join(one, "src").join(other, "dst").select(F.col("one").alias("src"), F.col("other").alias("dst"))
    touched = between.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    larger = weak_components(Graph(touched, between)).toDF("component", "larger")
    return groups.join(larger, "component", "left").select("id", F.coalesce("larger", "component").alias("component"))


def jaccard_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """Groups of documents connected by links of at least ``percent`` % Jaccard similarity.

    A document's set holds the distinct runs of ``size`` words (A to Z in lower
    case); a text with fewer words has one, the whole of it.  Returns a row per
    input row: the key, ``n_shingles``, ``component_id`` (the smallest key
    reachable by links, its own included) and ``n_links`` (long): how many other
    different sets it is linked with.  Null, empty and blank
    texts have no shingles and no links.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    sets = materialise(rows.mapInArrow(functools.partial(_describe, size=size, percent=percent), _SETS), "sets")
    index = materialise(_index(sets.where("n > 0"), percent), "index-lists")
    # Of texts with the same set one is enough to check it.
    active = index.select("set_id", "n").distinct()
    keepers = sets.groupBy("set_id").agg(F.min("id").alias("id")).join(active, "set_id", "left_semi")
    keepers = materialise(keepers.select("id").distinct(), "indexed-texts")
    # Written out, the ids have a known size, by which Spark chooses the join.
    full = materialise(
        rows.join(keepers, "id", "left_semi")
        .mapInArrow(functools.partial(_full_sets, size=size), "set_id bigint, shingles array<bigint>")
        .dropDuplicates(["set_id"]),
        "full-sets",
    )
    pairs = _candidates(index, percent, False)
    links = materialise(_check(pairs, full, percent), "links")
    nodes = active.select(F.col("set_id").alias("id"))
    groups = materialise(weak_components(Graph(nodes, links)), "groups")
    labelled = index.join(groups.select(F.col("id").alias("set_id"), F.col("component").alias("group")), "set_id")
    more = _candidates(labelled, percent, True).join(pairs, ["a", "b"], "left_anti")
    more = materialise(_check(more, full, percent), "more-links")
    if not more.isEmpty():
        groups = _merged(groups, more)
    found = sets.select("id", "set_id", "n").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left")
    found = found.withColumn("component", F.coalesce("component", "set_id"))
    smallest = found.where("n > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    found = found.join(smallest, "component", "left")
    # Joined last, so that Spark leaves the count out where nobody reads it.
    found = found.join(_links_per_set(full, groups, active, percent), "set_id", "left")
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return found.select(
        F.col("id").alias(key),
        F.col("n").alias("n_shingles"),
        own.alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )


def _candidates(index: DataFrame, percent: int, grouped: bool) -> DataFrame:
    lists = index.repartition("shingle").sortWithinPartitions("shingle")
    link = functools.partial(_link_lists, percent=percent, grouped=grouped)
    return materialise(lists.mapInArrow(link, "a bigint, b bigint").distinct(), "pairs")


def _full_sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = list(_text_sets(batch.column(1), size))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([_set_id(s) for s in sets], pa.int64()),
                pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
            ],
            ["set_id", "shingles"],
        )
