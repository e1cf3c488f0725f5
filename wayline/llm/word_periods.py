"""Periodic runs of words: stretches in which the same few words come over and over.

A run has a period q when words q apart are identical.  Every run that is at least
twice as long as its period holds two neighbouring points of the grid 0, q, 2q, ...,
so runs are found by asking at all grid points of all periods how far the words from
there on equal those q further.  All grids together have n log n points.

These questions are answered from a sorted sample of suffixes.  Sampled positions
form a difference cover: from any two positions, the same small step leads to two
sampled ones.  The words before that step are compared directly, the rest is the
smallest common prefix between two places in the sorted sample, which a sparse table
of minima gives at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts are handled together up to this many bytes; a longer text is handled alone.
GROUP_BYTES = 4_000_000
# Grid points looked at together.
GRID_POINTS = 1_000_000

# Every difference modulo 31 is that of exactly one pair of these numbers.
MODULUS = 31
COVER = np.array([1, 5, 11, 24, 25, 27])

RUNS_TYPE = pa.struct(
    [
        ("n_words", pa.int64()),
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)
RUNS_SCHEMA = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def _steps() -> np.ndarray:
    """By position and distance, both modulo MODULUS: the least step that leads to two sampled positions."""
    sampled = np.isin(np.arange(MODULUS), COVER)
    position, distance, step = np.ogrid[:MODULUS, :MODULUS, :MODULUS]
    both = sampled[(position + step) % MODULUS] & sampled[(position + distance + step) % MODULUS]
    return both.argmax(axis=2)


_STEPS = _steps()


class CommonExtensions:
    """How far the numbers from two positions of a row on are the same.

    The row holds several parts, each ended by a number that stands nowhere else.
    Both positions must lie in the same part.
    """

    def __init__(self, row: np.ndarray, part_ends: np.ndarray):
        self.row = row
        sampled = np.isin(np.arange(MODULUS), COVER)
        self.at = np.flatnonzero(np.resize(sampled, len(row)))
        self.sample_of = np.full(len(row), -1)
        self.sample_of[self.at] = np.arange(len(self.at))
        self._sort(np.searchsorted(part_ends, self.at))

    def _sort(self, parts: np.ndarray) -> None:
        """Sort the sampled suffixes within their parts; ``place`` is a suffix's place in that order.

        Only suffixes that are still tied are sorted on: first word by word up to
        MODULUS words, then by the places of the suffixes that follow, twice as far
        each time.
        """
        size = len(self.at)
        place = np.searchsorted(parts, parts)
        order = np.arange(size)
        tied = _tied(np.arange(size), np.r_[True, parts[1:] != parts[:-1]][:size])
        common = np.zeros(size, np.int64)
        far: list[np.ndarray] = []
        levels: list[np.ndarray] = []
        depth = 0
        while len(tied):
            members = order[tied]
            if depth < MODULUS:
                keys = self.row[self.at[members] + depth]
            else:
                levels.append(place.copy())
                keys = place[self.sample_of[self.at[members] + depth]]
            sort = np.lexsort((keys, place[members]))
            members, keys = members[sort], keys[sort]
            order[tied] = members
            groups = place[members]
            other_group = np.r_[True, groups[1:] != groups[:-1]]
            split = ~other_group & np.r_[True, keys[1:] != keys[:-1]]
            if depth < MODULUS:
                common[tied[split]] = depth
            else:
                far.append(tied[split])
            first = other_group | split
            place[members] = np.maximum.accumulate(np.where(first, tied, 0))
            tied = _tied(tied, first)
            depth += 1 if depth < MODULUS else depth
        if far:
            slots = np.concatenate(far)
            common[slots] = self._compare(order[slots - 1], order[slots], levels)
        self.place = place
        self.minima = [common]
        longest = int(np.bincount(parts).max(initial=0)) if size else 0
        while 2 ** len(self.minima) <= longest:
            last, half = self.minima[-1], 2 ** (len(self.minima) - 1)
            self.minima.append(np.minimum(last[:-half], last[half:]))

    def _compare(self, a: np.ndarray, b: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common words of sampled suffixes, from the places they shared while they were sorted."""
        length = np.zeros(len(a), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = np.flatnonzero(levels[level][a] == levels[level][b])
            step = MODULUS << level
            length[same] += step
            a, b = a.copy(), b.copy()
            a[same] = self.sample_of[self.at[a[same]] + step]
            b[same] = self.sample_of[self.at[b[same]] + step]
        return length + self._equal_words(self.at[a], self.at[b], np.full(len(a), MODULUS))

    def _equal_words(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many numbers from ``a`` and ``b`` on are the same, ``most`` at most."""
        length = np.zeros(len(a), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            done = length[going]
            going = going[self.row[a[going] + done] == self.row[b[going] + done]]
            length[going] += 1
            going = going[length[going] < most[going]]
        return length

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Common lengths from ``a`` and from ``b`` on; ``a`` and ``b`` differ."""
        steps = _STEPS[a % MODULUS, (b - a) % MODULUS]
        length = self._equal_words(a, b, steps)
        on = np.flatnonzero(length == steps)
        places = np.sort([self.place[self.sample_of[x[on] + steps[on]]] for x in (a, b)], axis=0)
        width = places[1] - places[0]
        levels = np.frexp(width)[1] - 1
        for level in np.unique(levels):
            here = levels == level
            low, high = places[0][here] + 1, places[1][here] + 1 - 2**level
            length[on[here]] += np.minimum(self.minima[level][low], self.minima[level][high])
        return length


def _tied(slots: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The slots in groups of several members, given where groups begin."""
    return slots[~(first & np.r_[first[1:], True])]


def _grid(ends: np.ndarray, repeats: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All grid points with their periods; ``ends`` has for each period the end of the parts long enough for it."""
    periods = np.arange(1, len(ends) + 1)
    counts = np.maximum(-(-ends // periods) - (repeats - 1), 0)
    total = np.cumsum(counts)
    first = 0
    while first < len(periods):
        before = total[first - 1] if first else 0
        last = max(int(np.searchsorted(total, before + GRID_POINTS, "right")), first + 1)
        period = np.repeat(periods[first:last], counts[first:last])
        number = np.arange(len(period)) - np.repeat(total[first:last] - counts[first:last] - before, counts[first:last])
        yield number * period, period
        first = last


def periodic_runs(parts: list[np.ndarray], least_words: int = 6, repeats: int = 4) -> np.ndarray:
    """All runs of several rows of numbers: (part, start, length, period), in this order.

    A run is a stretch with smallest period q that no neighbour extends, at least
    ``least_words`` and ``repeats`` times q long; ``repeats`` is 2 or more.
    """
    sizes = np.array([len(part) for part in parts], np.int64)
    # The longest parts come first, so that those long enough for a period are a prefix of the row.
    order = np.argsort(-sizes, kind="stable")
    lengths = sizes[order]
    ends = np.cumsum(lengths + 1) - 1
    longest = int(lengths[0]) // repeats if len(parts) else 0
    if not longest:
        return np.zeros((0, 4), np.int64)
    top = max(int(part.max()) for part in parts if len(part)) + 1
    row = np.concatenate([x for i, p in enumerate(order) for x in (parts[p], [top + i])]).astype(np.int64)
    extension = CommonExtensions(row, ends)

    needed = np.maximum(np.arange(1, longest + 1) * repeats, least_words)
    long_enough = np.searchsorted(-lengths, -needed, "right")
    found = []
    for point, period in _grid(np.r_[0, ends][long_enough], repeats):
        for k in range(repeats - 1):
            same = row[point + k * period] == row[point + (k + 1) * period]
            point, period = point[same], period[same]
        inside = point + period < ends[np.searchsorted(ends, point)]
        point, period = point[inside], period[inside]
        ahead = extension(point, point + period)
        keep = ahead > (repeats - 2) * period
        point, period, ahead = point[keep], period[keep], ahead[keep]
        begin = (ends - lengths)[np.searchsorted(ends, point)]
        # The run's first grid point speaks for it.
        inner = point - period >= begin
        inner[inner] = extension(point[inner] - period[inner], point[inner]) >= period[inner]
        point, period, ahead, begin = point[~inner], period[~inner], ahead[~inner], begin[~inner]
        start = _run_starts(extension, begin, point, period)
        length = point + period + ahead - start
        keep = length >= np.maximum(repeats * period, least_words)
        found.append(np.stack([start, length, period])[:, keep])
    start, length, period = np.concatenate(found, axis=1)
    sort = np.lexsort((period, length, start))
    start, length, period = start[sort], length[sort], period[sort]
    # The same stretch also has the multiples of its smallest period.
    smallest = np.r_[True, (start[1:] != start[:-1]) | (length[1:] != length[:-1])][: len(start)]
    start, length, period = start[smallest], length[smallest], period[smallest]
    place = np.searchsorted(ends, start)
    runs = np.stack([order[place], start - (ends - lengths)[place], length, period], axis=1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _run_starts(
    extension: CommonExtensions, begin: np.ndarray, point: np.ndarray, period: np.ndarray
) -> np.ndarray:
    """Where the runs through ``point`` begin, less than a period before it and not before ``begin``, by bisection."""
    low, high = np.maximum(point - period, begin - 1), point.copy()
    while True:
        open_ = np.flatnonzero(high - low > 1)
        if not len(open_):
            return high
        middle = (low[open_] + high[open_]) // 2
        reaches = extension(middle, middle + period[open_]) >= point[open_] - middle
        high[open_[reaches]] = middle[reaches]
        low[open_[~reaches]] = middle[~reaches]


def _groups(texts: pa.Array) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        text = text.as_buffer().to_pybytes() if text.is_valid else b""
        if group and size + len(text) > GROUP_BYTES:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
    if group:
        yield group


def _collapse_group(texts: list[bytes], least_words: int, repeats: int) -> pa.Array:
    words = [text.split() for text in texts]
    numbers = {word: i for i, word in enumerate(dict.fromkeys(w for text in words for w in text))}
    parts = [np.fromiter(map(numbers.__getitem__, text), np.int64, len(text)) for text in words]
    runs = periodic_runs(parts, least_words, repeats)
    bounds = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
    collapsed = []
    for text, first, last in zip(words, bounds, bounds[1:]):
        if first < last:
            change = np.zeros(len(text) + 1, np.int64)
            _, start, length, period = runs[first:last].T
            np.add.at(change, start + period, 1)
            np.add.at(change, start + length, -1)
            text = compress(text, np.cumsum(change[:-1]) == 0)
        collapsed.append(b" ".join(text))
    fields = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [
            pa.array([len(text) for text in words], pa.int64()),
            pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), fields),
            pa.array(collapsed, pa.binary()).cast(pa.string()),
        ],
        fields=list(RUNS_TYPE),
    )


def find_periodic_runs(text: Column, least_words: int = 6, repeats: int = 4) -> Column:
    """The periodic runs of a text's words, and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0.  A run is a
    stretch with a smallest period q (words q apart are identical) that no
    neighbouring word extends and that is at least ``least_words`` and
    ``repeats`` times q long.  Returns a struct: ``n_words``; ``runs`` with start,
    length and period, by start and period; ``collapsed``, the words that no run
    holds after its first period, joined by one space.  Null and texts without
    words have no words, no runs and the empty text.
    """

    @F.arrow_udf(RUNS_SCHEMA)
    def runs_of(texts: pa.Array) -> pa.Array:
        groups = [_collapse_group(group, least_words, repeats) for group in _groups(texts.cast(pa.binary()))]
        return pa.concat_arrays(groups) if groups else pa.array([], RUNS_TYPE)

    return runs_of(text)


def most_repeated(runs: Column) -> Column:
    """Of a text's runs the one with the largest length in periods; of equal ones the first.  Null without runs."""

    def better(best: Column, run: Column) -> Column:
        more = run["length"] * best["period"] > best["length"] * run["period"]
        return F.when(best.isNull() | more, run).otherwise(best)

    none = F.lit(None).cast("struct<start: long, length: long, period: long>")
    return F.aggregate(runs, none, better)
