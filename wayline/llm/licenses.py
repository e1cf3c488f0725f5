"""Licence notices in texts: MinHash retrieves them, shingle containment proves them.

A text is covered by overlapping windows of shingles.  For notices of ``n``
shingles the windows hold at most ``4 n`` (at least 4) and one of them covers any
place where the notice can stand, so the two have a Jaccard similarity of 0.2 or
more.  With 64 bands of one MinHash each, such a window is missed less than once
in a million times.  What is retrieved is then checked exactly.  Where notices of
several licences or versions fit the same place, the one that fits best counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.llm.hashing import PUNCTUATION, mix, shingle_hashes, word_hashes
from wayline.llm.license_notices import usual_notices

SHINGLE = 5
BANDS = 64

_MATCHES = "array<struct<license:string,first_word:bigint,last_word:bigint,containment:double>>"


class NoticeIndex:
    """MinHashes of notices, grouped by the window length that suits them."""

    def __init__(self, notices: dict[str, list[str]], min_containment: float):
        self.min_containment = min_containment
        names = [name for name, texts in notices.items() for _ in texts]
        texts = pa.array([text for texts in notices.values() for text in texts], pa.string())
        shingles = [np.zeros(0, np.uint64)]
        for words, counts in word_hashes(texts, PUNCTUATION):
            found, sizes = shingle_hashes(words, counts, SHINGLE)
            shingles += np.split(found, np.cumsum(sizes)[:-1])
        self.seeds = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)
        # By window length: a notice's licence, its distinct shingles, their MinHashes and its length.
        self.levels: dict[int, list[tuple[str, np.ndarray, np.ndarray, int]]] = {}
        for name, notice in zip(names, shingles[1:], strict=True):
            length = len(notice)
            notice = np.unique(notice)
            if not len(notice):
                raise ValueError(f"a notice of {name} has fewer than {SHINGLE} words")
            level = max(1, int(np.ceil(np.log2(len(notice)))))
            lows = np.array([_ordered(notice, seed).min() for seed in self.seeds])
            self.levels.setdefault(level, []).append((name, notice, lows, length))

    def find(self, words: np.ndarray, counts: np.ndarray) -> list[list[dict]]:
        """The notices in each of several texts, given their word hashes in a row."""
        shingles, sizes = shingle_hashes(words, counts, SHINGLE)
        ends = np.cumsum(sizes)
        found: list[list[tuple[float, dict]]] = [[] for _ in counts]
        for (name, wanted, _, length), start, stop in self._retrieve(shingles):
            at = start + np.flatnonzero(np.isin(shingles[start:stop], wanted))
            owners = np.searchsorted(ends, at, "right")
            for text in np.unique(owners).tolist():
                for place in self._places(shingles, at[owners == text], wanted, length):
                    share = len(np.unique(shingles[place])) / len(wanted)
                    first = int(place[0] - ends[text] + sizes[text])
                    last = int(place[-1] - ends[text] + sizes[text]) + SHINGLE - 1
                    # A shingle that is missing counts as much against a notice as four that are there count for it.
                    fit = len(wanted) * (5 * share - 4)
                    match = dict(license=name, first_word=first, last_word=last, containment=share)
                    found[text].append((fit, match))
        return [_best(matches) for matches in found]

    def _places(self, shingles: np.ndarray, at: np.ndarray, wanted: np.ndarray, length: int) -> list[np.ndarray]:
        """The places where enough of a notice stands, given the positions of its shingles in one text."""
        needed = self.min_containment * len(wanted)
        places, left = [], at
        while len(left) >= needed:
            stops = np.searchsorted(left, left + length + length // 4)
            first = int((stops - np.arange(len(left))).argmax())
            place = left[first : stops[first]]
            if len(np.unique(shingles[place])) < needed:
                break
            places.append(place)
            left = np.concatenate([left[:first], left[stops[first] :]])
        # A notice with words put in between is longer than its wording.
        return places or ([at] if len(np.unique(shingles[at])) >= needed else [])

    def _retrieve(self, shingles: np.ndarray):
        """Notices and the windows (start, stop) that share a band with them."""
        hits: dict[tuple[int, int, int], None] = {}
        top = max(self.levels)
        padding = np.full(-len(shingles) % 2**top + 2**top, np.uint64(2**64 - 1))
        for band, seed in enumerate(self.seeds):
            lows = np.concatenate([_ordered(shingles, seed), padding])
            for level in range(1, top + 1):
                lows = np.minimum(lows[::2], lows[1::2])
                if level not in self.levels:
                    continue
                windows = np.minimum(lows[:-1], lows[1:])
                wanted = np.array([notice[2][band] for notice in self.levels[level]])
                # Most windows differ from all notices in their last 16 bits already.
                known = np.zeros(2**16, bool)
                known[wanted.astype(np.uint16)] = True
                likely = np.flatnonzero(known[windows.astype(np.uint16)])
                for window, i in zip(*np.nonzero(windows[likely, None] == wanted)):
                    hits[level, int(i), int(likely[window])] = None
        for level, i, window in hits:
            yield self.levels[level][i], window << level, min((window + 2) << level, len(shingles))


def _best(matches: list[tuple[float, dict]]) -> list[dict]:
    """Of matches that overlap, the one that fits best; in text order."""
    kept: list[dict] = []
    for _, match in sorted(matches, key=lambda m: (-m[0], m[1]["first_word"], m[1]["license"])):
        if all(match["last_word"] < k["first_word"] or match["first_word"] > k["last_word"] for k in kept):
            kept.append(match)
    return sorted(kept, key=lambda m: m["first_word"])


def _ordered(shingles: np.ndarray, seed: np.uint64) -> np.ndarray:
    """Values that put shingles in another random order for each seed."""
    mixed = shingles * seed
    return mixed ^ (mixed >> np.uint64(32))


def find_licenses(
    text: Column, notices: dict[str, list[str]] | None = None, min_containment: float = 0.8
) -> Column:
    """The licence notices that a text holds: (license, first_word, last_word, containment).

    A notice is found if at least ``min_containment`` of its shingles of five words
    stand close together.  Case and punctuation don't count; positions count the
    words between punctuation and white space.  Null and empty texts hold none.
    """
    index = NoticeIndex(notices or usual_notices(), min_containment)

    def find_all(texts: pa.Array) -> pa.Array:
        rows = [row for words, counts in word_hashes(texts, PUNCTUATION) for row in index.find(words, counts)]
        fields = [("license", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64())]
        return pa.array(rows, pa.list_(pa.struct([*fields, ("containment", pa.float64())])))

    return F.arrow_udf(find_all, _MATCHES)(text)
