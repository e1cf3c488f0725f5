"""Context-tree weighting over bytes: estimates of all context depths, mixed by how well they explain the counts.

Each byte is eight binary decisions, each with its own tree of contexts: the
bytes before it, nearest first.  A node of a tree estimates its bit from its own
counts (Krichevsky-Trofimov) and weighs that against its children, which know
one more byte of context.

A gram is a context and the byte that follows it, in one number: the nearest
context byte is the highest, the following byte the lowest.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

EDGE = 255  # Stands before and after a text; no UTF-8 text holds this byte.


def text_grams(data: np.ndarray, depth: int) -> np.ndarray:
    """The gram at each byte of a text and at its end."""
    padded = np.concatenate([np.full(depth, EDGE, np.uint8), data, np.full(1, EDGE, np.uint8)])
    n = len(data) + 1
    grams = padded[depth:].astype(np.uint64)
    for back in range(1, depth + 1):
        grams |= padded[depth - back : depth - back + n].astype(np.uint64) << np.uint64(8 * (depth + 1 - back))
    return grams


def log_gamma(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x) for x >= 0.5, from Stirling's series at x + 6."""
    shift = np.ones_like(x)
    for i in range(6):
        shift *= x + i
    y = x + 6
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + series - np.log(shift)


class Level(NamedTuple):
    """The nodes of one depth: context and decision, counts of both bits, and both log probabilities."""

    keys: np.ndarray
    counts: np.ndarray
    own: np.ndarray
    weighted: np.ndarray

    def share(self) -> np.ndarray:
        """How much weight a node gives its own estimate."""
        return np.exp(np.log(0.5) + self.own - self.weighted)

    def estimate(self) -> np.ndarray:
        """The probability of either bit by the node's own counts."""
        return (self.counts + 0.5) / (self.counts.sum(axis=0) + 1)


def level(keys: np.ndarray, counts: np.ndarray, children: np.ndarray | None) -> Level:
    """Nodes from their counts; ``children`` are the children's log probabilities added up, if there are any."""
    own = log_gamma(counts[0] + 0.5) + log_gamma(counts[1] + 0.5) - np.log(np.pi) - log_gamma(counts.sum(axis=0) + 1)
    return Level(keys, counts, own, own if children is None else np.log(0.5) + np.logaddexp(own, children))


def decisions(following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eight decisions (1 to 255) that lead to each byte, and the bit taken at each: arrays of 8 rows."""
    steps = np.arange(8, dtype=np.uint64)[:, None]
    nodes = (np.uint64(1) << steps) | (following >> (np.uint64(8) - steps))
    return nodes, ((following >> (np.uint64(7) - steps)) & np.uint64(1)).astype(np.int64)


def shorter(keys: np.ndarray) -> np.ndarray:
    """The nodes above: the same decision, the farthest context byte forgotten."""
    return ((keys >> np.uint64(16)) << np.uint64(8)) | (keys & np.uint64(255))


def subtree(grams: np.ndarray, counts: np.ndarray, depth: int, shared: int) -> tuple[np.ndarray, Level]:
    """Bit probabilities for grams that share their nearest bytes, and the nodes that know just these ``shared`` bytes.

    The grams are distinct; those with a count of 0 get probabilities too.  The
    result has 8 rows, one for each decision.
    """
    low = np.uint64(255)
    nodes, bits = decisions(grams & low)
    keys, at = np.unique((grams & ~low) | nodes, return_inverse=True)
    at = at.reshape(bits.shape)
    weights = np.broadcast_to(counts.astype(float), bits.shape)
    totals = np.stack([np.bincount(at[bits == b], weights[bits == b], len(keys)) for b in (0, 1)])
    levels, parents = [level(keys, totals, None)], []
    for _ in range(depth - shared):
        below = levels[-1]
        keys, parent = np.unique(shorter(below.keys), return_inverse=True)
        totals = np.stack([np.bincount(parent, row, len(keys)) for row in below.counts])
        levels.append(level(keys, totals, np.bincount(parent, below.weighted, len(keys))))
        parents.append(parent)
    mixed, left = np.zeros((2, len(levels[-1].keys))), np.ones(len(levels[-1].keys))
    for i in range(depth - shared, -1, -1):
        share = levels[i].share() if i else 1.0
        mixed = mixed + left * share * levels[i].estimate()
        left = left * (1 - share)
        if i:
            mixed, left = mixed[:, parents[i - 1]], left[parents[i - 1]]
    return mixed[bits, at], levels[-1]
