"""A table of distinct text chunks and their token ids, for tokenizers whose tokens stay inside a chunk.

Natural text repeats its words, so a tokenizer needs to segment each distinct
chunk once; the ids of a text are then looked up and joined by position.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

BATCH_CHARS = 1_000_000


class ChunkTable:
    """Token ids by chunk.  Beyond ``limit`` chunks it starts afresh, so memory stays bounded."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], limit: int = 400_000):
        self.encode, self.limit = encode, limit
        self._clear()

    def _clear(self) -> None:
        self.rows: dict[str, int] = {}
        self.ids, self.starts, self.sizes = (np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, np.int64))

    def look_up(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and how many each chunk has."""
        new = [c for c in dict.fromkeys(chunks) if c not in self.rows]
        if len(self.rows) + len(new) > self.limit and self.rows:
            self._clear()
            new = list(dict.fromkeys(chunks))
        if new:
            found = self.encode(new)
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            flat = np.fromiter((i for ids in found for i in ids), np.int32, int(sizes.sum()))
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, flat])
        at = np.fromiter(map(self.rows.__getitem__, chunks), np.int64, len(chunks))
        sizes = self.sizes[at]
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[at] - ends + sizes, sizes)
        return self.ids[places], sizes


def encode_texts(
    texts: pa.Array, split: Callable[[str], list[str]], table: ChunkTable
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per group of whole texts: their ids in a row, and how many each text has.  Null counts as empty."""
    chunks: list[str] = []
    counts: list[int] = []
    chars = 0
    for text in texts:
        text = text.as_py() or ""
        found = split(text)
        chunks += found
        counts.append(len(found))
        chars += len(text)
        if chars >= BATCH_CHARS:
            yield _by_text(table, chunks, counts)
            chunks, counts, chars = [], [], 0
    if counts:
        yield _by_text(table, chunks, counts)


def _by_text(table: ChunkTable, chunks: list[str], counts: list[int]) -> tuple[np.ndarray, np.ndarray]:
    ids, sizes = table.look_up(chunks)
    ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])]
    return ids, np.diff(ends)
