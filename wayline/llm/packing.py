"""Packing of tokenized documents into sequences of one length, by the histogram of piece lengths.

Only the histogram reaches the driver: one count per possible length.  There the
longest pieces are placed first, each into the open pack with the fewest tokens,
and equal packs are held as one pattern with a count.  The result says which
ranks of each length go to which sequences, and a join on (length, rank) carries
it back to the pieces.
"""

from __future__ import annotations

import base64
import functools
import heapq
import zlib
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wayline.session import materialise

# How the byte-level tokenizer splits text before it merges bytes; ``++`` spares the search any steps back.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
END_OF_TEXT = "<|endoftext|>"
_PIECES = "array<struct<start:bigint,length:bigint,ids_crc32:bigint,doc_tokens:bigint>>"


class Slots(NamedTuple):
    """Pieces of one length and consecutive ranks, one for each of consecutive sequences."""

    length: int
    rank_from: int
    rank_to: int
    sequence_from: int
    offset: int


def plan_packs(counts: dict[int, int], size: int) -> list[Slots]:
    """Place ``counts[length]`` pieces of each length into sequences of at most ``size`` tokens.

    Shortest pack first: the longest pieces are placed first, each into the pack
    with the most room; new packs are opened only when none has room.
    """
    slots: list[Slots] = []
    open_packs: list[tuple[int, int, int]] = []  # (-room, first sequence, how many such packs)
    sequences = 0
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            left = counts[length] - placed
            if not open_packs or -open_packs[0][0] < length:
                opened = -(-left // (size // length))
                heapq.heappush(open_packs, (-size, sequences, opened))
                sequences += opened
            room, first, packs = heapq.heappop(open_packs)
            used = min(left, packs)
            slots.append(Slots(length, placed, placed + used, first, size + room))
            placed += used
            if used < packs:
                heapq.heappush(open_packs, (room, first + used, packs - used))
            if room + length < 0:
                heapq.heappush(open_packs, (room + length, first, used))
    return slots


def cut_pieces(docs: DataFrame, ranks_file: str, key: str, text: str, size: int, end_id: int) -> DataFrame:
    """One row per piece of a document's token ids: full sequences first, then what is left.

    ``ranks_file`` holds the tokenizer's vocabulary as tiktoken ranks.  Every
    document ends with ``end_id``, so null and empty texts have one token.
    """
    with open(ranks_file, "rb") as f:
        ranks = f.read()

    @F.arrow_udf(_PIECES)
    def pieces_of(texts: pa.Array) -> pa.Array:
        tokens = tokenizer(ranks)
        rows = []
        for text in texts:
            ids = tokens.encode_to_numpy(text.as_py() or "", allowed_special="all")
            doc = np.append(ids, end_id).astype("<u4")
            rows.append(
                [(i, len(p := doc[i : i + size]), zlib.crc32(p), len(doc)) for i in range(0, len(doc), size)]
            )
        kind = pa.struct([(c, pa.int64()) for c in ("start", "length", "ids_crc32", "doc_tokens")])
        flat = [piece for row in rows for piece in row]
        columns = [pa.array([p[i] for p in flat], pa.int64()) for i in range(4)]
        offsets = np.concatenate([[0], np.cumsum([len(row) for row in rows], dtype=np.int64)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, fields=list(kind)))

    return docs.select(F.col(key), F.explode(pieces_of(F.col(text))).alias("_piece")).select(key, "_piece.*")


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    key: str = "doc_id",
    text: str = "text",
    size: int = 2048,
    end_id: int = 1,
    salts: int = 64,
) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens.

    Returns a row per piece: the document's key, ``start`` and ``length`` (its
    tokens in the document), ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` (its place in
    the sequence; a sequence has no gaps).  Repeated rows are packed as documents
    of their own.  Only documents longer than ``size`` are cut.

    Many documents can share one length, so pieces are ranked within (length,
    salt) and the salts' counts added up.
    """
    pieces = materialise(cut_pieces(docs, ranks_file, key, text, size, end_id), "pieces")
    salt = F.pmod(F.xxhash64(F.col(key), "start", "ids_crc32"), F.lit(salts))
    pieces = pieces.withColumn("_salt", salt)
    counts = pieces.groupBy("length", "_salt").agg(F.count("*").alias("_n"))
    by_length = {row["length"]: row["n"] for row in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_packs(by_length, size) or [Slots(0, 0, 0, 0, 0)],
        "length bigint, rank_from bigint, rank_to bigint, sequence_from bigint, offset bigint",
    )
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_salt")) - F.col("_n")
    inside = F.row_number().over(Window.partitionBy("length", "_salt").orderBy(key, "start", "ids_crc32"))
    # At most size * salts rows, and a few thousand slots, whatever the input.
    ranked = pieces.withColumn("_place", inside).join(
        F.broadcast(counts.select("length", "_salt", before.alias("_before"))), ["length", "_salt"]
    )
    rank = F.col("_before") + F.col("_place") - 1
    packed = ranked.withColumn("_rank", rank).join(F.broadcast(slots), "length")
    packed = packed.where((F.col("_rank") >= F.col("rank_from")) & (F.col("_rank") < F.col("rank_to")))
    sequence = F.col("sequence_from") + F.col("_rank") - F.col("rank_from")
    return packed.select(
        key, "start", "length", "ids_crc32", "doc_tokens", sequence.alias("sequence_id"), "offset"
    )


@functools.lru_cache(maxsize=2)
def tokenizer(ranks: bytes) -> tiktoken.Encoding:
    """The byte-level tokenizer of a vocabulary.  It keeps nothing of the texts it encodes."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)}
    )
