"""SentencePiece encoding and decoding of whole columns.

In many models no piece crosses the marker that stands for a space, so a text's
ids are those of its marked words, one after the other.  Each distinct marked
word is then segmented once per task and its ids joined back by position.
Models with pieces across markers get whole texts instead.
"""

from __future__ import annotations

import functools
import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

from wayline.llm.chunks import ChunkTable, encode_texts

MARKER = "▁"
_MARKED_WORD = re.compile(" +[^ ]*")


def encode(text: Column, model_file: str) -> Column:
    """Token ids (array<int>) exactly as the sentencepiece library gives them, without begin or end ids.

    Null and the empty text have no ids.
    """
    with open(model_file, "rb") as f:
        model = f.read()

    return F.arrow_udf(lambda texts: _encoded(texts, model), "array<int>")(text)


def decode(ids: Column, model_file: str) -> Column:
    """The text of token ids, as the library's ``decode`` gives it.  Null gives the empty text."""
    with open(model_file, "rb") as f:
        model = f.read()

    return F.arrow_udf(lambda rows: _decoded(rows, model), "string")(ids)


def round_trip(text: Column, model_file: str) -> Column:
    """``struct<ids, text>``: the ids of :func:`encode` and the text that they decode to, each made once."""
    with open(model_file, "rb") as f:
        model = f.read()

    def both(texts: pa.Array) -> pa.Array:
        ids = _encoded(texts, model)
        return pa.StructArray.from_arrays([ids, _decoded(ids, model)], ["ids", "text"])

    return F.arrow_udf(both, "struct<ids:array<int>,text:string>")(text)


def _encoded(texts: pa.Array, model: bytes) -> pa.Array:
    split, table = _encoder(model)
    parts = list(encode_texts(texts, split, table))
    sizes = np.concatenate([s for _, s in parts]) if parts else np.zeros(0, np.int64)
    ids = np.concatenate([i for i, _ in parts]) if parts else np.zeros(0, np.int32)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids))


def _decoded(ids: pa.Array, model: bytes) -> pa.Array:
    processor = _processor(model)
    return pa.array([processor.decode(row.as_py() or []) for row in ids], pa.string())


@functools.lru_cache(maxsize=2)
def _processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes):
    """How to split a text, and the table that segments the parts."""
    processor = _processor(model)
    pieces = (processor.id_to_piece(i) for i in range(processor.get_piece_size()))
    whole = any(MARKER in piece.lstrip(MARKER) for piece in pieces)
    marker = processor.piece_to_id(MARKER)

    def segment(words: list[str]) -> list[list[int]]:
        # The library itself puts one marker before what it encodes, so the word's own first one goes;
        # nothing is left of a single marker, which is a piece by itself.
        found = processor.encode([word[1:] for word in words], num_threads=1)
        return [ids if word != " " else [marker] for word, ids in zip(words, found)]

    def marked_words(text: str) -> list[str]:
        return _MARKED_WORD.findall(" " + text.replace(MARKER, " ")) if text else []

    probe = " a  b\né "
    table = ChunkTable(segment)
    if whole or table.look_up(marked_words(probe))[0].tolist() != processor.encode(probe):
        return (lambda text: [text]), ChunkTable(lambda texts: processor.encode(texts, num_threads=1), limit=1)
    return marked_words, table
