"""Nearest neighbours by a block matrix join of int8 codes.

Vectors are grouped into blocks, and every block of queries meets every block of
candidates once.  The tasks form a grid: a block of queries is copied once for
each column of it, and a block of candidates once for each row.  The product of their int8 codes gives all similarities of such
a tile, each with a bound on its error; only pairs that could still be among the
nearest are computed again from the original vectors, in double precision.  Each
task keeps the nearest so far of its queries in heaps, whose least entries prune
the next tiles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayline.session import materialise

LEVELS = 127
# Blocks of queries and of candidates that meet in one task.
TASK_BLOCKS = (8, 2)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    block_rows: int = 4096,
) -> DataFrame:
    """The ``k`` candidates with the largest cosine for each row where ``is_query`` holds.

    Returns query_id, rank (int, from 1), the candidate's key and score (double);
    ties go to the smaller key.  Every row but those with the query's own key is a
    candidate.  Rows that are null, all zero or hold a null or non-finite component
    take no part, repeated rows count once, and vectors are only compared with
    those of the same length.
    """
    values = F.col(vector).cast("array<double>")
    square = F.aggregate(values, F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors.select(F.col(key).alias("id"), values.alias("v"), square.alias("_s"), is_query.alias("query"))
    usable = usable.where(
        F.col("id").isNotNull() & (F.col("_s") > 0) & (F.col("_s") < float("inf"))
    ).select("id", "v", "query", F.size("v").alias("dims")).distinct()
    # One count fixes the number of blocks, so that a block keeps its size as the table grows.
    sizes = usable.agg(F.count("*").alias("n"), F.count_if("query").alias("q")).first()
    query_blocks, blocks = (max(1, -(-sizes[c] // block_rows)) for c in ("q", "n"))
    grid_rows, grid_columns = -(-query_blocks // TASK_BLOCKS[0]), -(-blocks // TASK_BLOCKS[1])
    queries = _blocks(usable.where("query"), query_blocks, "query_").withColumns(
        {"grid_row": F.col("query_block") % grid_rows, "grid_column": _each(grid_columns)}
    )
    candidates = _blocks(usable, blocks, "").withColumns(
        {"grid_row": _each(grid_rows), "grid_column": F.col("block") % grid_columns}
    )
    place = ["grid_row", "grid_column"]
    # Both sides are dealt by their place in the grid, and tiles are made where their blocks meet.
    tiles = queries.withColumnRenamed("query_dims", "dims").hint("merge").join(candidates, [*place, "dims"]).drop(*place)
    schema = "query_id bigint, vec_id bigint, score double"
    found = tiles.mapInArrow(lambda batches: _search(batches, k), schema)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("vec_id").alias(key), "score")


def _each(count: int) -> Column:
    """A row for every number below ``count``."""
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))


def _blocks(rows: DataFrame, blocks: int, prefix: str) -> DataFrame:
    """Rows of one block as two flat arrays: ids, and vectors end to end."""
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    packed = rows.groupBy("dims", block.alias("block")).agg(F.collect_list(F.struct("id", "v")).alias("rows"))
    packed = packed.select("dims", "block", F.col("rows.id").alias("ids"), F.flatten("rows.v").alias("values"))
    return materialise(packed.toDF(*(prefix + c for c in packed.columns)), "vector-blocks")


def _search(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The nearest of each query among the tiles that follow each other with its block."""
    current, ids, queries, heaps = None, None, None, []
    for batch in batches:
        for row in range(batch.num_rows):
            part = {name: batch.column(name)[row] for name in batch.schema.names}
            block = (part["query_block"].as_py(), part["dims"].as_py())
            if block != current:
                yield from _emit(ids, heaps)
                current, (ids, queries) = block, _matrix(part, "query_")
                codes, heaps = _quantised(queries), [[] for _ in ids]
            _tile(ids, queries, codes, *_matrix(part, ""), heaps, k)
    yield from _emit(ids, heaps)


def _matrix(part: dict, prefix: str) -> tuple[np.ndarray, np.ndarray]:
    values = part[prefix + "values"].values.to_numpy()
    return part[prefix + "ids"].values.to_numpy(), values.reshape(-1, part["dims"].as_py())


def _quantised(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of the unit vectors, what one step is worth, and the length of the part lost."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    step = np.abs(unit).max(axis=1, keepdims=True) / LEVELS
    codes = np.rint(unit / step).astype(np.int8)
    return codes, step[:, 0], np.linalg.norm(unit - codes * step, axis=1)


def _tile(ids, queries, codes, other_ids, others, heaps: list[list[tuple[float, int]]], k: int) -> None:
    """Add the tile's nearest pairs to the queries' heaps of (score, -id)."""
    (a, step, lost), (b, other_step, other_lost) = codes, _quantised(others)
    # Products of int8 codes add up exactly in single precision below 1,040 dimensions.
    exact = np.float32 if a.shape[1] * LEVELS**2 < 2**24 else np.float64
    near = (a.astype(exact) @ b.astype(exact).T) * step[:, None] * other_step
    # u.v - (u - e).(v - f) = e.v + u.f - e.f, so these lengths bound the error; the rest covers rounding.
    error = lost[:, None] + other_lost + lost[:, None] * other_lost + 1e-6
    near[ids[:, None] == other_ids] = -np.inf
    lower = near - error
    kth = np.full(len(ids), -np.inf) if len(other_ids) < k else np.partition(lower, -k, axis=1)[:, -k]
    least = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    rows, columns = np.nonzero((near + error >= np.maximum(kth, least)[:, None]) & (near > -np.inf))
    norms, other_norms = np.linalg.norm(queries, axis=1), np.linalg.norm(others, axis=1)
    for start in range(0, len(rows), 100_000):
        i, j = rows[start : start + 100_000], columns[start : start + 100_000]
        scores = np.einsum("nd,nd->n", queries[i], others[j]) / (norms[i] * other_norms[j])
        for query, score, other in zip(i.tolist(), scores.tolist(), other_ids[j].tolist()):
            entry = (score, -other)
            if len(heaps[query]) < k:
                heapq.heappush(heaps[query], entry)
            elif entry > heaps[query][0]:
                heapq.heapreplace(heaps[query], entry)


def _emit(ids: np.ndarray | None, heaps: list[list[tuple[float, int]]]) -> Iterator[pa.RecordBatch]:
    rows = [(query, -other, score) for query, heap in zip([] if ids is None else ids.tolist(), heaps) for score, other in heap]
    if rows:
        query_ids, vec_ids, scores = zip(*rows)
        yield pa.RecordBatch.from_arrays(
            [pa.array(query_ids, pa.int64()), pa.array(vec_ids, pa.int64()), pa.array(scores, pa.float64())],
            ["query_id", "vec_id", "score"],
        )
