"""Consecutive rows within a group, without sending a whole group to one task.

A plain ``lag()`` over ``partitionBy(group)`` puts every row of a group in
one task, which stalls when one group (a single bike, say) holds a large
share of the table.  ``consecutive_pairs`` splits each group into chunks
(for example one per day), pairs rows inside a chunk with a window over
``(group, chunk)``, and links the last row of a chunk to the first row of
the group's next non-empty chunk through a second window over per-chunk
summaries, which are small: one row per chunk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    df: DataFrame,
    group: str,
    chunk: Column,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Pair every row with the next row of its group under ``order``.

    ``chunk`` must be monotone in ``order`` within a group (a day derived
    from the ordering time, for instance).  Output has ``group``, then
    ``prev_<c>`` and ``next_<c>`` for every ``c`` in ``columns``; the last row
    of each group has no pair.
    """
    cols = list(dict.fromkeys([*order, *columns]))
    rows = df.select(F.col(group), chunk.alias("_chunk"), *cols)
    row_struct = F.struct(*[F.col(c) for c in cols])
    ordered = Window.partitionBy(group, "_chunk").orderBy(*order)
    inside = rows.select(
        group,
        "_chunk",
        row_struct.alias("prev"),
        F.lead(row_struct).over(ordered).alias("next"),
    )
    within = inside.where(F.col("next").isNotNull())

    # One row per (group, chunk): its first and last rows in order.
    key = F.struct(*[F.col(c) for c in order])
    bounds = rows.groupBy(group, "_chunk").agg(
        F.min_by(row_struct, key).alias("first"), F.max_by(row_struct, key).alias("last")
    )
    across_w = Window.partitionBy(group).orderBy("_chunk")
    across = bounds.select(
        group,
        F.col("last").alias("prev"),
        F.lead("first").over(across_w).alias("next"),
    ).where(F.col("next").isNotNull())

    pairs = within.select(group, "prev", "next").unionByName(across)
    return pairs.select(
        group,
        *[F.col(f"prev.{c}").alias(f"prev_{c}") for c in cols],
        *[F.col(f"next.{c}").alias(f"next_{c}") for c in cols],
    )
