"""Keeping one row per key.

``latest_per_key`` is a ``row_number() = 1`` window.  Spark plans it as a
partial per-key top-1 before the shuffle (``WindowGroupLimit``), so repeated
copies of a row collapse map-side and a key with many copies cannot swamp one
reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
) -> DataFrame:
    """Keep, per ``keys``, the row that sorts first under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where("_pick = 1").drop("_pick")
