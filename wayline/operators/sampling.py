"""Edge sampling.

Two forms: a repeatable hash cut that always keeps the same records, and
Spark's Bernoulli ``sample`` for a fresh random draw.  Both are per-row
filters with no shuffle; vertices are never sampled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A lowercase hex MD5 below this prefix is about 20% of all digests.
TWENTY_PERCENT_CUT = "33333333"


def hash_sample(df: DataFrame, key: Column | str, cut: str = TWENTY_PERCENT_CUT) -> DataFrame:
    """Keep rows whose MD5 of the key's text is below ``cut`` (repeatable)."""
    k = F.col(key) if isinstance(key, str) else key
    return df.where(F.md5(k.cast("string")) < F.lit(cut))


def bernoulli_sample(df: DataFrame, fraction: float = 0.2, seed: int | None = None) -> DataFrame:
    """Keep each row independently with probability ``fraction``.

    Without ``seed`` every run draws a different sample.
    """
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)
