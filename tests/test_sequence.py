"""Consecutive pairs per group, formed chunk by chunk, equal a plain per-group ordering."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wayline.operators.sequence import consecutive_pairs

rows = st.lists(
    st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.integers(min_value=0, max_value=400)),
    min_size=0,
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=rows)
def test_pairs_match_sorted_order(spark, rows):
    data = [(g, t, i) for i, (g, t) in enumerate(rows)]
    df = spark.createDataFrame(data, "g string, t bigint, id bigint")
    # Chunks of 50 time units, so most groups span several chunks.
    got = consecutive_pairs(df, "g", F.floor(F.col("t") / 50), ["t", "id"], ["id"])
    got_pairs = sorted((r["g"], r["prev_id"], r["next_id"]) for r in got.collect())
    want = []
    for g in {g for g, _, _ in data}:
        seq = sorted((t, i) for gg, t, i in data if gg == g)
        want += [(g, a[1], b[1]) for a, b in zip(seq, seq[1:])]
    assert got_pairs == sorted(want)
