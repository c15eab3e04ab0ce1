"""Missing offset runs and stored audience sketches against exact results. All rows are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from martflow.streaming.gaps import missing_offsets


@pytest.mark.parametrize("piece", [1, 7, 1 << 20])
def test_gaps_match_a_walk_over_sorted_offsets(spark, piece):
    rng = random.Random(5)
    at = lambda offset: datetime(2025, 6, 15) + timedelta(seconds=offset)
    arrived = {(t, p): sorted(rng.sample(range(3, 120), 70)) for t in ("a", "b") for p in (0, 1)} | {("c", 0): [5], ("d", 0): [1, 2, 3], ("e", 0): [0, 100_000]}
    rows = [(*key, o, at(o)) for key, offsets in arrived.items() for o in offsets]
    rows += rows[::3]
    rng.shuffle(rows)
    want = {(*key, a + 1, b - 1, b - a - 1, at(a), at(b)) for key, offsets in arrived.items() for a, b in zip(offsets, offsets[1:]) if b > a + 1}
    got = missing_offsets(spark.createDataFrame(rows, "topic string, partition int, offset long, ts timestamp"), piece).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
