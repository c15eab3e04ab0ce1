"""The return model: its quality, and that nothing from today or later reaches it. Devices are made up."""

from __future__ import annotations

import math
import random

from martflow.ml.return_visits import score_returns

TODAY = "20250622"


def visits(seed: int) -> list[tuple]:
    """Each of 2,500 devices comes on any day with its own chance."""
    rng = random.Random(seed)
    rows = []
    for device in range(2500):
        chance = rng.choice([0.02, 0.05, 0.3])
        rows += [(f"d{device}", f"202506{day:02}", rng.randint(1, 3)) for day in range(1, 29) if rng.random() < chance]
    return rows


def test_chances_beat_the_share_and_ignore_the_future(spark, tmp_path):
    rows = visits(1)
    odd = [("d1", "20250199", 9), ("d1", None, 9), (None, "20250601", 9), ("d2", "bad", 9)]
    frame = lambda r: spark.createDataFrame(r, "dvc_id string, base_dt string, vst_cnt int")
    scored = {r.dvc_id: r for r in score_returns(frame(rows + odd), TODAY, str(tmp_path / "a")).collect()}
    past = [r for r in rows if r[1] < TODAY]
    assert set(scored) == {r[0] for r in past}
    for device in list(scored)[:50]:
        own = [r for r in past if r[0] == device]
        assert (scored[device].n_days, scored[device].visits) == (len({r[1] for r in own}), sum(r[2] for r in own))
        assert scored[device].days_since == int(TODAY) - max(int(r[1]) for r in own)
    back = {r[0] for r in rows if TODAY <= r[1] <= "20250628"}
    share = sum(d in back for d in scored) / len(scored)
    loss = -sum(math.log(r.probability if d in back else 1 - r.probability) for d, r in scored.items()) / len(scored)
    assert loss < 0.95 * -(share * math.log(share) + (1 - share) * math.log(1 - share))

    later = [(f"d{i}", "20250622", 50) for i in range(3000)]
    again = score_returns(frame(past + later), TODAY, str(tmp_path / "b")).collect()
    assert {r.dvc_id: round(r.probability, 9) for r in again} == {d: round(r.probability, 9) for d, r in scored.items()}


def test_one_day_of_history_still_gives_chances(spark, tmp_path):
    frame = spark.createDataFrame([("a", "20250621", 1), ("a", "20250621", 1)], "dvc_id string, base_dt string, vst_cnt int")
    row = score_returns(frame, TODAY, str(tmp_path / "m")).first()
    assert (row.n_days, row.visits, row.days_since) == (1, 2, 1) and 0 <= row.probability <= 1
