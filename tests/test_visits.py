"""Daily visit mart reports against plain-Python versions on generated rows."""

from __future__ import annotations

import datetime as dt
import random

from martflow.plans import visits


def test_retention_matches_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for i in range(1500):
        device = "heavy" if i % 3 == 0 else f"d{rng.randrange(60)}"
        day = dt.date(2025, 6, 1) + dt.timedelta(days=rng.randrange(30))
        rows.append((day.strftime("%Y%m%d"), rng.choice(["01", "02"]), device))
    df = spark.createDataFrame(rows, "base_dt string, poc_fg_cd string, dvc_id string")
    seen = {}
    for base_dt, ch, device in set(rows):
        seen.setdefault((ch, device), []).append(dt.datetime.strptime(base_dt, "%Y%m%d").date())
    expected = {}
    for (ch, device), days in seen.items():
        days.sort()
        for i, day in enumerate(days):
            key = (day.strftime("%Y%m%d"), ch)
            n, back = expected.get(key, (0, 0))
            again = i + 1 < len(days) and (days[i + 1] - day).days <= 7
            expected[key] = (n + 1, back + int(again))
    got = {(r.base_dt, r.poc_fg_cd): (r.n_devices, r.n_returning)
           for r in visits.returning_devices(df).collect()}
    assert got == expected
