"""Views matched to members, the intro funnel and related themes, against their SQL and plain Python. Ids are made up."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.conftest import bag, duck_rows, rows
from martflow.plans import attribution

START = datetime(2025, 6, 1, 22, 50)


def stamp(seconds: int) -> str:
    return (START + timedelta(seconds=seconds)).strftime("%Y%m%d%H%M%S")


@pytest.mark.parametrize("query, sql", [
    (attribution.anonymous_view_attribution, attribution.ANONYMOUS_VIEW_ATTRIBUTION_SQL),
    (attribution.intro_to_main_funnel, attribution.INTRO_TO_MAIN_FUNNEL_SQL),
])
def test_queries_match_sql(spark, tiny, query, sql):
    assert bag(rows(query(spark, tiny))) == bag(duck_rows(tiny, sql))


def test_attribution_matches_a_search_per_view(spark):
    """One device has half of all lines; times repeat, cross hours and days, and are missing."""
    rng = random.Random(7)
    device = lambda: rng.choice(["heavy", "heavy", "heavy", "a", "b", "c", None])
    when = lambda: None if rng.random() < 0.05 else stamp(rng.randrange(0, 3 * 86400, 7))
    seen = [(device(), when(), rng.choice(["m1", "m2", "M1", None])) for _ in range(400)]
    views = [("20250602", device(), rng.randrange(5), when()) for _ in range(600)]
    views += views[:50]

    def last(dvc, at):
        known = [(t, m) for d, t, m in seen if d == dvc and None not in (d, t, m, at) and t <= at]
        latest = max((t for t, _ in known), default=None)
        return min((m for t, m in known if t == latest), default=None)

    got = attribution.attribute_views(spark.createDataFrame(views, "base_dt string, dvc_id string, seq int, view_dttm string"),
                                      spark.createDataFrame(seen, "dvc_id string, time string, mbr_id string"))
    assert Counter(rows(got)) == Counter((*v, last(v[1], v[3])) for v in views)


def test_funnel_matches_all_pairs_across_hours_and_days(spark):
    rng = random.Random(8)
    views = [(rng.choice(["m1", "m2", "m3", None]), rng.randrange(3), rng.choice("YN"), stamp(rng.randrange(0, 9000, 50))) for _ in range(250)]
    views += [("m9", 1, "Y", stamp(0)), ("m9", 1, "N", stamp(600)), ("m8", 1, "Y", stamp(0)), ("m8", 1, "N", stamp(601)),
              ("m7", 1, "Y", stamp(0)), ("m7", 1, "N", stamp(0)), ("m6", 1, "Y", None)] * 2
    at = lambda text: datetime.strptime(text, "%Y%m%d%H%M%S")
    want: dict[str, tuple[set, set]] = {}
    for member, seq, intro, time in views:
        if member and time and intro == "Y":
            hour = want.setdefault(time[:10], (set(), set()))
            hour[0].add(member)
            if any(m == member and s == seq and i == "N" and t and 1 <= (at(t) - at(time)).total_seconds() <= 600 for m, s, i, t in views):
                hour[1].add(member)
    frame = spark.createDataFrame(views, "mbr_id string, seq int, ldng_them_vst_yn string, view_dttm string")
    assert set(rows(attribution.funnel(frame))) == {(hour, len(a), len(b)) for hour, (a, b) in want.items()}
