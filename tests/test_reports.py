"""Library queries against their DuckDB SQL on the smallest test tables, plus laws
for the approximate ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from martflow.plans import  reports, visits
from martflow.streaming import jobs
from tests.conftest import bag, rows


def _norm(r):
    out = []
    for v in r:
        if hasattr(v, "toArray"):
            v = [float(x) for x in v.toArray()]
        out.append(v)
    return tuple(out)


def test_approximate_distinct_visitors(spark, data_root):
    tables = f"{data_root}/sf0.01"
    rows_ = reports.mart_rows(spark, tables)
    exact = {(r[0], r[1]): r[2] for r in rows_.groupBy("base_dt", "seq").agg(
        F.count_distinct("dvc_id")).collect()}
    approx = {(r[0], r[1]): r[2] for r in reports.approx_theme_visitors(rows_).collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.1 * n and (n > 20 or approx[k] == n)


def test_activity_quantiles_ranks(spark, data_root):
    tables = f"{data_root}/sf0.01"
    log = reports.parsed_log(spark, tables)
    counts = {}
    for r in log.where(F.col("_c1").isNotNull()).groupBy("dt", "_c1").count().collect():
        counts.setdefault(r[0], []).append(r[2])
    for r in reports.activity_quantiles(log).collect():
        values = sorted(counts[r.dt])
        n = len(values)
        assert r.n_visitors == n and r.max_lines == values[-1]
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n) + 1


def test_member_lookup_is_exact_and_capped(spark, tiny):
    all_rows = reports.mart_rows(spark, tiny)
    member = reports.busiest_member(all_rows)
    got = reports.member_rows(all_rows, member, 350).collect()
    assert 0 < len(got) <= 350 and all(r.mbr_id == member for r in got)
    assert len(rows(reports.member_rows(all_rows, member, 1))) == 1


def test_limit_rows_is_a_sub_bag(spark, tiny):
    from collections import Counter
    table = Counter(tuple(r) for r in spark.read.parquet(f"{tiny}/app_visit_daily.parquet").collect())
    got = Counter(tuple(r) for r in visits.first_visit_rows(spark, tiny, 350).collect())
    assert sum(got.values()) == min(350, sum(table.values()))
    assert all(table[k] >= n for k, n in got.items())


def test_interval_sums_add_up_to_running_totals(spark, tiny):
    per_interval = jobs.stream_field_sum(spark, tiny).groupBy("key").agg(F.sum("n_fields").alias("n"))
    totals = jobs.stream_field_sum_cumulative(spark, tiny).select("key", "n_fields")
    assert bag(rows(per_interval)) == bag(rows(totals))


def test_sessions_match_brute_force_with_a_heavy_visitor(spark):
    import datetime as dt
    import random
    rng = random.Random(7)
    base = dt.datetime(2025, 6, 1)
    data = []
    for i in range(2000):
        who = "heavy" if i % 3 == 0 else f"v{rng.randrange(40)}"
        t = base + dt.timedelta(seconds=rng.randrange(0, 86400))
        data.append(("20250601", who, t))
    data.append(("20250601", None, base))
    data.append(("20250601", "v1", None))
    views = spark.createDataFrame(data, "base_dt string, dvc_id string, view_time timestamp")
    expected = {}
    for who in {d[1] for d in data if d[1] is not None}:
        times = sorted(d[2] for d in data if d[1] == who and d[2] is not None)
        sessions = sum(1 for i, t in enumerate(times)
                       if i == 0 or (t - times[i - 1]).total_seconds() > 30 * 60)
        expected[("20250601", who)] = (len(times), sessions)
    got = {(r.base_dt, r.dvc_id): (r.n_views, r.n_sessions) for r in reports.visitor_sessions(views).collect()}
    assert got == expected
