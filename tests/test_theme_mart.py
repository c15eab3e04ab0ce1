"""Publishing the daily theme visit mart from TSV day folders."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest

from martflow.plans import theme_mart
from martflow.session import work_dir
from tests.conftest import bag, rows

THEMES = [(7, "seven", "o"), (7, "seven again", " O "), (8, "eight", "x"), (9, None, "o")]


def line(vstr="v1", mbr="m1", page="/main", actn="unknown", code="7_b", extra=None):
    fields = [""] * 64
    fields[0], fields[1], fields[5], fields[28], fields[29], fields[63] = (
        "20250601120000", vstr, mbr, page, actn, code)
    if extra:
        fields[40] = extra
    return "\t".join(f or "" for f in fields)


def land(spark, root, day, lines):
    spark.createDataFrame([(l,) for l in lines], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{root}/poc=01/dt={day}")


@pytest.fixture()
def themes(spark):
    return spark.createDataFrame(THEMES, "seq int, title string, dbsts string")


def test_mart_rows_rules(spark, themes, tmp_path):
    root = str(tmp_path / "log")
    land(spark, root, "20250601", [
        line(), line(mbr="\\N", page=" /Intro ", actn=" Unknown "), line(actn=None),
        line(code="0007_x"), line(code="7.0_b"), line(code="none"), line(code="8_b"),
        line(code="9"), line(page="/detail"), line(extra='"open\tquoted'),
        "short\tline",
    ])
    day = dt.date(2025, 6, 1)
    log = theme_mart.log_fields(theme_mart.read_log_days(spark, root, [day]), ["dt"])
    got = theme_mart.theme_visit_rows(log, themes, "20250701000000").select(
        "mbr_id", "dvc_id", "title", "ldng_them_vst_yn", "main_them_vst_yn", "seq")
    expected = []
    for mbr, intro, main in [("m1", "N", "Y"), (None, "Y", "N"), ("m1", "N", "Y")]:
        expected += [(mbr, "v1", t, intro, main, 7) for t in ("seven", "seven again")]
    expected.append(("m1", "v1", None, "N", "Y", 9))
    assert bag(rows(got)) == bag(expected)


def test_day_isolation_and_reruns(spark, themes, tmp_path):
    log_root, mart_root = str(tmp_path / "log"), str(tmp_path / "mart")
    table = f"mart_{uuid.uuid4().hex[:8]}"
    land(spark, log_root, "20250601", [line(), line()])
    land(spark, log_root, "20250602", [line(vstr="v2")])
    d1, d2 = dt.date(2025, 6, 1), dt.date(2025, 6, 2)
    theme_mart.publish_day(spark, log_root, themes, "2025", "06", "01", mart_root, table, "20250701000000")
    theme_mart.publish_day(spark, log_root, themes, "2025", "06", "02", mart_root, table, "20250701000000")
    day2 = sorted((f, os.path.getmtime(os.path.join(mart_root, "base_dt=20250602", f)))
                  for f in os.listdir(os.path.join(mart_root, "base_dt=20250602")))
    theme_mart.publish_days(spark, log_root, themes, [d1, d1], mart_root, table, "20250701000000")
    assert spark.table(table).count() == 6
    counts = dict(rows(spark.table(table).groupBy("base_dt").count()))
    assert counts == {"20250601": 4, "20250602": 2}
    assert day2 == sorted((f, os.path.getmtime(os.path.join(mart_root, "base_dt=20250602", f)))
                          for f in os.listdir(os.path.join(mart_root, "base_dt=20250602")))
    # A republished day that now yields no rows is emptied, not left stale.
    land(spark, log_root, "20250601", [line(page="/detail")])
    theme_mart.publish_days(spark, log_root, themes, [d1, d2], mart_root, table, "20250701000000")
    assert dict(rows(spark.table(table).groupBy("base_dt").count())) == {"20250602": 2}
    assert sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()) == [
        "base_dt=20250601", "base_dt=20250602"]


def test_plan_is_native_with_broadcast_and_pushdown(spark, tiny):
    from martflow.plans.reports import mart_rows
    plan = mart_rows(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "PushedFilters: [IsNotNull(poc), EqualTo(poc,01)]" in plan


def test_work_dir_is_under_the_shared_root(spark):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert work_dir(spark, "x").startswith(root.rstrip("/"))


def test_shuffle_join_fallback_gives_the_same_rows(spark, tiny):
    from martflow.plans.reports import _read
    lines, themes = _read(spark, tiny, "app_log_lines"), _read(spark, tiny, "app_themes")
    broadcast = theme_mart.theme_visit_rows_from_lines(lines, themes, "20250701000000")
    shuffled = theme_mart.theme_visit_rows_from_lines(lines, themes, "20250701000000",
                                                      broadcast_max_bytes=0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan or "ShuffledHashJoin" in plan
        assert bag(rows(shuffled)) == bag(rows(broadcast))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
