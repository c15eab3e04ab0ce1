"""Continuous mart and staging: restarts add only new rows, replays replace themselves."""

from __future__ import annotations

import uuid

import pytest

from martflow.logs.routing import routes_table
from martflow.session import work_dir
from martflow.streaming import clicks, marts
from tests.conftest import bag, rows

UNTIL_DONE = {"availableNow": True}
THEMES = [(7, "seven", "o")]


def log_line(vstr, day):
    fields = [""] * 64
    fields[0], fields[1], fields[5], fields[28], fields[29], fields[63] = (
        f"{day}120000", vstr, "m", "/main", "unknown", "7_b")
    return "\t".join(fields)


def test_stream_mart_restart_adds_only_new_rows(spark):
    base = work_dir(spark, "test_stream_mart")
    src, mart, ckpt = f"{base}/src", f"{base}/mart", f"{base}/ckpt"
    table = f"stream_mart_{uuid.uuid4().hex[:8]}"
    themes = spark.createDataFrame(THEMES, "seq int, title string, dbsts string")
    schema = "poc string, dt string, line string"
    spark.createDataFrame([("01", "20250601", log_line("v1", "20250601")),
                           ("02", "20250601", log_line("v9", "20250601"))], schema).write.parquet(src)
    lines = clicks.read_files(spark, src, schema)
    marts.start_theme_visit_mart(lines, themes, mart, table, ckpt, "20250701000000",
                                 trigger=UNTIL_DONE).awaitTermination()
    spark.createDataFrame([("01", "20250602", log_line("v2", "20250602"))], schema) \
        .write.mode("append").parquet(src)
    lines = clicks.read_files(spark, src, schema)
    marts.start_theme_visit_mart(lines, themes, mart, table, ckpt, "20250701000000",
                                 trigger=UNTIL_DONE).awaitTermination()
    got = rows(marts.read_stream_mart(spark, table).select("dvc_id", "base_dt"))
    assert bag(got) == bag([("v1", "20250601"), ("v2", "20250602")])
    parts = [r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    assert len(parts) == 2 and all(p.startswith("base_dt=") for p in parts)
    daily = f"daily_{uuid.uuid4().hex[:8]}"
    import datetime as dt
    marts.republish_days(spark, table, [dt.date(2025, 6, 1), dt.date(2025, 6, 2)], f"{base}/daily", daily)
    assert bag(rows(spark.table(daily).select("dvc_id", "base_dt"))) == bag(got)


def test_replayed_batch_replaces_its_own_output(spark):
    root = work_dir(spark, "test_replay")
    batch = spark.createDataFrame([("m", "v", "/main", "7", "UNKNOWN", "20250601")],
                                  "mbr_id string, vstr_id string, page_id string, common_cd string, "
                                  "actn_id string, base_dt string")
    other = batch.withColumn("vstr_id", batch.vstr_id.substr(1, 0))
    assert marts.write_batch_by_day(batch, 0, root) == ["20250601"]
    marts.write_batch_by_day(other, 1, root)
    marts.write_batch_by_day(batch, 0, root)
    assert spark.read.orc(root).count() == 2


def test_log_route_stream_writes_each_sink_once(spark):
    base = work_dir(spark, "test_stream_route")
    src = f"{base}/src"
    schema = "ts timestamp, logger string, level string, thread string, message string"
    spark.createDataFrame([(None, "file.x", "INFO", "t", "a"), (None, "kafka", "ERROR", "t", "b"),
                           (None, "console", "DEBUG", "t", "c")], schema).write.parquet(src)
    logs = clicks.read_files(spark, src, schema)
    for _ in range(2):
        targets = {sink: marts.to_folder(f"{base}/{sink}") for sink in ("console", "file", "kafka")}
        marts.start_log_route(logs, routes_table(spark), targets, f"{base}/ckpt", UNTIL_DONE).awaitTermination()
    got = {sink: [r.message for r in marts.read_routed(spark, f"{base}/{sink}").collect()] for sink in targets}
    assert got == {"console": [], "file": ["a"], "kafka": ["b"]}
    with pytest.raises(ValueError, match="console"):
        marts.start_log_route(logs, routes_table(spark), {"file": targets["file"], "kafka": targets["kafka"]}, f"{base}/other")


def test_compaction_can_stop_anywhere_and_takes_late_rows(spark, monkeypatch):
    base = work_dir(spark, "test_compaction")
    src, mart, ckpt = f"{base}/src", f"{base}/mart", f"{base}/ckpt"
    table = f"compacted_{uuid.uuid4().hex[:8]}"
    themes = spark.createDataFrame(THEMES, "seq int, title string, dbsts string")
    schema = "poc string, dt string, line string"
    want = []

    def arrive(*visits):
        spark.createDataFrame([("01", d, log_line(v, d)) for v, d in visits], schema).coalesce(1).write.mode("append").parquet(src)
        marts.start_theme_visit_mart(clicks.read_files(spark, src, schema), themes, mart, table, ckpt, "20250701000000",
                                     trigger=UNTIL_DONE).awaitTermination()
        want.extend(visits)

    def check(*parts):
        assert bag(rows(marts.read_stream_mart(spark, table).select("dvc_id", "base_dt"))) == bag(want)
        if parts:
            assert sorted(r[0] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()) == sorted(parts)

    arrive(("a", "20250601"), ("a", "20250601"), ("b", "20250602"))
    arrive(("c", "20250601"), ("d", "20250602"))
    with monkeypatch.context() as broken:
        broken.setattr(marts, "register_partition_specs", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):  # stops after writing
            marts.compact_days(spark, table, mart, "20250602")
    check()
    real = marts.register_partition_specs
    with monkeypatch.context() as broken:
        broken.setattr(marts, "register_partition_specs", lambda *args: (real(*args), 1 / 0))
        with pytest.raises(ZeroDivisionError):  # stops before dropping the old partitions
            marts.compact_days(spark, table, mart, "20250602")
    check()
    marts.compact_days(spark, table, mart, "20250602")
    check("base_dt=20250601/batch=-2", "base_dt=20250602/batch=0", "base_dt=20250602/batch=1")
    arrive(("late", "20250601"))
    check()
    assert marts.compact_days(spark, table, mart, "20250602") == ["20250601"]
    assert marts.compact_days(spark, table, mart, "20250602") == []
    check("base_dt=20250601/batch=-3", "base_dt=20250602/batch=0", "base_dt=20250602/batch=1")
