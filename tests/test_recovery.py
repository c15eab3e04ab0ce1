"""Reruns, failures and input that arrives out of order. All rows and keys are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from martflow.functions.crypto import decrypt_base64, encrypt_base64
from martflow.plans import reports, touch
from martflow.plans.extracts import read_csv_back
from martflow.sources.sinks import replace_days, write_csv
from martflow.streaming import clicks


def test_late_messages_pass_once_over_many_batches(spark, tmp_path):
    start = dt.datetime(2025, 6, 15, 9)
    for part in range(4):  # every file spans the whole period and repeats some of the one before
        rows = [("t", 0, n, start + dt.timedelta(minutes=n), "20250615090000", "1,a,/main") for n in range(300) if n % 4 in (part, (part - 1) % 4)]
        spark.createDataFrame(rows, clicks.CLICK_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = clicks.read_files(spark, str(tmp_path / "in"), max_files_per_trigger=1)
    for _ in range(2):  # the second run starts from the checkpoint and adds nothing
        clicks.start_file_sink(clicks.dedup_messages(stream), str(tmp_path / "out"), str(tmp_path / "check"), {"availableNow": True}).awaitTermination()
    seen = [r.offset for r in spark.read.parquet(str(tmp_path / "out")).collect()]
    assert sorted(seen) == list(range(300))


def test_days_are_replaced_after_the_new_rows_are_written(spark, tmp_path):
    root = str(tmp_path / "days")
    rows = lambda *pairs: spark.createDataFrame(list(pairs), "v string, base_dt string")
    read = lambda: {(r.v, str(r.base_dt)) for r in spark.read.orc(root).collect()}
    replace_days(rows(("a", "20250601"), ("b", "20250602"), ("c", "20250603")), root, ["20250601", "20250602", "20250603"])
    with pytest.raises(Exception):
        replace_days(rows(("x", "20250601")).withColumn("v", F.raise_error(F.lit("broken"))), root, ["20250601"])
    assert read() == {("a", "20250601"), ("b", "20250602"), ("c", "20250603")}
    replace_days(rows(("d", "20250601")), root, ["20250601", "20250602"])
    assert read() == {("d", "20250601"), ("c", "20250603")}


def test_touch_files_keep_their_day_at_any_depth(spark, tmp_path):
    for folder in ("07", "08/server1"):
        path = tmp_path / "touch" / "2025/06/15" / folder
        os.makedirs(path)
        (path / "part").write_text("\t".join(f"f{n}" for n in range(29)) + "\n")
    days = touch.read_touch_days(spark, str(tmp_path / "touch"), [dt.date(2025, 6, 15)])
    assert [r.base_dt for r in days.collect()] == ["20250615"] * 2


def test_decryption_key_is_not_in_the_plan(spark):
    key = b"0123456789abcdef"
    secret = spark.createDataFrame([("m1",)], "id string").select(encrypt_base64("id", key).alias("id")).collect()
    df = spark.createDataFrame([(r.id,) for r in secret], "id string").select(decrypt_base64("id", key).alias("id"))
    assert [r.id for r in df.collect()] == ["m1"]
    plan = df._jdf.queryExecution().toString().lower()
    assert key.decode() not in plan and key.hex() not in plan and " ".join(f"{b:02x}" for b in key) not in plan


def test_csv_keeps_line_breaks_and_quotes(spark, tmp_path):
    values = ["a\nb", "a\rb", 'say "x"', "back\\slash", 'end\\"', "plain"]
    write_csv(spark.createDataFrame([(v, "z") for v in values], "a string, b string"), str(tmp_path / "csv"))
    assert sorted(r.a for r in read_csv_back(spark, str(tmp_path / "csv"), ["a", "b"]).collect()) == sorted(values)


def test_small_visitor_counts_are_exact(spark):
    rows = spark.range(40_000).selectExpr("'d' as base_dt", "cast(id % 2000 as int) as seq", "concat('v', id) as dvc_id")
    assert {r.approx_visitors for r in reports.approx_theme_visitors(rows).collect()} == {20.0}
