"""Log routing by rule table, per-sink layouts and the daily archive."""

from __future__ import annotations

import datetime as dt

from martflow.logs import routing
from martflow.session import work_dir
from tests.conftest import bag, rows

T = dt.datetime(2025, 6, 6, 10, 9, 54)


def logs(spark, data):
    return spark.createDataFrame(data, "ts timestamp, logger string, level string, thread string, "
                                       "message string")


def test_route_levels_and_names(spark):
    df = logs(spark, [
        (T, "file.audit.daily", " warn", "t", "m1"), (T, "console", "DEBUG", "t", "m2"),
        (T, "kafka", "FATAL", "t", None), (T, "Console", "ERROR", "t", "m4"),
        (T, None, "INFO", "t", "m5"), (T, "", "INFO", "t", "m6"), (T, "file", None, "t", "m7"),
        (T, "file", "Info", "t", "two\nlines"), (T, "com.example.Loader", "ERROR", "t", "m9"),
    ])
    routed = routing.route(df, routing.routes_table(spark))
    assert bag(rows(routed.select("logger", "level", "message", "sink"))) == bag([
        ("file.audit.daily", "WARN", "m1", "file"), ("kafka", "FATAL", None, "kafka"),
        ("file", "INFO", "two\nlines", "file")])
    lines = {r.sink + str(i): r.line for i, r in enumerate(routing.render(routed).collect())}
    assert sorted(lines.values()) == sorted([
        "2025-06-06 10:09:54 daily [WARN] m1", "null", "2025-06-06 10:09:54 file [INFO] two\nlines"])


def test_console_layout(spark):
    routed = routing.route(logs(spark, [(T, "console.x", "INFO", "t", "hi")]), routing.routes_table(spark))
    assert routing.render(routed).first().line == "25/06/06 10:09:54 INFO x: hi"


def test_archive_appends_and_keeps_multiline_records(spark):
    path = work_dir(spark, "test_archive")
    routed = routing.route(logs(spark, [(T, "file", "INFO", "t", "a\nb"), (T, "file", "INFO", "t", "a\nb")]),
                           routing.routes_table(spark))
    routing.append_archive(routed, path)
    assert rows(routing.read_archive(spark, path)) == [("2025-06-06", "2025-06-06 10:09:54 file [INFO] a\nb")] * 2
    routing.append_archive(routed, path)
    assert routing.read_archive(spark, path).count() == 4
