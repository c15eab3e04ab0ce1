"""Click streams: per-interval sums restart, restarts add nothing, state carries totals."""

from __future__ import annotations

import datetime as dt

import pytest

from martflow.logs.routing import log_route
from martflow.session import work_dir
from martflow.streaming import clicks, jobs
from tests.conftest import bag, rows

UNTIL_DONE = {"availableNow": True}


def write_part(spark, folder, data):
    df = spark.createDataFrame(data, clicks.CLICK_SCHEMA)
    df.coalesce(1).write.mode("append").parquet(folder)


def msg(offset, second, key, value, partition=0):
    return ("t", partition, offset, dt.datetime(2025, 6, 15, 9, 0, second), key, value)


def test_sums_restart_per_interval_and_resume_adds_nothing(spark):
    base = work_dir(spark, "test_field_sum")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    write_part(spark, src, [msg(0, 1, "k", "a,b,c"), msg(1, 2, "k", "a,,"), msg(2, 2, None, ",")])
    stream = clicks.read_files(spark, src, max_files_per_trigger=1)
    clicks.start_field_sum(stream, out, ckpt, UNTIL_DONE).awaitTermination()
    write_part(spark, src, [msg(3, 2, "k", "x"), msg(4, 4, "k", "a,b,c"), msg(5, 5, "k", None)])
    clicks.start_field_sum(clicks.read_files(spark, src, max_files_per_trigger=1), out, ckpt,
                           UNTIL_DONE).awaitTermination()
    # A restart with nothing new must not add rows.
    clicks.start_field_sum(clicks.read_files(spark, src), out, ckpt, UNTIL_DONE).awaitTermination()
    got = rows(clicks.read_field_sums(spark, out))
    t0, t3 = dt.datetime(2025, 6, 15, 9, 0, 0), dt.datetime(2025, 6, 15, 9, 0, 3)
    assert bag(got) == bag([(t0, "k", 3 + 1 + 1), (t0, None, 0), (t3, "k", 3)])


def test_cumulative_totals_span_batches(spark):
    base = work_dir(spark, "test_cumulative")
    src, out, ckpt = f"{base}/src", f"{base}/out", f"{base}/ckpt"
    write_part(spark, src, [msg(0, 1, "k", "a,b,c"), msg(1, 7, None, "a")])
    write_part(spark, src, [msg(2, 9, "k", "a,b,c")])
    stream = clicks.read_files(spark, src, max_files_per_trigger=1)
    clicks.start_cumulative_sum(stream, out, ckpt, UNTIL_DONE).awaitTermination()
    assert bag(rows(clicks.read_cumulative(spark, out))) == bag([("k", 6, 2), (None, 1, 1)])


def test_dedup_explode_and_minute_counts(spark):
    base = work_dir(spark, "test_dedup")
    src = f"{base}/src"
    data = [msg(0, 1, "20250615090001", "m,a,/main"), msg(0, 1, "20250615090001", "m,a,/main"),
            msg(1, 2, "20250615085930", "m,,/intro,,"), msg(2, 3, None, "m,a"),
            msg(3, 4, "2025061509000x", "m,a,/main"), msg(4, 5, "20250615090059", None)]
    write_part(spark, src, data)
    stream = clicks.read_files(spark, src)
    q = clicks.start_file_sink(clicks.dedup_messages(stream), f"{base}/dedup", f"{base}/c1", UNTIL_DONE)
    q.awaitTermination()
    assert spark.read.parquet(f"{base}/dedup").count() == 5
    q = clicks.start_file_sink(clicks.tokens(clicks.read_files(spark, src)), f"{base}/tok",
                               f"{base}/c2", UNTIL_DONE)
    q.awaitTermination()
    assert bag(rows(spark.read.parquet(f"{base}/tok"))) == bag(
        [(t,) for t in ["m", "a", "/main"] * 2 + ["m", "", "/intro", "m", "a", "m", "a", "/main"]])
    clicks.start_page_minute_counts(clicks.read_files(spark, src), f"{base}/pm", f"{base}/c3",
                                    UNTIL_DONE).awaitTermination()
    m0, m_late = dt.datetime(2025, 6, 15, 9, 0), dt.datetime(2025, 6, 15, 8, 59)
    assert bag(rows(clicks.read_page_minute_counts(spark, f"{base}/pm"))) == bag(
        [(m0, "/main", 1), (m_late, "/intro", 1), (m0, None, 1)])


def test_publish_and_consume_through_folder(spark):
    topic = work_dir(spark, "test_topic")
    df = spark.createDataFrame([("k1", "a,b,c"), (None, ",,")], "key string, value string")
    clicks.publish(df, topic, fmt="json")
    assert bag(rows(clicks.consume(spark, topic, fmt="json"))) == bag(rows(df))


def test_publish_a_stream_through_folder(spark):
    base = work_dir(spark, "test_stream_publish")
    src = f"{base}/src"
    write_part(spark, src, [msg(0, 1, "k", "a,b"), msg(1, 2, None, None)])
    q = clicks.start_publish(clicks.read_files(spark, src), f"{base}/topic", f"{base}/ckpt",
                             fmt="json", trigger=UNTIL_DONE)
    q.awaitTermination()
    assert bag(rows(clicks.consume(spark, f"{base}/topic", fmt="json"))) == bag([("k", "a,b"), (None, None)])


# Made-up clicks; the second is delivered twice.
HOME = msg(0, 1, "20250615090001", "m1,v1,home")
CART = msg(1, 2, "20250615090002", "m2,v2,cart")
START = dt.datetime(2025, 6, 15, 9, 0, 0)


@pytest.mark.parametrize("query, expected", [
    (jobs.stream_explode, [(w,) for w in ("m1", "v1", "home", "m2", "v2", "cart", "m2", "v2", "cart")]),
    (jobs.stream_dedup_messages, [HOME, CART]),
    (jobs.stream_field_sum, [(START, HOME[4], 3), (START, CART[4], 6)]),
    (jobs.stream_field_sum_cumulative, [(HOME[4], 3, 1), (CART[4], 6, 2)]),
    (jobs.stream_page_minute_counts, [(START, "home", 1), (START, "cart", 1)]),
    (jobs.stream_pair_one, [(*HOME[4:], 1), (*CART[4:], 1), (*CART[4:], 1)]),
    (jobs.stream_tail, [HOME, CART, CART]),
])
def test_table_of_several_files_is_streamed_whole(spark, tmp_path, query, expected):
    for part in ([HOME, CART], [CART]):
        write_part(spark, str(tmp_path / "click_messages.parquet"), part)
    assert bag(rows(query(spark, str(tmp_path)))) == bag(expected)


def test_log_table_of_several_files_is_routed_whole(spark, tmp_path):
    table = str(tmp_path / "log_records.parquet")
    for level in ("INFO", "ERROR"):
        row = (START, "file.audit", level, "main", "made-up message")
        spark.createDataFrame([row], jobs.LOG_SCHEMA).coalesce(1).write.mode("append").parquet(table)
    routed = rows(jobs.stream_log_route(spark, str(tmp_path)))
    assert len(routed) == 2 and bag(routed) == bag(rows(log_route(spark, str(tmp_path))))
