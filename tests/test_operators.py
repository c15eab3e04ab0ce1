"""Cleansing, the dimension join, grouping and reshaping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from martflow.operators.cleanse import (
    filter_exact_eq,
    filter_normalized_eq,
    filter_not_in,
    null_fill,
    null_sentinel_replace,
    parse_ragged_records,
    project_dynamic,
    project_literals,
)
from martflow.operators.relational import (
    broadcast_if_small,
    estimated_bytes,
    join_dimension,
)
from martflow.operators.reshape import pivot_first, unpivot
from tests.conftest import bag, rows


def test_action_rules_of_the_two_marts(spark):
    df = spark.createDataFrame([(None,), ("UNKNOWN",), ("unknown",), (" Unknown ",)], "a string")
    integrated = filter_normalized_eq(df, "a", "unknown")
    assert sorted(r[0] for r in integrated.collect()) == [" Unknown ", "UNKNOWN", "unknown"]
    touch = filter_exact_eq(null_fill(df, {"a": "UNKNOWN"}), "a", "UNKNOWN")
    assert [r[0] for r in touch.collect()] == ["UNKNOWN", "UNKNOWN"]


def test_null_sentinel_only_in_named_column(spark):
    df = spark.createDataFrame([("\\N", "\\N"), ("m1", "v1")], "mbr_id string, vstr_id string")
    assert rows(null_sentinel_replace(df, "mbr_id")) == [(None, "\\N"), ("m1", "v1")]


def test_filter_not_in_is_untrimmed(spark):
    df = spark.createDataFrame([("server_comm",), (" SERVER_COMM",), ("x",), (None,)], "a string")
    assert sorted(r[0] for r in filter_not_in(df, "a", ["SERVER_COMM"]).collect()) == [" SERVER_COMM", "x"]


def test_join_reads_codes_as_integers(spark):
    fact = spark.createDataFrame([(c,) for c in ["3", "003", " 3", "none", "", "3.0", None, "7"]],
                                 "code string")
    dim = spark.createDataFrame([(3, "t3"), (3, "t3b")], "seq int, title string")
    got = join_dimension(fact, dim, "code", "seq").select("code", "title")
    assert bag(rows(got)) == bag([(c, t) for c in ["3", "003", " 3"] for t in ["t3", "t3b"]])


def test_broadcast_only_below_bound(spark):
    dim = spark.createDataFrame([(1, "x" * 100)], "seq int, title string")
    assert estimated_bytes(dim) == 108
    small = broadcast_if_small(dim, 1000)
    plan = small.join(spark.range(10).withColumnRenamed("id", "seq"), "seq")._jdf.queryExecution()
    assert "broadcast" in plan.toString().lower()
    assert broadcast_if_small(dim, 10) is dim


def test_project_dynamic_ignores_case_and_rejects_unknown(spark):
    df = spark.createDataFrame([("m", "d")], "mbr_id string, dvc_id string")
    assert project_dynamic(df, ["DVC_ID", "Mbr_Id"]).columns == ["dvc_id", "mbr_id"]
    with pytest.raises(ValueError):
        project_dynamic(df, ["nope"])
    assert rows(project_literals(df, ["MBR_ID"])) == [("MBR_ID",)]


def test_ragged_records(spark):
    lines = ["a", "a,30", "a,30,,", "a,x,dev", "a, 30,dev", "b,+7,Dev ", "한,1,직업"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    assert rows(parse_ragged_records(df)) == [
        ("a", 0, ""), ("a", 30, ""), ("a", 30, ""), ("a", 0, "dev"), ("a", 0, "dev"),
        ("b", 7, "Dev "), ("한", 1, "직업")]


def test_ragged_records_bad_lines(spark):
    df = spark.createDataFrame([("a,1",), (",",), ("a,1,b,c",)], "value string")
    assert rows(parse_ragged_records(df, on_bad="drop")) == [("a", 1, "")]
    with pytest.raises(Exception, match="0 or more than 3 fields"):
        parse_ragged_records(df).collect()


def test_unpivot_keeps_nulls_and_pivot_undoes_it(spark):
    wide = spark.createDataFrame([("서울", 10, None), ("b", 3, 4)], "city string, pop_2010 int, pop_2015 int")
    long = unpivot(wide, ["city"], "year", "pop", strip_prefix="pop_")
    assert bag(rows(long)) == bag([("서울", "2010", 10), ("서울", "2015", None), ("b", "2010", 3),
                                   ("b", "2015", 4)])
    back = long.groupBy("city").pivot("year", ["2010", "2015"]).agg(F.first("pop"))
    assert bag(rows(back)) == bag(rows(wide))


def test_pivot_first_takes_earliest_then_smallest(spark):
    df = spark.createDataFrame([
        ("c", "2010", 5, 2), ("c", "2010", 9, 1), ("c", "2010", 3, 1), ("c", "2015", None, 1),
        ("c", "2015", 8, 1), ("d", "2015", None, 1), ("c ", "2010", 1, 1)],
        "city string, year string, pop int, t int")
    got = pivot_first(df, "city", "year", "pop", ["2010", "2015"], order_by=[F.col("t")])
    assert bag(rows(got)) == bag([("c", 3, 8), ("d", None, None), ("c ", 1, None)])
