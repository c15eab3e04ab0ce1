"""Column rules: text, Java-style splitting, integers, strict JSON, AES."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martflow.functions import (
    audit_stamp,
    concat_fields,
    decrypt_base64,
    encrypt_base64,
    extract_json_fields,
    field_count,
    int_or_zero,
    java_split,
    leading_token,
    normalize_text,
    resolve_visitor_id,
    split_token,
    strip_control_chars,
    validate_key,
)

# A made-up 16-byte key for these tests only.
KEY = b"0123456789abcdef"


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_normalize_trims_spaces_not_tabs(spark):
    df = one_col(spark, [" /Main ", "UNKNOWN", "\t/intro", None])
    got = [r[0] for r in df.select(normalize_text("v")).collect()]
    assert got == ["/main", "unknown", "\t/intro", None]


def test_split_token_past_end_is_null(spark):
    df = one_col(spark, ["a_b_c", "a", "a_", None])
    got = [tuple(r) for r in df.select(split_token("v", 0), split_token("v", 1)).collect()]
    assert got == [("a", "b"), ("a", None), ("a", ""), (None, None)]


def test_leading_token(spark):
    df = one_col(spark, ["0007_b", "7", "_7", " 7_b", None])
    assert [r[0] for r in df.select(leading_token("v")).collect()] == ["0007", "7", "", " 7", None]


def test_resolve_visitor_id(spark):
    df = spark.createDataFrame(
        [("s_v", "d"), ("s_v_x", "d"), ("s_", "d"), ("s", "d"), (None, "d")], "s string, d string")
    got = [r[0] for r in df.select(resolve_visitor_id("s", "d")).collect()]
    assert got == ["v", "v", "d", "d", "d"]


def test_strip_control_chars(spark):
    df = one_col(spark, ["a\tb\nc\rd", None])
    assert [r[0] for r in df.select(strip_control_chars("v")).collect()] == ["abcd", None]


@pytest.mark.parametrize("text,parts", [
    ("a,b,c", ["a", "b", "c"]), ("a,b,,", ["a", "b"]), ("", [""]), (",", []), (",,a", ["", "", "a"]),
    ("a,,b,,", ["a", "", "b"]),
])
def test_java_split_and_field_count(spark, text, parts):
    df = one_col(spark, [text])
    got = df.select(java_split("v", ","), field_count("v")).first()
    assert list(got[0]) == parts and got[1] == len(parts)


def test_field_count_null_is_zero(spark):
    assert one_col(spark, [None]).select(field_count("v")).first()[0] == 0


@pytest.mark.parametrize("text,value", [
    ("30", 30), ("+30", 30), ("-30", -30), (" 30", 0), ("30.0", 0), ("n/a", 0), ("", 0), (None, 0),
    ("2147483647", 2147483647), ("2147483648", 0), ("007", 7),
])
def test_int_or_zero(spark, text, value):
    assert one_col(spark, [text]).select(int_or_zero("v")).first()[0] == value


def test_concat_fields_writes_null_as_empty(spark):
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    assert df.select(concat_fields(["x", "y", "z"], ",")).first()[0] == "a,,c"


def test_audit_stamp_fixed_and_validated(spark):
    df = one_col(spark, ["x"])
    assert df.select(audit_stamp(dt.datetime(2024, 2, 1, 3, 4, 5))).first()[0] == "20240201030405"
    assert df.select(audit_stamp("20250701000000")).first()[0] == "20250701000000"
    with pytest.raises(ValueError):
        audit_stamp("2025-07-01")


@pytest.mark.parametrize("body,value", [
    ('{"a":"x"}', "x"),
    ('{"a":12}', ""),
    ('{"a":null}', None),
    ("{}", ""),
    ("bad", ""),
    (None, ""),
    ('{"a":"x","a":"y"}', "y"),
    ('{"a":"x"} #tail', ""),
    ("{'a':'x'}", ""),
    ("[1,2]", ""),
    ('  {"a":"t\\tb"}  ', "t\tb"),
    ('{"a":{"b":"c"}}', ""),
    ('{"a":true}', ""),
    ('{"a":"x"}]{}', ""),
    ('{"a":"x"},{"a":"y"}', ""),
    ('{"a":"M1', ""),
    ("", ""),
    ('{"a":"x"},"b"', ""),
    ('{"a":"x"} ]', ""),
    ('{"a":["x"]}', ""),
    ('{"a":"x","b":[1]}', "x"),
    ('{"b":[1],"a":"]"}', "]"),
    ("null", ""),
])
def test_strict_json_fields(spark, body, value):
    df = extract_json_fields(one_col(spark, [body], "b string"), "b", ["a"])
    assert df.select("a").first()[0] == value


def test_lenient_json_fields(spark):
    df = extract_json_fields(one_col(spark, ['{"a":12}', "bad"], "b string"), "b", ["a"], strict=False)
    assert [r[0] for r in df.select("a").collect()] == ["12", ""]


def test_decrypt_round_trip_and_failures(spark):
    df = one_col(spark, ["M0001", "회원-7"]).withColumn("c", encrypt_base64("v", KEY))
    back = df.select("v", decrypt_base64("c", KEY)).collect()
    assert all(r[0] == r[1] for r in back)
    broken = df.select(F.concat(F.substring("c", 1, 5), F.lit("\n"), F.substring("c", 6, 1000))
                       .alias("c"))
    assert [r[0] for r in broken.select(decrypt_base64("c", KEY)).collect()] == ["M0001", "회원-7"]
    # Made up for the test: empty text, non-Base64 text, NULL, and Base64 of plain letters
    # that is not ciphertext under any key.
    bad = one_col(spark, ["", "!!not base64!!", None, "QUJDREVGR0hJSktMTU5PUFFSU1RVVldY"])
    assert [r[0] for r in bad.select(decrypt_base64("v", KEY)).collect()] == [None] * 4
    other = df.select(decrypt_base64("c", b"fedcba9876543210")).collect()
    assert [r[0] for r in other] == [None, None]


def test_bad_key_length_fails_up_front():
    with pytest.raises(ValueError):
        validate_key(b"0123456789")
    with pytest.raises(ValueError):
        decrypt_base64("c", "short")
    assert validate_key("k" * 24) == b"k" * 24


def test_default_audit_stamp_is_the_query_time(spark):
    from martflow.functions import with_audit_columns
    before = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    row = with_audit_columns(one_col(spark, ["x"])).first()
    after = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S")
    assert row.ld_dttm == row.mart_upd_dttm and before <= row.ld_dttm <= after
