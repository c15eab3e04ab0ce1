"""Touch-log cleansing with encrypted member ids."""

from __future__ import annotations

import datetime as dt
import pytest

from martflow.functions.crypto import encrypt_base64
from martflow.plans import touch
from tests.conftest import bag, rows

# A made-up 32-byte key used only in these tests.
KEY = b"k" * 32


def fields(spark, data):
    return spark.createDataFrame(data, "dvc_id string, session_id string, page_id string, "
                                       "actn_id string, body string")


def test_cleanse_rules(spark):
    cipher = spark.createDataFrame([("M7",), ("M8\t",)], "p string").select(
        encrypt_base64("p", KEY)).collect()
    c7, c8 = cipher[0][0], cipher[1][0]
    df = fields(spark, [
        ("d1", "s_v1_3", "/main", None, f'{{"mbr_id":"{c7}","common_code":"7_b"}}'),
        ("d2", "s", " /Intro ", "UNKNOWN", f'{{"mbr_id":"{c8[:6]}\\n{c8[6:]}","common_code":"\\t8_a\\n"}}'),
        ("d3", None, "/main", "unknown", f'{{"mbr_id":"{c7}"}}'),
        ("d4", "s_", "/detail", "UNKNOWN", f'{{"mbr_id":"{c7}"}}'),
        ("d5", "__", "/main", "UNKNOWN", '{"mbr_id":null,"common_code":3}'),
        ("d6", "s_v6", "/main", "UNKNOWN", "not json"),
    ])
    got = rows(touch.cleanse(df, KEY))
    assert bag(got) == bag([
        ("M7", "v1", "/main", "7", "UNKNOWN"),
        ("M8\t", "d2", " /Intro ", "8", "UNKNOWN"),
        (None, "d5", "/main", "", "UNKNOWN"),
        (None, "v6", "/main", "", "UNKNOWN"),
    ])


def test_key_is_checked_before_planning(spark):
    with pytest.raises(ValueError):
        touch.cleanse(fields(spark, []), b"too short")


def test_server_actions_dropped_untrimmed(spark):
    df = fields(spark, [("d", "s", "/main", a, "{}") for a in
                        ["server_comm", " SERVER_COMM", "EVENT_RECEIVE", None, "click"]])
    got = sorted(r.actn_id for r in touch.drop_server_actions(df).collect())
    assert got == [" SERVER_COMM", "UNKNOWN", "click"]


def test_reconcile_fills_missing_feed_with_zero(spark):
    a = spark.createDataFrame([("d", 1), ("d", 1), ("d", 2)], "base_dt string, seq int")
    b = spark.createDataFrame([("d", 1), ("d", 3)], "base_dt string, seq int")
    assert bag(rows(touch.reconcile(a, b))) == bag([("d", 1, 2, 1, -1), ("d", 2, 1, 0, -1),
                                                    ("d", 3, 0, 1, 1)])


def test_touch_line_parsing_matches_sql(spark, tiny):
    from tests.conftest import duck_rows
    got = rows(touch.extract_touch_json_fields(spark, tiny))
    assert bag(got) == bag(duck_rows(tiny, touch.EXTRACT_JSON_FIELDS_SQL))
    assert bag(rows(touch.json_field_outcomes(spark, tiny))) == bag(
        duck_rows(tiny, touch.JSON_FIELD_OUTCOMES_SQL))
    assert bag(rows(touch.filter_server_actions(spark, tiny))) == bag(
        duck_rows(tiny, touch.FILTER_NOT_IN_SQL))


@pytest.mark.parametrize("folder", ["touch logs", "tóuch 로그", "a+b%20c"])
def test_touch_days_under_any_folder_name(spark, tmp_path, folder):
    hour = tmp_path / folder / "2025" / "06" / "03" / "hh=04"
    hour.mkdir(parents=True)
    (hour / "part.txt").write_text("\t".join(["20250603040506"] + ["x"] * 28) + "\n")
    got = touch.read_touch_days(spark, str(tmp_path / folder), [dt.date(2025, 6, 3)]).collect()
    assert [r.base_dt for r in got] == ["20250603"]
