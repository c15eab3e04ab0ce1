"""Positional TSV: the file reader and the in-column parser agree on awkward lines."""

from __future__ import annotations

import datetime as dt

from martflow.sources.files import day_path, parse_day, parse_tsv_lines, read_tsv

LINES = [
    "a\tb\tc\td",
    "a\t\"q\tr\"\tc\td",
    "a\t\"open\tto\tthe end",
    "a\t\t\t",
    "short",
    "a\tb\tc\td\te\tf",
    " lead\ttrail \t\\N\tx",
    "a\tfoo\"bar\tc\td",
    "",
]
EXPECTED = [
    ("a", "b", "c", "d"),
    ("a", "q\tr", "c", "d"),
    ("a", "open\tto\tthe end", None, None),
    ("a", None, None, None),
    ("short", None, None, None),
    ("a", "b", "c", "d"),
    (" lead", "trail ", "\\N", "x"),
    ("a", "foo\"bar", "c", "d"),
]


def test_reader_and_parser_agree(spark, tmp_path):
    path = str(tmp_path / "tsv")
    spark.createDataFrame([(line,) for line in LINES], "value string").coalesce(1).write.text(path)
    from_files = sorted((tuple(r) for r in read_tsv(spark, path, 4).collect()), key=str)
    lines = spark.createDataFrame([(line,) for line in LINES if line], "line string")
    from_column = sorted((tuple(r) for r in parse_tsv_lines(lines, "line", 4).collect()), key=str)
    assert from_files == from_column == sorted(EXPECTED, key=str)


def test_quote_handling_can_be_switched_off(spark):
    lines = spark.createDataFrame([('a\t"q\tr"',)], "line string")
    assert [tuple(r) for r in parse_tsv_lines(lines, "line", 3, quote="").collect()] == [
        ("a", '"q', 'r"')]


def test_day_layouts():
    day = dt.date(2025, 6, 5)
    assert day_path("/r/", "poc/dt", day, poc="01") == "/r/poc=01/dt=20250605"
    assert day_path("/r", "ymd/any/any", day) == "/r/2025/06/05/*/*"
    assert day_path("/r", "ymd/channel", day, channel="02") == "/r/2025/06/05/poc_fg_cd=02"
    assert parse_day("2025", "06", "05") == day
