"""Column rules checked against plain-Python versions on generated inputs."""

from __future__ import annotations

import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from martflow.functions import extract_json_fields, field_count, int_or_zero, java_split

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def py_java_split(s: str, sep: str = ",") -> list[str]:
    if s == "":
        return [""]
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def py_int_or_zero(s: str | None) -> int:
    if s is None or not re.fullmatch(r"[+-]?[0-9]+", s):
        return 0
    v = int(s)
    return v if -2**31 <= v < 2**31 else 0


class _Obj(list):
    pass


def py_strict_field(body: str | None, key: str) -> str | None:
    if body is None:
        return ""
    try:
        value = json.loads(body, object_pairs_hook=_Obj, parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return ""
    if not isinstance(value, _Obj):
        return ""
    found = [v for k, v in value if k == key]
    if not found:
        return ""
    last = found[-1]
    if last is None:
        return None
    return last if isinstance(last, str) else ""


comma_text = st.text(alphabet=st.sampled_from(list("ab,, 1-+\t한")), max_size=12)


@SETTINGS
@given(values=st.lists(comma_text, min_size=1, max_size=40))
def test_java_split_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(java_split("v", ","), field_count("v")).collect()
    assert [(list(r[0]), r[1]) for r in got] == [(py_java_split(v), len(py_java_split(v))) for v in values]


int_text = st.one_of(
    st.integers(min_value=-2**40, max_value=2**40).map(str),
    st.integers(min_value=0, max_value=999).map(lambda i: f"+{i:04d}"),
    st.text(alphabet=st.sampled_from(list("0123456789+- .x")), max_size=8),
    st.none(),
)


@SETTINGS
@given(values=st.lists(int_text, min_size=1, max_size=40))
def test_int_or_zero_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert [r[0] for r in df.select(int_or_zero("v")).collect()] == [py_int_or_zero(v) for v in values]


scalars = st.one_of(st.text(alphabet=st.sampled_from(list("ab\t\n\"\\é한]}{,")), max_size=6),
                    st.integers(-1000, 1000), st.booleans(), st.none(),
                    st.floats(allow_nan=False, allow_infinity=False, width=32))
json_values = st.recursive(scalars, lambda inner: st.one_of(
    st.lists(inner, max_size=3), st.dictionaries(st.sampled_from(["a", "b"]), inner, max_size=2)),
    max_leaves=5)
keys = st.sampled_from(["a", "b", "mbr_id"])


@st.composite
def bodies(draw):
    pairs = draw(st.lists(st.tuples(keys, json_values), max_size=4))
    ascii_only = draw(st.booleans())
    text = "{" + ",".join(f"{json.dumps(k)}:{json.dumps(v, ensure_ascii=ascii_only)}" for k, v in pairs) + "}"
    shape = draw(st.sampled_from(["plain", "trailing", "leading", "array", "cut", "none"]))
    if shape == "trailing":
        text += draw(st.sampled_from([" ", "\n", " x", "]", ",{}", "}", "] [", ',"b"']))
    elif shape == "leading":
        text = draw(st.sampled_from([" ", "\t", "x", "["])) + text
    elif shape == "array":
        text = "[" + text + "]"
    elif shape == "cut":
        text = text[: draw(st.integers(0, max(0, len(text) - 1)))]
    elif shape == "none":
        return None
    return text


@SETTINGS
@given(values=st.lists(bodies(), min_size=1, max_size=30))
def test_strict_json_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "b string")
    got = extract_json_fields(df, "b", ["mbr_id", "a"]).select("mbr_id", "a").collect()
    assert [tuple(r) for r in got] == [(py_strict_field(v, "mbr_id"), py_strict_field(v, "a"))
                                      for v in values]
