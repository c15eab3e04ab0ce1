"""Text rules used across the log jobs, as native Column expressions.

Every function here takes and returns a ``Column``; none of them runs Python
per row, so they compile into Spark's generated code and work the same in
batch and streaming plans.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A signed run of ASCII digits, the only text an integer field accepts.
_INT_PATTERN = r"^[+-]?[0-9]+\z"

AUDIT_FORMAT = "yyyyMMddHHmmss"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(c: ColumnOrName, case: str = "lower") -> Column:
    """Trim spaces (not tabs) from both ends and fold case (``lower`` or ``upper``)."""
    trimmed = F.trim(_col(c))
    return F.upper(trimmed) if case == "upper" else F.lower(trimmed)


def split_token(c: ColumnOrName, index: int, sep: str = "_") -> Column:
    """The ``index``-th ``sep``-separated token; NULL when there are fewer tokens."""
    return F.get(F.split(_col(c), re.escape(sep)), index)


def leading_token(c: ColumnOrName, sep: str = "_") -> Column:
    """Text before the first ``sep`` (the whole text when there is none)."""
    return F.substring_index(_col(c), sep, 1)


def yn_flag(cond: Column) -> Column:
    """``'Y'`` when the condition holds, ``'N'`` otherwise (NULL included)."""
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def resolve_visitor_id(session_id: ColumnOrName, device_id: ColumnOrName) -> Column:
    """Token 1 of ``s_<visitor>_<n>`` when non-empty, otherwise the device id."""
    token = split_token(session_id, 1, "_")
    return F.when(F.length(token) > 0, token).otherwise(_col(device_id))


def strip_control_chars(c: ColumnOrName) -> Column:
    """Delete every LF, CR and TAB."""
    return F.translate(_col(c), "\n\r\t", "")


def int_or_zero(c: ColumnOrName) -> Column:
    """A 32-bit integer when the text is an optional sign and ASCII digits that fit; else 0.

    Spaces, decimals and any other text give 0, as does a NULL.
    """
    c = _col(c)
    return F.coalesce(F.when(c.rlike(_INT_PATTERN), c.try_cast("int")), F.lit(0))


def java_split(c: ColumnOrName, sep_regex: str = ",") -> Column:
    """Split like Java's ``String.split``: trailing empty fields are dropped.

    ``'a,b,,'`` gives ``['a', 'b']``, ``',,a'`` gives ``['', '', 'a']``, ``','``
    gives ``[]`` and ``''`` gives ``['']``. NULL stays NULL.
    """
    c = _col(c)
    stripped = F.regexp_replace(c, f"(?:{sep_regex})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, sep_regex))
    )


def field_count(c: ColumnOrName, sep_regex: str = ",") -> Column:
    """Number of fields by :func:`java_split`; a NULL value has 0 fields."""
    c = _col(c)
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(java_split(c, sep_regex)))


def concat_fields(cols: list[ColumnOrName], sep: str = ",") -> Column:
    """Join fields with ``sep``, writing a NULL field as the empty string."""
    return F.concat_ws(sep, *[F.coalesce(_col(c), F.lit("")) for c in cols])


def audit_stamp(as_of: _dt.datetime | str | None = None) -> Column:
    """Run time as ``yyyyMMddHHmmss``.

    ``as_of`` may be a datetime, or text already in that layout; with no value
    the query's own start time is used (fixed once per query by Spark).
    """
    if as_of is None:
        return F.date_format(F.current_timestamp(), AUDIT_FORMAT)
    if isinstance(as_of, _dt.datetime):
        return F.lit(as_of.strftime("%Y%m%d%H%M%S"))
    text = str(as_of)
    if not re.fullmatch(r"[0-9]{14}", text):
        raise ValueError(f"as_of must be yyyyMMddHHmmss, got {text!r}")
    return F.lit(text)


def with_audit_columns(df, as_of: _dt.datetime | str | None = None):
    """Append ``ld_dttm`` and ``mart_upd_dttm``, both the run time."""
    stamp = audit_stamp(as_of)
    return df.withColumns({"ld_dttm": stamp, "mart_upd_dttm": stamp})
