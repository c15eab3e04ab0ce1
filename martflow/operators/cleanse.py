"""Row-level projection, filtering and null handling of raw log tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.functions.text import int_or_zero, java_split, normalize_text

NULL_SENTINEL = "\\N"


def project_rename(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Pick columns (by name or positional ``_cN``) and rename them, in mapping order."""
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def resolve_columns(df: DataFrame, names: list[str]) -> list[str]:
    """Map requested names to the frame's own names, ignoring case.

    Raises ``ValueError`` for a name the frame does not have, before any data
    is read or written.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [n for n in names if n.lower() not in by_lower]
    if missing:
        raise ValueError(f"unknown columns {missing}; available: {df.columns}")
    return [by_lower[n.lower()] for n in names]


def project_dynamic(df: DataFrame, names: list[str]) -> DataFrame:
    """Project a run-time list of names, in order, ignoring case."""
    return df.select(*resolve_columns(df, names))


def project_literals(df: DataFrame, values: list[str]) -> DataFrame:
    """One constant text column per value, named by the value, once per input row."""
    return df.select(*[F.lit(v).alias(v) for v in values])


def filter_normalized_in(df: DataFrame, col: str, values: list[str], case: str = "lower") -> DataFrame:
    """Keep rows whose trimmed, case-folded value is listed; NULL never matches."""
    return df.where(normalize_text(col, case).isin(values))


def filter_normalized_eq(df: DataFrame, col: str, value: str, case: str = "lower") -> DataFrame:
    """Keep rows whose trimmed, case-folded value equals ``value``."""
    return df.where(normalize_text(col, case) == value)


def filter_exact_eq(df: DataFrame, col: str, value: str) -> DataFrame:
    """Case- and space-sensitive equality; NULL never matches."""
    return df.where(F.col(col) == F.lit(value))


def filter_not_in(df: DataFrame, col: str, values: list[str]) -> DataFrame:
    """Drop rows whose upper-cased, untrimmed value is listed (NULL rows drop too)."""
    return df.where(~F.upper(F.col(col)).isin(values))


def null_sentinel_replace(df: DataFrame, col: str, sentinel: str = NULL_SENTINEL) -> DataFrame:
    """Turn the sentinel text (``\\N``) into NULL in one column only."""
    c = F.col(col)
    return df.withColumn(col, F.when(c == sentinel, F.lit(None).cast("string")).otherwise(c))


def null_fill(df: DataFrame, defaults: dict[str, str]) -> DataFrame:
    """Fill NULLs with a per-column default."""
    return df.na.fill(defaults)


# Person records: ``name[,age[,job]]``.
PERSON_COLUMNS = ("name", "age", "job")


def _person_parts(value: Column) -> tuple[Column, Column]:
    fields = java_split(value, ",")
    return fields, F.size(fields)


def person_columns(value: Column) -> dict[str, Column]:
    """Typed person fields of a ragged comma line (no check of the field count)."""
    fields, _ = _person_parts(value)
    return {
        "name": F.get(fields, 0),
        "age": int_or_zero(F.get(fields, 1)),
        "job": F.coalesce(F.get(fields, 2), F.lit("")),
    }


def is_bad_person_line(value: Column) -> Column:
    """True for lines with no fields or more than three after Java's split."""
    _, n = _person_parts(value)
    return (n == 0) | (n > 3)


def parse_ragged_records(df: DataFrame, col: str = "value", on_bad: str = "error") -> DataFrame:
    """Typed ``name, age, job`` rows from 1- to 3-field comma lines.

    Missing fields default to ``age=0`` and ``job=''``. Lines with zero or more
    than three fields fail the job (``on_bad='error'``, raised inside the plan
    so nothing is committed) or are skipped (``on_bad='drop'``).
    """
    value = F.col(col)
    cols = person_columns(value)
    bad = is_bad_person_line(value)
    if on_bad == "drop":
        return df.where(~bad).select(*[cols[c].alias(c) for c in PERSON_COLUMNS])
    if on_bad != "error":
        raise ValueError("on_bad must be 'error' or 'drop'")
    checked_name = F.when(
        bad, F.raise_error(F.lit("person line with 0 or more than 3 fields"))
    ).otherwise(cols["name"]).cast("string")
    return df.select(checked_name.alias("name"), cols["age"].alias("age"), cols["job"].alias("job"))
