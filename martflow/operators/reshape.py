"""Wide-to-long and long-to-wide reshaping."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot(df: DataFrame, ids: list[str], names_col: str = "name", values_col: str = "value",
            strip_prefix: str = "") -> DataFrame:
    """One row per id and other column, NULL cells kept.

    The column name, less ``strip_prefix``, goes to ``names_col`` as text.
    """
    value_cols = [c for c in df.columns if c not in ids]
    long = df.unpivot(ids, value_cols, names_col, values_col)
    if strip_prefix:
        name = F.col(names_col)
        long = long.withColumn(
            names_col,
            F.when(name.startswith(strip_prefix), F.substring(name, len(strip_prefix) + 1, 1 << 20))
            .otherwise(name),
        )
    return long


def pivot_first(df: DataFrame, key: str, on: str, value: str, values: list[str] | None = None,
                order_by: list[Column] | None = None) -> DataFrame:
    """One column per value of ``on`` holding the cell's first ``value``.

    With ``order_by`` the cell takes the value of the smallest ordering tuple
    (ties broken by the smallest non-NULL value); without it, ``first``.
    Absent cells are NULL. Pass ``values`` to skip Spark's discovery job.
    """
    grouped = df.groupBy(key).pivot(on, values) if values is not None else df.groupBy(key).pivot(on)
    if not order_by:
        return grouped.agg(F.first(value))
    # The earliest rank per cell first, then the smallest value among its ties.
    rank = F.struct(*order_by, F.col(value).isNull().alias("__null_last"), F.col(value))
    picked = grouped.agg(F.min(rank))
    return picked.select(key, *[F.col(f"`{c}`")[value].alias(c) for c in picked.columns if c != key])
