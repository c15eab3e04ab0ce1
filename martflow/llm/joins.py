"""Joins of whole documents with small facts about them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small_side(facts: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """`facts` marked for broadcast if it has been counted to hold at most `rows` rows; else left to a shuffle join.

    For tables of a few numbers per row that are cheap to count, such as a checkpoint or a written table.
    """
    return F.broadcast(facts) if facts.limit(rows + 1).count() <= rows else facts
