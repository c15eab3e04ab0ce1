"""Offsets that never arrived, so that lost messages can be fetched again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Offsets are ordered in pieces of this length, so no task sorts a whole partition of the stream.
PIECE_OFFSETS = 1 << 20


def missing_offsets(messages: DataFrame, piece: int = PIECE_OFFSETS) -> DataFrame:
    """Unbroken runs of offsets missing between the first and the last arrived one of each topic and partition.

    ``messages`` holds ``topic, partition, offset, ts`` in any order, with repeats. The result has the run's ends,
    its length, and the times of the arrived messages around it. Runs within a piece come from a window over it;
    runs that touch its borders from a second window, over one row per piece.
    """
    source = ["topic", "partition"]
    arrived = messages.groupBy(*source, "offset").agg(F.min("ts").alias("ts")).withColumn("piece", F.floor(F.col("offset") / piece))
    pieces = arrived.groupBy(*source, "piece").agg(F.min(F.struct("offset", "ts")).alias("first"), F.max(F.struct("offset", "ts")).alias("last"))
    inside = arrived.select(*source, F.struct("offset", "ts").alias("at"),
                            F.lag(F.struct("offset", "ts")).over(Window.partitionBy(*source, "piece").orderBy("offset")).alias("before"))
    between = pieces.select(*source, F.col("first").alias("at"), F.lag("last").over(Window.partitionBy(*source).orderBy("piece")).alias("before"))
    return inside.unionByName(between).where("at.offset - before.offset > 1").select(
        *source, (F.col("before.offset") + 1).alias("first_offset"), (F.col("at.offset") - 1).alias("last_offset"),
        (F.col("at.offset") - F.col("before.offset") - 1).alias("n_missing"),
        F.col("before.ts").alias("after_ts"), F.col("at.ts").alias("before_ts"))
