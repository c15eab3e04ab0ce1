"""Continuous versions of the daily jobs: marts and staging fed by streams.

Each micro-batch is written under ``<root>/base_dt=<day>/batch=<id>/`` with
dynamic partition overwrite, so a batch that is replayed after a restart
replaces exactly what it wrote before and nothing else; the checkpoint holds
the source offsets. The mart registers each new ``(base_dt, batch)``
directory as a partition of its catalog table.

Every micro-batch adds one directory per day it touches, so these queries
default to a one-minute trigger (1,440 batches a day rather than 28,800 at
three seconds). :func:`compact_days` merges the partitions of finished days.
"""

from __future__ import annotations

import datetime as _dt
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.logs.routing import render, route
from martflow.plans.theme_mart import (
    MART_COLUMNS,
    MART_SCHEMA,
    theme_visit_rows_from_lines,
    write_mart_days,
)
from martflow.plans.touch import STAGED_COLUMNS, cleanse, touch_fields_from_lines
from martflow.sources.sinks import ensure_partitioned_table, rebalanced, register_partition_specs
from martflow.streaming.clicks import batch_folder, publish, start_batch_writer

MART_TRIGGER = {"processingTime": "1 minute"}


def write_batch_by_day(batch: DataFrame, batch_id: int, root: str, fmt: str = "orc") -> list[str]:
    """Write one micro-batch under ``base_dt=<day>/batch=<id>``; return the days written.

    The batch is persisted so that listing its days and writing it read the
    source once.
    """
    batch = batch.persist()
    try:
        days = sorted(r[0] for r in batch.select("base_dt").distinct().collect())
        (rebalanced(batch.withColumn("batch", F.lit(batch_id).cast("long")), "base_dt")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("base_dt", "batch").format(fmt).save(root))
    finally:
        batch.unpersist()
    return days


def start_theme_visit_mart(lines: DataFrame, themes: DataFrame, mart_root: str, table: str,
                           checkpoint: str, as_of=None, poc: str = "01",
                           trigger: dict | None = None) -> StreamingQuery:
    """The theme visit mart from a stream of raw lines (``poc, dt, line``).

    The themes are a static table joined to every batch (broadcast after a
    size check). New day/batch directories are registered as partitions.
    """
    spark = lines.sparkSession
    ensure_partitioned_table(spark, table, MART_SCHEMA, mart_root, ["base_dt", "batch"],
                             partition_types={"batch": "bigint"})
    rows = theme_visit_rows_from_lines(lines, themes, as_of, poc)

    def write(batch: DataFrame, batch_id: int) -> None:
        days = write_batch_by_day(batch, batch_id, mart_root)
        root = mart_root.rstrip("/")
        register_partition_specs(spark, table, [
            ({"base_dt": d, "batch": batch_id}, f"{root}/base_dt={d}/batch={batch_id}")
            for d in days])
    return start_batch_writer(rows, write, checkpoint, trigger or MART_TRIGGER)


def _batches_by_day(spark: SparkSession, table: str) -> dict[str, list[int]]:
    """The batch numbers registered for each day; reads the catalog only."""
    days = defaultdict(list)
    for (spec,) in spark.sql(f"SHOW PARTITIONS {table}").collect():
        day, batch = (part.partition("=")[2] for part in spec.split("/"))
        days[day].append(int(batch))
    return days


def _retired(batches: list[int]) -> list[int]:
    """Those of one day's batches whose rows a merged partition holds.

    A merged partition has the number -1 - b and holds all batches up to b, so
    the lowest number is the latest merge, and registering it retires the others.
    """
    latest = min(batches)
    return [b for b in batches if b != latest and b <= -1 - latest]


def read_stream_mart(spark: SparkSession, table: str) -> DataFrame:
    """The continuous mart through its catalog table, in the mart's column order.

    Partitions that :func:`compact_days` has merged but not yet dropped do not count.
    """
    rows = spark.table(table)
    for day, batches in _batches_by_day(spark, table).items():
        if retired := _retired(batches):
            rows = rows.where(~((F.col("base_dt") == day) & F.col("batch").isin(retired)))
    return rows.select(*MART_COLUMNS)


def compact_days(spark: SparkSession, table: str, mart_root: str, before: str) -> list[str]:
    """Merge each day before ``before`` (yyyyMMdd) into one partition; return the days merged.

    The merged rows are written beside the others, then registered, which
    retires the old partitions at once for :func:`read_stream_mart`, and last the
    old ones are dropped from the catalog. A run that stops anywhere can be run
    again. Rows that reach a merged day later count at once and join its
    partition in the next run. Files of dropped partitions stay in place.
    """
    finished = {day: b for day, b in _batches_by_day(spark, table).items() if day < before}
    merged = {day: -1 - max(b) for day, b in finished.items() if len(b) - len(_retired(b)) > 1}
    root = mart_root.rstrip("/")
    if merged:
        number = F.create_map(*[F.lit(x) for pair in merged.items() for x in pair])
        rows = read_stream_mart(spark, table).where(F.col("base_dt").isin(list(merged)))
        (rebalanced(rows.withColumn("batch", number[F.col("base_dt")].cast("long")), "base_dt")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("base_dt", "batch").orc(root))
        register_partition_specs(spark, table, [
            ({"base_dt": day, "batch": batch}, f"{root}/base_dt={day}/batch={batch}")
            for day, batch in merged.items()])
    retired = [f"PARTITION (base_dt = '{day}', batch = {b})" for day, batches in finished.items()
               for b in _retired(batches + [merged[day]] if day in merged else batches)]
    for at in range(0, len(retired), 1000):  # so many partitions in one statement
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(retired[at : at + 1000])}")
    spark.catalog.refreshTable(table)
    return sorted(merged)


def republish_days(spark: SparkSession, stream_table: str, days: list[_dt.date], mart_root: str,
                   table: str) -> list[str]:
    """Publish finished days of the continuous mart as one directory per day.

    The rows of all micro-batches of each day are read through the stream
    table (partition pruning keeps it to those days) and written to the daily
    mart like the batch job does; readers can then use the daily table.
    """
    wanted = [d.strftime("%Y%m%d") for d in days]
    rows = read_stream_mart(spark, stream_table).where(F.col("base_dt").isin(wanted))
    return write_mart_days(spark, rows, days, mart_root, table)


def start_touch_cleanse(lines: DataFrame, key: bytes | str, stage_root: str, checkpoint: str,
                        mode: str = "GCM", trigger: dict | None = None) -> StreamingQuery:
    """Cleanse a stream of touch lines (``dt, line``) and stage each batch per day."""
    fields = touch_fields_from_lines(lines, ["dt"]).withColumnRenamed("dt", "base_dt")
    rows = cleanse(fields, key, mode)

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch_by_day(batch, batch_id, stage_root)
    return start_batch_writer(rows, write, checkpoint, trigger or MART_TRIGGER)


def read_stream_staged(spark: SparkSession, stage_root: str) -> DataFrame:
    """The staged rows written by the continuous touch cleanse."""
    return spark.read.orc(stage_root).select(*STAGED_COLUMNS)


def to_folder(path: str) -> Callable[[DataFrame, int], None]:
    """A target that keeps routed records as Parquet; a replayed batch replaces itself."""
    def deliver(records: DataFrame, batch_id: int) -> None:
        records.write.mode("overwrite").parquet(batch_folder(path, batch_id))
    return deliver


def to_topic(topic: str, brokers: str) -> Callable[[DataFrame, int], None]:
    """A target that publishes each record's line to a Kafka topic (at least once)."""
    def deliver(records: DataFrame, batch_id: int) -> None:
        publish(render(records).select(F.lit(None).cast("string").alias("key"), F.col("line").alias("value")),
                topic, brokers)
    return deliver


def to_console(n: int = 20) -> Callable[[DataFrame, int], None]:
    """A target that prints the first ``n`` lines of each batch."""
    def deliver(records: DataFrame, batch_id: int) -> None:
        render(records).select("line").show(n, truncate=False)
    return deliver


def start_log_route(logs: DataFrame, routes: DataFrame,
                    targets: dict[str, Callable[[DataFrame, int], None]], checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Route a stream of log records and hand each sink's records to its target.

    ``targets`` maps every sink of ``routes`` to a function of a batch's
    records and the batch number, such as :func:`to_folder` makes.
    """
    missing = {r.sink for r in routes.select("sink").distinct().collect()} - set(targets)
    if missing:
        raise ValueError(f"no target for the sinks {sorted(missing)}")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            for sink, deliver in targets.items():
                deliver(batch.where(F.col("sink") == sink), batch_id)
        finally:
            batch.unpersist()
    return start_batch_writer(route(logs, routes), write, checkpoint, trigger)


def read_routed(spark: SparkSession, path: str) -> DataFrame:
    """The records that :func:`to_folder` kept at ``path``."""
    return spark.read.parquet(path).select("ts", "logger", "level", "message", "sink")
