"""Erasing members from the published theme visit mart, one day directory at a time.

The days that hold a listed member are first written anew beside the mart, then a plan names them. Only then are
they replaced, from that copy. A run that stops before the plan has changed nothing; one that stops later is
finished by the next run, whatever ids that one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.relational import broadcast_if_small
from martflow.plans.theme_mart import MART_SCHEMA, read_mart
from martflow.sources.sinks import has_files, replace_days

DAYS_SCHEMA = "base_dt string"


def _finish_plan(spark: SparkSession, table: str, mart_root: str, plan_root: str) -> list[str]:
    """Replace the days of an open plan and empty it; return these days. Can be repeated after a stop at any point."""
    if not has_files(spark, f"{plan_root}/days/_SUCCESS"):
        return []
    days = sorted(row["base_dt"] for row in spark.read.schema(DAYS_SCHEMA).parquet(f"{plan_root}/days").collect())
    if days:
        rows = spark.read.schema(MART_SCHEMA).parquet(f"{plan_root}/rows")
        replace_days(rows, mart_root, days)
        spark.catalog.refreshTable(table)
        # The list goes first: without it the copied rows are never used again.
        spark.createDataFrame([], DAYS_SCHEMA).write.mode("overwrite").parquet(f"{plan_root}/days")
    spark.createDataFrame([], MART_SCHEMA).write.mode("overwrite").parquet(f"{plan_root}/rows")
    return days


def _make_plan(spark: SparkSession, table: str, ids: DataFrame, plan_root: str) -> None:
    mart = read_mart(spark, table)
    days = [row["base_dt"] for row in mart.join(ids, "mbr_id", "left_semi").select("base_dt").distinct().collect()]
    if not days:
        return
    kept = mart.where(F.col("base_dt").isin(days)).join(ids, "mbr_id", "left_anti")
    kept.select(*MART_SCHEMA.names).write.mode("overwrite").parquet(f"{plan_root}/rows")
    spark.createDataFrame([(day,) for day in days], DAYS_SCHEMA).write.mode("overwrite").parquet(f"{plan_root}/days")


def erase_members(spark: SparkSession, table: str, mart_root: str, members: DataFrame, plan_root: str) -> list[str]:
    """Erase the ids in column ``mbr_id`` of ``members`` from the mart; return the days that were rewritten.

    Ids match exactly; NULL matches nothing. Only days that hold a listed id are rewritten, and a day left without
    rows stays as an empty partition. No file of the mart or of ``plan_root`` holds a listed id afterwards.
    ``plan_root`` is a folder outside the mart that belongs to this job alone and is the same in every run.
    """
    ids = broadcast_if_small(members.where("mbr_id IS NOT NULL").select("mbr_id").distinct())
    days = _finish_plan(spark, table, mart_root, plan_root)
    _make_plan(spark, table, ids, plan_root)
    return sorted({*days, *_finish_plan(spark, table, mart_root, plan_root)})
