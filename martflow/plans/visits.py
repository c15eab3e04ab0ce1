"""Reports over the daily visit mart (one row per device visit summary)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.operators.relational import limit_rows
from martflow.session import configure, table_path


def channel_summary(visits: DataFrame) -> DataFrame:
    """Per day and channel: rows, devices, members, visits and new visitors."""
    return visits.groupBy("base_dt", "poc_fg_cd").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("dvc_id").alias("n_devices"),
        F.count_distinct("mbr_id").alias("n_members"),
        F.sum("vst_cnt").cast("long").alias("visits"),
        F.count(F.when(F.upper(F.col("new_vst_yn")) == "Y", 1)).alias("n_new"),
    )


def _visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "app_visit_daily"))


def visit_daily_channel_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, devices, members, visits and new visitors per day and channel."""
    return channel_summary(_visits(spark, tables_dir))


def first_visit_rows(spark: SparkSession, tables_dir: str, n: int = 350) -> DataFrame:
    """Any ``n`` rows of the daily visit mart, unchanged."""
    return limit_rows(_visits(spark, tables_dir), n)


VISIT_DAILY_CHANNEL_SUMMARY_SQL = """
SELECT base_dt, poc_fg_cd, count(*) AS n_rows, count(DISTINCT dvc_id) AS n_devices,
       count(DISTINCT mbr_id) AS n_members, CAST(sum(vst_cnt) AS BIGINT) AS visits,
       count(*) FILTER (WHERE upper(new_vst_yn) = 'Y') AS n_new
FROM app_visit_daily GROUP BY base_dt, poc_fg_cd
"""


def returning_devices(visits: DataFrame, within_days: int = 7) -> DataFrame:
    """Per day and channel: devices seen, and those seen again within ``within_days`` days.

    Rows are first reduced to distinct (channel, device, day) triples, so the
    per-device window that finds each device's next visit holds at most one
    row per day, however many visit rows a heavy device has.
    """
    days = (visits.select("poc_fg_cd", "dvc_id", F.to_date("base_dt", "yyyyMMdd").alias("day"))
            .where(F.col("day").isNotNull()).distinct())
    nxt = F.lead("day").over(Window.partitionBy("poc_fg_cd", "dvc_id").orderBy("day"))
    gaps = days.withColumn("next_day", nxt)
    back = (F.col("next_day").isNotNull()) & (F.datediff("next_day", "day") <= within_days)
    return gaps.groupBy(F.date_format("day", "yyyyMMdd").alias("base_dt"), "poc_fg_cd").agg(
        F.count(F.lit(1)).alias("n_devices"), F.count(F.when(back, 1)).alias("n_returning"))


def visit_daily_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and channel, devices and those seen again within 7 days."""
    return returning_devices(_visits(spark, tables_dir))


VISIT_DAILY_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT poc_fg_cd, dvc_id, CAST(strptime(base_dt, '%Y%m%d') AS DATE) AS day
           FROM app_visit_daily),
g AS (SELECT *, lead(day) OVER (PARTITION BY poc_fg_cd, dvc_id ORDER BY day) AS next_day FROM d)
SELECT strftime(day, '%Y%m%d') AS base_dt, poc_fg_cd, count(*) AS n_devices,
       count(*) FILTER (WHERE next_day IS NOT NULL AND next_day - day <= 7) AS n_returning
FROM g GROUP BY ALL
"""
