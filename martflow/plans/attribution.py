"""Whose views: anonymous theme page views matched to members, and members followed from intro to main page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.plans.integrated_log import (INTEGRATED_LOG_SQL, INTEGRATED_VIEWS_SQL, log_lines, timed_fields,
                                           timed_theme_views)
from martflow.session import table_path

CONVERSION_SECONDS = 600


def attribute_views(views: DataFrame, sightings: DataFrame) -> DataFrame:
    """``views`` (``base_dt, dvc_id, seq, view_dttm``) with the member last seen on the device up to then.

    ``sightings`` holds ``dvc_id, time, mbr_id``; of several members at one time the smallest id counts. Times
    are ``yyyyMMddHHmmss`` text. Views without a device, time or earlier sighting get NULL.

    Every device is cut into hours, so one that holds a large share of all lines is spread over many tasks.
    Within an hour a running window finds the last member. What an hour starts with comes from a second, short
    window over one row per device and hour.
    """
    hour = lambda c: F.substring(c, 1, 10)
    seen = (sightings.where("dvc_id IS NOT NULL AND time IS NOT NULL AND mbr_id IS NOT NULL")
            .groupBy("dvc_id", "time").agg(F.min("mbr_id").alias("mbr_id")).withColumn("hour", hour("time")))
    views = views.select("base_dt", "dvc_id", "seq", F.col("view_dttm").alias("time"), F.lit(True).alias("is_view"), hour("view_dttm").alias("hour"))
    # False sorts first, so a sighting counts for views of the same second.
    events = views.unionByName(seen.withColumn("is_view", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("dvc_id", "hour").orderBy("time", "is_view").rowsBetween(Window.unboundedPreceding, 0)
    known = events.withColumn("member", F.last("mbr_id", ignorenulls=True).over(so_far)).where("is_view")

    before = Window.partitionBy("dvc_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.where("dvc_id IS NOT NULL AND hour IS NOT NULL").groupBy("dvc_id", "hour").agg(F.max_by("mbr_id", F.when(~F.col("is_view"), F.col("time"))).alias("mbr_id"))
    carried = hours.select("dvc_id", "hour", F.last("mbr_id", ignorenulls=True).over(before).alias("carried"))
    return (known.join(carried, ["dvc_id", "hour"], "left")
            .select("base_dt", "dvc_id", "seq", F.col("time").alias("view_dttm"), F.coalesce("member", "carried").alias("mbr_id")))


def anonymous_view_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anonymous theme page view with the member last seen on its device, in any channel and on any page."""
    lines = log_lines(spark, tables_dir)
    views = timed_theme_views(lines, spark.read.parquet(table_path(tables_dir, "app_themes")))
    return attribute_views(views.where("mbr_id IS NULL"), timed_fields(lines, dvc_id=1, mbr_id=5))


ANONYMOUS_VIEW_ATTRIBUTION_SQL = rf"""
WITH v AS (SELECT * FROM ({INTEGRATED_VIEWS_SQL}) WHERE mbr_id IS NULL),
s AS (SELECT f[2] AS dvc_id, t, min(f[6]) AS mbr_id FROM ({INTEGRATED_LOG_SQL})
      WHERE f[2] IS NOT NULL AND t IS NOT NULL AND f[6] <> '\N' GROUP BY ALL)
SELECT v.base_dt, v.dvc_id, v.seq, v.view_dttm, s.mbr_id
FROM v ASOF LEFT JOIN s ON v.dvc_id = s.dvc_id AND v.view_dttm >= s.t
"""


def funnel(views: DataFrame, seconds: int = CONVERSION_SECONDS) -> DataFrame:
    """Per hour: members with an intro view, and those whose intro view led to the theme's main page in time.

    ``views`` are theme views with ``mbr_id, seq, ldng_them_vst_yn, view_dttm``; those without a member or time
    are left out. A main view counts 1 to ``seconds`` after the intro view, also in the next hour. Both sides
    are reduced to one row per member, theme and second, and meet in time buckets of that length.
    """
    at = F.unix_timestamp(F.to_timestamp("view_dttm", "yyyyMMddHHmmss"))
    known = (views.where("mbr_id IS NOT NULL AND view_dttm IS NOT NULL")
             .select("mbr_id", "seq", (F.col("ldng_them_vst_yn") == "Y").alias("intro"), F.substring("view_dttm", 1, 10).alias("hour"), at.alias("at"))
             .distinct())
    bucket = F.floor(F.col("at") / seconds)
    intros = known.where("intro").select("mbr_id", "seq", "hour", "at", F.explode(F.array(bucket, bucket + 1)).alias("bucket"))
    mains = known.where("NOT intro").select("mbr_id", "seq", F.col("at").alias("main_at"), bucket.alias("bucket"))
    in_time = F.col("main_at").between(F.col("at") + 1, F.col("at") + seconds)
    followed = intros.join(mains, ["mbr_id", "seq", "bucket"], "left").groupBy("hour", "mbr_id").agg(F.max(F.coalesce(in_time, F.lit(False))).alias("went_on"))
    return followed.groupBy("hour").agg(F.count(F.lit(1)).alias("n_intro"), F.count_if("went_on").alias("n_converted"))


def intro_to_main_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour, members who saw a theme's intro page and those who went on to its main page within ten minutes."""
    return funnel(timed_theme_views(log_lines(spark, tables_dir), spark.read.parquet(table_path(tables_dir, "app_themes"))))


INTRO_TO_MAIN_FUNNEL_SQL = f"""
WITH v AS (SELECT DISTINCT mbr_id, seq, page, view_dttm, CAST(epoch(strptime(view_dttm, '%Y%m%d%H%M%S')) AS BIGINT) AS s
           FROM ({INTEGRATED_VIEWS_SQL}) WHERE mbr_id IS NOT NULL AND view_dttm IS NOT NULL)
SELECT substr(i.view_dttm, 1, 10) AS hour, count(DISTINCT i.mbr_id) AS n_intro,
       count(DISTINCT i.mbr_id) FILTER (WHERE m.s IS NOT NULL) AS n_converted
FROM v i LEFT JOIN v m ON m.page = '/main' AND m.mbr_id = i.mbr_id AND m.seq = i.seq AND m.s BETWEEN i.s + 1 AND i.s + {CONVERSION_SECONDS}
WHERE i.page = '/intro' GROUP BY ALL
"""
