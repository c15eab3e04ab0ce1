"""Reports over the integrated log and the theme visit mart.

Each report is a DataFrame transform plus an entry point that takes a folder
of input tables. The mart-based reports build the mart rows for every day in
one distributed pass over the raw lines (no per-day loop, no files) and then
aggregate them.

Skew: one anonymous visitor holds a large share of lines and a few theme
codes dominate. Per-visitor and per-theme aggregates therefore use
aggregates that Spark combines map-side (counts, sums, bounded sets), so a
hot key reaches the shuffle as one partial row per task, never as its raw
rows.
"""

from __future__ import annotations

import calendar
import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from martflow.functions.text import normalize_text
from martflow.plans.theme_mart import (
    DEFAULT_AS_OF,
    LINE_FIELDS_SQL,
    LOG_WIDTH,
    THEME_VISIT_ROWS_SQL,
    log_fields,
    theme_visit_rows,
    theme_visit_rows_from_lines,
)
from martflow.session import configure, table_path
from martflow.sources.files import parse_tsv_lines


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def mart_rows(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The theme visit mart's rows for every day, straight from the raw lines."""
    configure(spark)
    return theme_visit_rows_from_lines(_read(spark, tables_dir, "app_log_lines"),
                                       _read(spark, tables_dir, "app_themes"), as_of)


def parsed_log(spark: SparkSession, tables_dir: str, width: int = LOG_WIDTH) -> DataFrame:
    """Every raw line (all channels, repeats kept) as ``dt, poc`` plus positional fields.

    Fields are positional, so parsing only the first ``width`` of them gives
    the same values for those fields at less cost.
    """
    configure(spark)
    return parse_tsv_lines(_read(spark, tables_dir, "app_log_lines"), "line", width,
                           keep=["dt", "poc"])


# ---------------------------------------------------------------- mart reports

def daily_theme_counts(rows: DataFrame) -> DataFrame:
    """Per day, theme and title: views, intro and main views, distinct visitors and members."""
    return rows.groupBy("base_dt", "seq", "title").agg(
        F.count(F.lit(1)).alias("n_views"),
        F.count(F.when(F.col("ldng_them_vst_yn") == "Y", 1)).alias("n_intro"),
        F.count(F.when(F.col("main_them_vst_yn") == "Y", 1)).alias("n_main"),
        F.count_distinct("dvc_id").alias("n_visitors"),
        F.count_distinct("mbr_id").alias("n_members"),
    )


def theme_daily_visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Views, intro and main views, distinct visitors and members per day and theme."""
    return daily_theme_counts(mart_rows(spark, tables_dir))


THEME_DAILY_VISIT_COUNTS_SQL = f"""
WITH m AS ({THEME_VISIT_ROWS_SQL})
SELECT base_dt, seq, title, count(*) AS n_views,
       count(*) FILTER (WHERE ldng_them_vst_yn = 'Y') AS n_intro,
       count(*) FILTER (WHERE main_them_vst_yn = 'Y') AS n_main,
       count(DISTINCT dvc_id) AS n_visitors, count(DISTINCT mbr_id) AS n_members
FROM m GROUP BY base_dt, seq, title
"""


def approx_theme_visitors(rows: DataFrame, log2_registers: int = 13) -> DataFrame:
    """HyperLogLog estimate of distinct visitors per day and theme; exact for small groups.

    Sketches merge map-side, so the shuffle carries one fixed-size sketch per
    task and group whatever the skew. 13 gives a relative standard error of about 1%.
    """
    return rows.groupBy("base_dt", "seq").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("dvc_id", log2_registers)), F.lit(0))
        .cast("double").alias("approx_visitors"))


def theme_unique_visitors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct visitors per day and theme."""
    return approx_theme_visitors(mart_rows(spark, tables_dir))


def top_themes(rows: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` themes with most distinct visitors (ties: smaller seq first)."""
    per_theme = rows.groupBy("base_dt", "seq").agg(F.count_distinct("dvc_id").alias("n_visitors"))
    order = Window.partitionBy("base_dt").orderBy(F.col("n_visitors").desc(), F.col("seq").asc())
    ranked = per_theme.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("base_dt", "rank", "seq", "n_visitors")


def top_themes_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, the ten themes with most distinct visitors."""
    return top_themes(mart_rows(spark, tables_dir))


TOP_THEMES_DAILY_SQL = f"""
WITH m AS ({THEME_VISIT_ROWS_SQL}),
t AS (SELECT base_dt, seq, count(DISTINCT dvc_id) AS n_visitors FROM m GROUP BY base_dt, seq),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY base_dt ORDER BY n_visitors DESC, seq)
             AS INTEGER) AS rank FROM t)
SELECT base_dt, rank, seq, n_visitors FROM r WHERE rank <= 10
"""


def month_days(year: int, month: int) -> list[str]:
    """``yyyyMMdd`` of every day of the month, in order."""
    n = calendar.monthrange(year, month)[1]
    return [_dt.date(year, month, d).strftime("%Y%m%d") for d in range(1, n + 1)]


def day_pivot(rows: DataFrame, days: list[str]) -> DataFrame:
    """One row per theme, one column per listed day: mart rows that day (NULL when none)."""
    counts = rows.groupBy("seq", "base_dt").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("seq").pivot("base_dt", days).agg(F.first("n"))


def theme_visit_day_pivot(spark: SparkSession, tables_dir: str, year: int = 2025,
                          month: int = 6) -> DataFrame:
    """One row per theme, one column per day of the month, mart rows per cell."""
    return day_pivot(mart_rows(spark, tables_dir), month_days(year, month))


_DAY_CELLS_SQL = ", ".join(f"max(n) FILTER (WHERE base_dt = '{d}') AS \"{d}\""
                          for d in month_days(2025, 6))
THEME_VISIT_DAY_PIVOT_SQL = f"""
WITH m AS ({THEME_VISIT_ROWS_SQL}),
c AS (SELECT seq, base_dt, count(*) AS n FROM m GROUP BY seq, base_dt)
SELECT seq, {_DAY_CELLS_SQL}
FROM c GROUP BY seq
"""


def visitor_history(rows: DataFrame) -> DataFrame:
    """Per non-NULL visitor: sorted distinct themes, mart rows and distinct days.

    The sets are bounded by the number of themes and days, and merge
    map-side, so a heavy visitor costs no more in the shuffle than any other.
    """
    return rows.where(F.col("dvc_id").isNotNull()).groupBy("dvc_id").agg(
        F.array_sort(F.collect_set("seq")).alias("seqs"),
        F.count(F.lit(1)).alias("n_views"),
        F.size(F.collect_set("base_dt")).cast("long").alias("n_days"),
    )


def visitor_theme_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor, the sorted themes seen, mart rows and distinct days."""
    return visitor_history(mart_rows(spark, tables_dir))


VISITOR_THEME_HISTORY_SQL = f"""
WITH m AS ({THEME_VISIT_ROWS_SQL})
SELECT dvc_id, list_sort(list_distinct(list(seq))) AS seqs, count(*) AS n_views,
       count(DISTINCT base_dt) AS n_days
FROM m WHERE dvc_id IS NOT NULL GROUP BY dvc_id
"""


def member_rows(rows: DataFrame, member: str, limit: int = 350) -> DataFrame:
    """Mart rows of one member id (exact match), at most ``limit`` of them."""
    return rows.where(F.col("mbr_id") == F.lit(member)).limit(limit)


def busiest_member(rows: DataFrame) -> str | None:
    """The member id with most mart rows (ties: the smallest id)."""
    top = (rows.where(F.col("mbr_id").isNotNull()).groupBy("mbr_id").count()
           .orderBy(F.col("count").desc(), F.col("mbr_id").asc()).limit(1).collect())
    return top[0]["mbr_id"] if top else None


def member_visit_lookup(spark: SparkSession, tables_dir: str, member: str | None = None) -> DataFrame:
    """Mart rows of one member (by default the one with most rows), at most 350."""
    rows = mart_rows(spark, tables_dir)
    if member is None:
        member = busiest_member(rows)
    return member_rows(rows, member if member is not None else "")


# ------------------------------------------------------------ raw log reports

def page_views(log: DataFrame) -> DataFrame:
    """Per day folder, channel and normalised page: lines and distinct visitors."""
    page = normalize_text("_c28")
    return (log.withColumn("page", F.when(page != "", page))
            .groupBy("dt", "poc", "page")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("_c1").alias("n_visitors")))


def page_view_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct visitors per day folder, channel and normalised page."""
    return page_views(parsed_log(spark, tables_dir, width=29))


PAGE_VIEW_COUNTS_SQL = f"""
WITH p AS (SELECT dt, poc, {LINE_FIELDS_SQL} AS f FROM app_log_lines)
SELECT dt, poc, nullif(lower(trim(f[29])), '') AS page, count(*) AS n_lines,
       count(DISTINCT f[2]) AS n_visitors
FROM p GROUP BY ALL
"""


def activity_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day, approximate p50/p90/p99 of lines per visitor, with exact max and count.

    Lines per visitor are counted with a map-side combined aggregate; the
    quantiles use Spark's mergeable quantile sketch with rank error at most
    ``1 / accuracy`` of the day's visitors.
    """
    per_visitor = (log.where(F.col("_c1").isNotNull()).groupBy("dt", "_c1")
                   .agg(F.count(F.lit(1)).alias("n")))
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return per_visitor.groupBy("dt").agg(
        q.alias("q"), F.max("n").alias("max_lines"), F.count(F.lit(1)).alias("n_visitors"),
    ).select("dt", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
             F.col("q")[2].alias("p99"), "max_lines", "n_visitors")


def visitor_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate quantiles of lines per visitor, exact max and count."""
    return activity_quantiles(parsed_log(spark, tables_dir, width=2))


def late_lines(log: DataFrame, keys: tuple[str, ...] = ("dt", "poc")) -> DataFrame:
    """Per day folder (and ``keys``): lines whose own log day is before, after or unreadable."""
    stamp = F.col("_c0")
    valid = stamp.rlike(r"^[0-9]{14}\z") & F.try_to_timestamp(stamp, F.lit("yyyyMMddHHmmss")).isNotNull()
    log_day = F.when(valid, F.substring(stamp, 1, 8))
    return log.withColumn("log_day", log_day).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("log_day") < F.col("dt"), 1)).alias("n_late"),
        F.count(F.when(F.col("log_day") > F.col("dt"), 1)).alias("n_early"),
        F.count(F.when(F.col("log_day").isNull(), 1)).alias("n_bad_time"),
    )


def app_log_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day folder and channel, lines logged on another day or with a bad time."""
    return late_lines(parsed_log(spark, tables_dir, width=1))


APP_LOG_LATE_LINES_SQL = f"""
WITH p AS (SELECT dt, poc, {LINE_FIELDS_SQL}[1] AS t FROM app_log_lines),
d AS (SELECT dt, poc, CASE WHEN regexp_full_match(t, '[0-9]{{14}}')
                            AND try_strptime(t, '%Y%m%d%H%M%S') IS NOT NULL
                           THEN substr(t, 1, 8) END AS log_day FROM p)
SELECT dt, poc, count(*) AS n_lines, count(*) FILTER (WHERE log_day < dt) AS n_late,
       count(*) FILTER (WHERE log_day > dt) AS n_early,
       count(*) FILTER (WHERE log_day IS NULL) AS n_bad_time
FROM d GROUP BY dt, poc
"""


def touch_log_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per touch day folder and hour folder: lines logged on another day or with a bad time."""
    configure(spark)
    lines = _read(spark, tables_dir, "touch_log_lines")
    return late_lines(parse_tsv_lines(lines, "line", 1, keep=["dt", "hh"]), ("dt", "hh"))


TOUCH_LOG_LATE_LINES_SQL = f"""
WITH p AS (SELECT dt, hh, {LINE_FIELDS_SQL}[1] AS t FROM touch_log_lines),
d AS (SELECT dt, hh, CASE WHEN regexp_full_match(t, '[0-9]{{14}}')
                           AND try_strptime(t, '%Y%m%d%H%M%S') IS NOT NULL
                          THEN substr(t, 1, 8) END AS log_day FROM p)
SELECT dt, hh, count(*) AS n_lines, count(*) FILTER (WHERE log_day < dt) AS n_late,
       count(*) FILTER (WHERE log_day > dt) AS n_early,
       count(*) FILTER (WHERE log_day IS NULL) AS n_bad_time
FROM d GROUP BY dt, hh
"""


# ------------------------------------------------------------ weekly rollup

def weekly_theme_rollup(rows: DataFrame) -> DataFrame:
    """Per ISO week (Monday start) and theme: mart views and distinct visitors.

    Distinct visitors are exact; per week and theme they are de-duplicated
    with a map-side combined aggregate before the count.
    """
    week = F.date_trunc("week", F.to_date("base_dt", "yyyyMMdd")).cast("date")
    return (rows.withColumn("week_start", week).groupBy("week_start", "seq")
            .agg(F.count(F.lit(1)).alias("n_views"), F.count_distinct("dvc_id").alias("n_visitors")))


def theme_visit_weekly_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart views and distinct visitors per ISO week and theme."""
    return weekly_theme_rollup(mart_rows(spark, tables_dir))


THEME_VISIT_WEEKLY_ROLLUP_SQL = f"""
WITH m AS ({THEME_VISIT_ROWS_SQL})
SELECT CAST(date_trunc('week', strptime(base_dt, '%Y%m%d')) AS DATE) AS week_start, seq,
       count(*) AS n_views, count(DISTINCT dvc_id) AS n_visitors
FROM m GROUP BY ALL
"""


# ------------------------------------------------------------ click lag profile

def key_lag_profile(messages: DataFrame) -> DataFrame:
    """Per minute of broker time: distinct messages, unreadable keys and producer lag.

    Lag is broker time minus the producer time in the key, in whole seconds.
    Redelivered copies (same topic, partition, offset) count once.
    """
    key = F.col("key")
    produced = F.when(key.rlike(r"^[0-9]{14}\z"), F.try_to_timestamp(key, F.lit("yyyyMMddHHmmss")))
    lag = F.unix_timestamp("ts") - F.unix_timestamp(produced)
    distinct = messages.dropDuplicates(["topic", "partition", "offset"])
    return (distinct.select(F.date_trunc("minute", "ts").alias("minute"), produced.alias("produced"),
                            lag.alias("lag_s"))
            .groupBy("minute").agg(
                F.count(F.lit(1)).alias("n_messages"),
                F.count(F.when(F.col("produced").isNull(), 1)).alias("n_bad_key"),
                F.max("lag_s").alias("max_lag_s"),
                F.count(F.when(F.col("lag_s") > 2, 1)).alias("n_lag_over_2s"),
                F.count(F.when(F.col("lag_s") > 60, 1)).alias("n_lag_over_60s")))


def click_key_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per minute of broker time, distinct messages, bad keys and producer lag."""
    configure(spark)
    return key_lag_profile(_read(spark, tables_dir, "click_messages"))


CLICK_KEY_LAG_SQL = """
WITH d AS (SELECT DISTINCT ON (topic, partition, "offset") * FROM click_messages),
t AS (SELECT date_trunc('minute', ts) AS minute,
             CASE WHEN regexp_full_match(key, '[0-9]{14}') THEN try_strptime(key, '%Y%m%d%H%M%S') END AS produced,
             ts FROM d),
l AS (SELECT minute, produced,
             CAST(floor(epoch(ts)) AS BIGINT) - CAST(epoch(produced) AS BIGINT) AS lag_s FROM t)
SELECT CAST(minute AS TIMESTAMP) AS minute, count(*) AS n_messages,
       count(*) FILTER (WHERE produced IS NULL) AS n_bad_key, max(lag_s) AS max_lag_s,
       count(*) FILTER (WHERE lag_s > 2) AS n_lag_over_2s,
       count(*) FILTER (WHERE lag_s > 60) AS n_lag_over_60s
FROM l GROUP BY minute
"""


# ------------------------------------------------------------ visitor sessions

SESSION_GAP_MINUTES = 30


def theme_view_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows for every day with each view's own log time (``view_time``)."""
    configure(spark)
    lines = _read(spark, tables_dir, "app_log_lines").where(F.col("poc") == "01")
    raw = parse_tsv_lines(lines.withColumnRenamed("dt", "base_dt"), "line", LOG_WIDTH, keep=["base_dt"])
    log = log_fields(raw, ["base_dt"]).withColumn(
        "view_time", F.when(F.col("log_time").rlike(r"^[0-9]{14}\z"),
                            F.try_to_timestamp("log_time", F.lit("yyyyMMddHHmmss"))))
    return theme_visit_rows(log, _read(spark, tables_dir, "app_themes"), DEFAULT_AS_OF,
                            carry=("view_time",))


def visitor_sessions(views: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Per day folder and visitor: theme views and sessions split by gaps over ``gap_minutes``.

    Views are first counted per (day, visitor, second); the per-visitor-day
    window then orders at most 86,400 rows, so a visitor holding a large share
    of all lines costs one bounded window partition, not its raw rows. Views
    without a readable log time are left out.
    """
    per_second = (views.where(F.col("dvc_id").isNotNull() & F.col("view_time").isNotNull())
                  .groupBy("base_dt", "dvc_id", "view_time").agg(F.count(F.lit(1)).alias("n")))
    prev = F.lag("view_time").over(Window.partitionBy("base_dt", "dvc_id").orderBy("view_time"))
    gap = F.unix_timestamp("view_time") - F.unix_timestamp(prev)
    starts = per_second.withColumn(
        "starts", F.when(prev.isNull() | (gap > gap_minutes * 60), 1).otherwise(0))
    return starts.groupBy("base_dt", "dvc_id").agg(
        F.sum("n").cast("long").alias("n_views"), F.sum("starts").cast("long").alias("n_sessions"))


def theme_visit_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day folder and visitor, theme views and 30-minute-gap sessions."""
    return visitor_sessions(theme_view_times(spark, tables_dir))


THEME_VISIT_SESSIONS_SQL = f"""
WITH p AS (SELECT dt AS base_dt, {LINE_FIELDS_SQL} AS f FROM app_log_lines WHERE poc = '01'),
v AS (SELECT base_dt, f[2] AS dvc_id,
             CASE WHEN regexp_full_match(f[1], '[0-9]{{14}}') THEN try_strptime(f[1], '%Y%m%d%H%M%S') END AS t,
             lower(trim(f[29])) AS page, lower(trim(f[30])) AS actn,
             trim(split_part(f[64], '_', 1)) AS code FROM p),
themes AS (SELECT seq FROM app_themes WHERE lower(trim(dbsts)) = 'o'),
m AS (SELECT v.base_dt, v.dvc_id, v.t FROM v JOIN themes th
        ON CASE WHEN regexp_full_match(v.code, '[+-]?[0-9]+') THEN TRY_CAST(v.code AS INTEGER) END = th.seq
      WHERE v.page IN ('/main', '/intro') AND v.actn = 'unknown' AND v.dvc_id IS NOT NULL AND v.t IS NOT NULL),
s AS (SELECT base_dt, dvc_id, t, count(*) AS n FROM m GROUP BY ALL),
g AS (SELECT *, lag(t) OVER (PARTITION BY base_dt, dvc_id ORDER BY t) AS prev FROM s)
SELECT base_dt, dvc_id, CAST(sum(n) AS BIGINT) AS n_views,
       CAST(sum(CASE WHEN prev IS NULL OR epoch(t) - epoch(prev) > {SESSION_GAP_MINUTES * 60} THEN 1 ELSE 0 END)
            AS BIGINT) AS n_sessions
FROM g GROUP BY ALL
"""


# ------------------------------------------------------------ member affinity

def member_affinity(rows: DataFrame, days: int = 28, k: int = 3) -> DataFrame:
    """Per member, the ``k`` themes with most mart views in the last ``days`` days.

    The window ends at the latest day in the mart (found with one small
    aggregate). Views are counted per (member, theme) before ranking, so each
    member's window holds at most one row per theme. Ties go to the smaller seq.
    """
    day = F.to_date("base_dt", "yyyyMMdd")
    last = rows.agg(F.max(day).alias("d")).first()["d"]
    if last is None:
        return rows.sparkSession.createDataFrame([], "mbr_id string, rank int, seq int, n_views bigint")
    recent = rows.where(F.col("mbr_id").isNotNull() & (day > F.date_sub(F.lit(last), days)))
    counts = recent.groupBy("mbr_id", "seq").agg(F.count(F.lit(1)).alias("n_views"))
    order = Window.partitionBy("mbr_id").orderBy(F.col("n_views").desc(), F.col("seq").asc())
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("mbr_id", "rank", "seq", "n_views")


def member_theme_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per member, the three most viewed themes of the last 28 mart days."""
    return member_affinity(mart_rows(spark, tables_dir))


MEMBER_THEME_AFFINITY_SQL = f"""
WITH m AS ({THEME_VISIT_ROWS_SQL}),
d AS (SELECT *, CAST(strptime(base_dt, '%Y%m%d') AS DATE) AS day FROM m),
r AS (SELECT * FROM d WHERE mbr_id IS NOT NULL AND day > (SELECT max(day) FROM d) - 28),
c AS (SELECT mbr_id, seq, count(*) AS n_views FROM r GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY mbr_id ORDER BY n_views DESC, seq) AS INTEGER)
             AS rank FROM c)
SELECT mbr_id, rank, seq, n_views FROM k WHERE rank <= 3
"""
