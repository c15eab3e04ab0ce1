"""Daily theme visit mart from the integrated app log.

One mart row per main or intro page view of an active theme: the raw log is
filtered to ``/main`` and ``/intro`` views with action ``unknown``, its theme
code (field 63 up to the first ``_``) is joined to the active themes of the
catalog, and each match gets the member and visitor ids, the theme title, one
``Y``/``N`` flag per page and two audit time stamps.

The transform (:func:`theme_visit_rows`) does no I/O and serves batch and
streaming alike. :func:`publish_day` is the daily job: it reads one day
folder of TSV, replaces that day's ORC directory and registers it as the
``base_dt`` partition. :func:`publish_days` does the same for many days in
one scan and one write (backfills); each day's directory is still replaced
on its own, so days can be rerun, skipped or resumed in any order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from martflow.functions.text import leading_token, normalize_text, with_audit_columns, yn_flag
from martflow.operators.cleanse import null_sentinel_replace
from martflow.operators.relational import DEFAULT_BROADCAST_BYTES, join_dimension
from martflow.sources.files import day_path, parse_day, parse_tsv_lines, tsv_options, tsv_schema
from martflow.sources.sinks import ensure_partitioned_table, register_partitions, replace_days

# Integrated log: at least 64 tab-separated fields; the ones the mart reads.
LOG_WIDTH = 64
LOG_FIELDS = {"_c0": "log_time", "_c1": "vstr_id", "_c5": "mbr_id", "_c28": "page_id",
              "_c29": "actn_id", "_c63": "theme_code"}

MAIN_PAGE, INTRO_PAGE = "/main", "/intro"
VIEW_ACTION = "unknown"
ACTIVE_STATUS = "o"

MART_SCHEMA = StructType([
    StructField("mbr_id", StringType()),
    StructField("dvc_id", StringType()),
    StructField("title", StringType()),
    StructField("ldng_them_vst_yn", StringType()),
    StructField("main_them_vst_yn", StringType()),
    StructField("ld_dttm", StringType()),
    StructField("mart_upd_dttm", StringType()),
    StructField("seq", IntegerType()),
    StructField("base_dt", StringType()),
])
MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]

# Audit stamp used by the table-folder entry points unless one is given, so
# that reruns of a report produce identical rows.
DEFAULT_AS_OF = "20250701000000"

# DuckDB: the positional fields of a raw TSV line, 1-based. A field opening
# with a double quote runs to the next double quote or the line end; empty
# fields are NULL.
LINE_FIELDS_SQL = (
    "list_transform(regexp_extract_all(chr(9) || line, '\\t(\"[^\"]*(?:\"|$)|[^\\t]*)', 1), "
    "lambda x: nullif(regexp_replace(x, '^\"|\"$', '', 'g'), ''))"
)

# DuckDB: the mart's rows for every day of the integrated log (channel 01).
THEME_VISIT_ROWS_SQL = rf"""
WITH parsed AS (
  SELECT dt AS base_dt, {LINE_FIELDS_SQL} AS f FROM app_log_lines WHERE poc = '01'
), logs AS (
  SELECT base_dt, f[2] AS vstr_id, f[6] AS mbr_id, lower(trim(f[29])) AS page,
         lower(trim(f[30])) AS actn, trim(split_part(f[64], '_', 1)) AS code
  FROM parsed
), themes AS (
  SELECT seq, title FROM app_themes WHERE lower(trim(dbsts)) = 'o'
)
SELECT CASE WHEN l.mbr_id = '\N' THEN NULL ELSE l.mbr_id END AS mbr_id,
       l.vstr_id AS dvc_id, t.title,
       CASE WHEN l.page = '/intro' THEN 'Y' ELSE 'N' END AS ldng_them_vst_yn,
       CASE WHEN l.page = '/main' THEN 'Y' ELSE 'N' END AS main_them_vst_yn,
       '{DEFAULT_AS_OF}' AS ld_dttm, '{DEFAULT_AS_OF}' AS mart_upd_dttm, t.seq, l.base_dt
FROM logs l
JOIN themes t
  ON CASE WHEN regexp_full_match(l.code, '[+-]?[0-9]+') THEN TRY_CAST(l.code AS INTEGER) END = t.seq
WHERE l.page IN ('/main', '/intro') AND l.actn = 'unknown'
"""


def active_themes(themes: DataFrame) -> DataFrame:
    """``seq, title`` of catalog rows whose status, trimmed and lower-cased, is ``o``."""
    return themes.where(normalize_text("dbsts") == ACTIVE_STATUS).select("seq", "title")


def log_fields(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The mart's fields of a positional log frame, plus ``theme_code``."""
    keep = keep or []
    return raw.select(*keep, *[F.col(src).alias(dst) for src, dst in LOG_FIELDS.items()])


def theme_visit_rows(log: DataFrame, themes: DataFrame, as_of=None,
                     broadcast_max_bytes: int | None = DEFAULT_BROADCAST_BYTES,
                     carry: tuple[str, ...] = ()) -> DataFrame:
    """Mart rows of a log frame with ``vstr_id, mbr_id, page_id, actn_id, theme_code``.

    A ``base_dt`` column, when present, is carried through. No aggregation and
    no de-duplication: repeated lines and repeated active themes multiply rows.
    """
    page = normalize_text("page_id")
    views = (log.where(page.isin(MAIN_PAGE, INTRO_PAGE) & (normalize_text("actn_id") == VIEW_ACTION))
             .withColumn("page", page)
             .withColumn("common_cd", leading_token("theme_code", "_")))
    views = null_sentinel_replace(views, "mbr_id")
    return views_to_mart_rows(views, themes, as_of, broadcast_max_bytes, carry)


def views_to_mart_rows(views: DataFrame, themes: DataFrame, as_of=None,
                       broadcast_max_bytes: int | None = DEFAULT_BROADCAST_BYTES,
                       carry: tuple[str, ...] = ()) -> DataFrame:
    """Join filtered page views (``mbr_id, vstr_id, page, common_cd``) to active themes.

    ``page`` is the normalised page (``/main`` or ``/intro``); a ``base_dt``
    column, when present, is carried through, as are the ``carry`` columns
    (appended after the mart's own).
    """
    joined = join_dimension(views, active_themes(themes), "common_cd", "seq", broadcast_max_bytes)
    carried = ["base_dt"] if "base_dt" in views.columns else []
    rows = joined.select(
        "mbr_id",
        F.col("vstr_id").alias("dvc_id"),
        "title",
        yn_flag(F.col("page") == INTRO_PAGE).alias("ldng_them_vst_yn"),
        yn_flag(F.col("page") == MAIN_PAGE).alias("main_them_vst_yn"),
        "seq",
        *carried,
        *carry,
    )
    rows = with_audit_columns(rows, as_of)
    return rows.select(*[c for c in MART_COLUMNS if c in rows.columns], *carry)


def theme_visit_rows_from_lines(lines: DataFrame, themes: DataFrame, as_of=None, poc: str = "01",
                                broadcast_max_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mart rows for every day of a table of raw lines (``poc, dt, line``).

    One distributed pass over all days: the channel filter reaches the
    Parquet scan, lines are parsed with the TSV rules, ``base_dt = dt``.
    """
    raw = parse_tsv_lines(lines.where(F.col("poc") == poc).withColumnRenamed("dt", "base_dt"),
                          "line", LOG_WIDTH, keep=["base_dt"])
    return theme_visit_rows(log_fields(raw, ["base_dt"]), themes, as_of, broadcast_max_bytes)


def read_log_days(spark: SparkSession, log_root: str, days: list[_dt.date],
                  poc: str = "01") -> DataFrame:
    """Day folders ``poc=<poc>/dt=yyyyMMdd`` of headerless TSV as positional strings.

    ``poc`` and ``dt`` come from the folder names and are read as text, so
    ``01`` keeps its leading zero. Only the listed folders are scanned.
    """
    schema = tsv_schema(LOG_WIDTH).add("poc", StringType()).add("dt", StringType())
    paths = [day_path(log_root, "poc/dt", d, poc=poc) for d in days]
    return (spark.read.schema(schema).options(**tsv_options()).option("basePath", log_root)
            .csv(paths))


def publish_days(spark: SparkSession, log_root: str, themes: DataFrame, days: list[_dt.date],
                 mart_root: str, table: str, as_of=None, poc: str = "01") -> list[str]:
    """Publish the mart for the given days in one job; return the day directories.

    Each day lands in its own directory ``<mart_root>/base_dt=yyyyMMdd``,
    replaced on its own through dynamic partition overwrite, so days not in
    the request are never touched and rerunning a day is idempotent. A
    requested day that yields no rows is replaced by an empty directory.
    The partitions are registered after the write, so a failed write leaves
    no empty partition behind.
    """
    days = sorted(set(days))
    if not days:
        return []
    raw = read_log_days(spark, log_root, days, poc).withColumnRenamed("dt", "base_dt")
    rows = theme_visit_rows(log_fields(raw, ["base_dt"]), themes, as_of)
    return write_mart_days(spark, rows, days, mart_root, table)


def write_mart_days(spark: SparkSession, rows: DataFrame, days: list[_dt.date], mart_root: str,
                    table: str) -> list[str]:
    """Write mart rows (with ``base_dt``) as one ORC directory per requested day.

    See :func:`martflow.sources.sinks.replace_days`. Finally every requested
    day is registered as a partition of ``table`` (the catalog creates the
    directory of a day without rows).
    """
    ensure_partitioned_table(spark, table, MART_SCHEMA, mart_root)
    root = mart_root.rstrip("/")
    locations = {d.strftime("%Y%m%d"): f"{root}/base_dt={d:%Y%m%d}" for d in days}
    replace_days(rows.select(*MART_COLUMNS), root, list(locations))
    register_partitions(spark, table, locations)
    return list(locations.values())


def publish_day(spark: SparkSession, log_root: str, themes: DataFrame, year: str, month: str,
                day: str, mart_root: str, table: str, as_of=None, poc: str = "01") -> str:
    """The daily job: publish one day, given as ``yyyy``, ``MM``, ``dd``."""
    return publish_days(spark, log_root, themes, [parse_day(year, month, day)], mart_root, table,
                        as_of, poc)[0]


def read_mart(spark: SparkSession, table: str) -> DataFrame:
    """The published mart through its catalog table, in the mart's column order."""
    return spark.table(table).select(*MART_COLUMNS)
