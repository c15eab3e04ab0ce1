"""Touch (tap) log: JSON fields, member-id decryption, cleansing and its mart.

The touch log is a headerless TSV of 29 fields stored under ``yyyy/MM/dd/*/*``.
Its cleanse keeps main and intro views whose action is exactly ``UNKNOWN``
(NULL actions count as ``UNKNOWN``), lifts ``mbr_id`` and ``common_code`` out
of the JSON body, decrypts the member id, resolves the visitor id from the
session id and stages the rows as ORC per day. Filters run before the JSON
parse and the decryption, so the costly expressions only see kept rows.

The touch-fed mart joins the staged rows to active themes exactly as the
integrated-log mart does and publishes one ORC directory per day.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.functions.crypto import decrypt_base64, validate_key
from martflow.functions.json import extract_json_fields
from martflow.functions.text import (
    leading_token,
    normalize_text,
    resolve_visitor_id,
    strip_control_chars,
)
from martflow.plans.theme_mart import (
    DEFAULT_AS_OF,
    INTRO_PAGE,
    LINE_FIELDS_SQL,
    MAIN_PAGE,
    views_to_mart_rows,
    write_mart_days,
)
from martflow.session import configure, table_path
from martflow.sources.files import day_path, parse_tsv_lines, tsv_options, tsv_schema
from martflow.sources.sinks import replace_days

TOUCH_WIDTH = 29
TOUCH_FIELDS = {"_c3": "dvc_id", "_c6": "session_id", "_c26": "page_id", "_c27": "actn_id",
                "_c28": "body"}
DEFAULT_ACTION = "UNKNOWN"
SERVER_ACTIONS = ["EVENT_RECEIVE", "SERVER_COMM"]
STAGED_COLUMNS = ["mbr_id", "vstr_id", "page_id", "common_cd", "actn_id"]


def touch_fields(raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The named touch fields of a positional frame."""
    keep = keep or []
    return raw.select(*keep, *[F.col(src).alias(dst) for src, dst in TOUCH_FIELDS.items()])


def touch_fields_from_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Named touch fields of a table of raw lines (column ``line``)."""
    return touch_fields(parse_tsv_lines(lines, "line", TOUCH_WIDTH, keep=keep), keep)


def _day_of_path(path: Column, root: str) -> Column:
    """``yyyyMMdd`` of a file at any depth below ``<root>/yyyy/MM/dd``; a file without a day fails the job."""
    folder = re.escape(root.rstrip("/").rpartition("/")[2])
    # Spark gives paths with spaces and other characters escaped, but a plus sign as it is.
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    day = F.regexp_extract(path, rf"/{folder}/([0-9]{{4}}/[0-9]{{2}}/[0-9]{{2}})/", 1)
    return F.when(day == "", F.raise_error(F.concat(F.lit("touch file without a day folder: "), path))
                  ).otherwise(F.regexp_replace(day, "/", ""))


def read_touch_days(spark: SparkSession, touch_root: str, days: list[_dt.date]) -> DataFrame:
    """Day folders ``yyyy/MM/dd`` of the touch log, with ``base_dt`` from the path.

    Every file below a day folder (its ``*/*`` hour files) is read; listing
    the day folders recursively avoids expanding one glob per hour folder on
    the driver.
    """
    paths = [day_path(touch_root, "yyyy/MM/dd", d) for d in days]
    raw = (spark.read.schema(tsv_schema(TOUCH_WIDTH)).options(**tsv_options())
           .option("recursiveFileLookup", "true").csv(paths))
    return touch_fields(raw.withColumn("base_dt", _day_of_path(F.col("_metadata.file_path"), touch_root)),
                        ["base_dt"])


def filled_action(df: DataFrame) -> DataFrame:
    """NULL actions become ``UNKNOWN``."""
    return df.withColumn("actn_id", F.coalesce(F.col("actn_id"), F.lit(DEFAULT_ACTION)))


def drop_server_actions(fields: DataFrame, actions: list[str] = SERVER_ACTIONS) -> DataFrame:
    """Rows whose upper-cased (untrimmed) action is not a server-side action."""
    return filled_action(fields).where(~F.upper(F.col("actn_id")).isin(actions))


def json_members(fields: DataFrame) -> DataFrame:
    """Strict ``mbr_id`` and ``common_code`` of each body."""
    return extract_json_fields(fields, "body", ["mbr_id", "common_code"])


def cleanse(fields: DataFrame, key: bytes | str, mode: str = "GCM") -> DataFrame:
    """Cleansed touch rows: ``mbr_id, vstr_id, page_id, common_cd, actn_id`` (+ ``base_dt``).

    The key is checked before anything is planned.
    """
    validate_key(key)
    kept = filled_action(fields).where(
        (F.col("actn_id") == DEFAULT_ACTION)
        & normalize_text("page_id").isin(MAIN_PAGE, INTRO_PAGE))
    lifted = json_members(kept)
    carried = ["base_dt"] if "base_dt" in fields.columns else []
    return lifted.select(
        decrypt_base64(F.col("mbr_id"), key, mode).alias("mbr_id"),
        resolve_visitor_id("session_id", "dvc_id").alias("vstr_id"),
        "page_id",
        leading_token(strip_control_chars("common_code"), "_").alias("common_cd"),
        "actn_id",
        *carried,
    )


def stage_days(spark: SparkSession, touch_root: str, days: list[_dt.date], key: bytes | str,
               stage_root: str, mode: str = "GCM") -> DataFrame:
    """Cleanse the given days and stage them as ORC, one directory per day.

    Each day's directory ``<stage_root>/base_dt=yyyyMMdd`` is replaced on its
    own. The returned frame reads the stored copy, so later steps and retries
    start from it instead of the raw parse.
    """
    validate_key(key)
    days = sorted(set(days))
    rows = cleanse(read_touch_days(spark, touch_root, days), key, mode)
    replace_days(rows, stage_root, [d.strftime("%Y%m%d") for d in days])
    return read_staged(spark, stage_root, days)


def read_staged(spark: SparkSession, stage_root: str, days: list[_dt.date] | None = None) -> DataFrame:
    """Staged touch rows, all days or only the listed ones (partition pruning)."""
    schema = ", ".join(f"{c} string" for c in STAGED_COLUMNS + ["base_dt"])
    staged = spark.read.schema(schema).orc(stage_root)
    if days is not None:
        staged = staged.where(F.col("base_dt").isin([d.strftime("%Y%m%d") for d in days]))
    return staged


def touch_mart_rows(staged: DataFrame, themes: DataFrame, as_of=None) -> DataFrame:
    """Mart rows of staged touch rows; ``dvc_id`` is the resolved visitor id."""
    views = staged.withColumn("page", normalize_text("page_id"))
    return views_to_mart_rows(views, themes, as_of)


def publish_touch_days(spark: SparkSession, stage_root: str, themes: DataFrame,
                       days: list[_dt.date], mart_root: str, table: str, as_of=None) -> list[str]:
    """Publish the touch-fed mart for the given days from their staged rows."""
    rows = touch_mart_rows(read_staged(spark, stage_root, days), themes, as_of)
    return write_mart_days(spark, rows, days, mart_root, table)


def reconcile(intg: DataFrame, touch: DataFrame) -> DataFrame:
    """Rows per day and theme in both mart feeds, 0 where a feed has none."""
    a = intg.groupBy("base_dt", "seq").agg(F.count(F.lit(1)).alias("n_intg"))
    b = touch.groupBy("base_dt", "seq").agg(F.count(F.lit(1)).alias("n_touch"))
    both = a.join(b, ["base_dt", "seq"], "full_outer").na.fill(0, ["n_intg", "n_touch"])
    return both.select("base_dt", "seq", "n_intg", "n_touch",
                       (F.col("n_touch") - F.col("n_intg")).alias("diff"))


# ------------------------------------------------------------ table entry points

def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "touch_log_lines"))


def extract_touch_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strict ``mbr_id`` and ``common_code`` of every touch body, repeats kept."""
    fields = touch_fields_from_lines(_lines(spark, tables_dir))
    return json_members(fields.select("body"))


def json_field_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day folder: bodies whose strict ``mbr_id`` is a value, ``''`` or NULL."""
    fields = touch_fields_from_lines(_lines(spark, tables_dir), ["dt"])
    member = F.col("mbr_id")
    return json_members(fields).groupBy("dt").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.length(member) > 0, 1)).alias("n_value"),
        F.count(F.when(member == "", 1)).alias("n_empty"),
        F.count(F.when(member.isNull(), 1)).alias("n_null"),
    )


def filter_server_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touch rows without server-side actions (``EVENT_RECEIVE``, ``SERVER_COMM``)."""
    return drop_server_actions(touch_fields_from_lines(_lines(spark, tables_dir)))


def json_field_sql(body: str, key: str) -> str:
    """DuckDB: the strict JSON string field ``key`` of ``body`` (last occurrence)."""
    obj = f"(CASE WHEN json_valid({body}) AND json_type({body}) = 'OBJECT' THEN {body} END)"
    pos = f"list_position(list_reverse(json_keys({obj})), '{key}')"
    val = f"list_reverse(json_extract({obj}, '$.*'))[{pos}]"
    return (f"CASE WHEN {obj} IS NULL OR {pos} IS NULL THEN '' "
            f"WHEN json_type({val}) = 'VARCHAR' THEN json_extract_string({val}, '$') "
            f"WHEN json_type({val}) = 'NULL' THEN NULL ELSE '' END")


TOUCH_FIELDS_SQL = f"""
SELECT dt, f[4] AS dvc_id, f[7] AS session_id, f[27] AS page_id, f[28] AS actn_id, f[29] AS body
FROM (SELECT dt, {LINE_FIELDS_SQL} AS f FROM touch_log_lines)
"""

EXTRACT_JSON_FIELDS_SQL = f"""
SELECT body, {json_field_sql('body', 'mbr_id')} AS mbr_id,
       {json_field_sql('body', 'common_code')} AS common_code
FROM ({TOUCH_FIELDS_SQL})
"""

JSON_FIELD_OUTCOMES_SQL = f"""
WITH j AS (SELECT dt, {json_field_sql('body', 'mbr_id')} AS m FROM ({TOUCH_FIELDS_SQL}))
SELECT dt, count(*) AS n_rows, count(*) FILTER (WHERE length(m) > 0) AS n_value,
       count(*) FILTER (WHERE m = '') AS n_empty, count(*) FILTER (WHERE m IS NULL) AS n_null
FROM j GROUP BY dt
"""

FILTER_NOT_IN_SQL = f"""
SELECT dvc_id, session_id, page_id, coalesce(actn_id, 'UNKNOWN') AS actn_id, body
FROM ({TOUCH_FIELDS_SQL})
WHERE upper(coalesce(actn_id, 'UNKNOWN')) NOT IN ('EVENT_RECEIVE', 'SERVER_COMM')
"""

# DuckDB: cleansed touch rows with the member id in plain text (what
# decryption of the staged ciphertext must give back).
TOUCH_CLEANSE_SQL = f"""
WITH t AS ({TOUCH_FIELDS_SQL}),
k AS (SELECT *, coalesce(actn_id, 'UNKNOWN') AS actn FROM t),
v AS (SELECT *, {json_field_sql('body', 'mbr_id')} AS m,
             {json_field_sql('body', 'common_code')} AS c
      FROM k WHERE actn = 'UNKNOWN' AND lower(trim(page_id)) IN ('/main', '/intro'))
SELECT nullif(m, '') AS mbr_id,
       CASE WHEN length(split_part(session_id, '_', 2)) > 0 THEN split_part(session_id, '_', 2)
            ELSE dvc_id END AS vstr_id,
       page_id,
       split_part(translate(c, chr(10) || chr(13) || chr(9), ''), '_', 1) AS common_cd,
       actn AS actn_id,
       dt AS base_dt
FROM v
"""

TOUCH_MART_ROWS_SQL = f"""
WITH s AS ({TOUCH_CLEANSE_SQL}),
themes AS (SELECT seq, title FROM app_themes WHERE lower(trim(dbsts)) = 'o')
SELECT s.mbr_id, s.vstr_id AS dvc_id, t.title,
       CASE WHEN lower(trim(s.page_id)) = '/intro' THEN 'Y' ELSE 'N' END AS ldng_them_vst_yn,
       CASE WHEN lower(trim(s.page_id)) = '/main' THEN 'Y' ELSE 'N' END AS main_them_vst_yn,
       '{DEFAULT_AS_OF}' AS ld_dttm, '{DEFAULT_AS_OF}' AS mart_upd_dttm, t.seq, s.base_dt
FROM s JOIN themes t
  ON CASE WHEN regexp_full_match(trim(s.common_cd), '[+-]?[0-9]+')
          THEN TRY_CAST(trim(s.common_cd) AS INTEGER) END = t.seq
"""
