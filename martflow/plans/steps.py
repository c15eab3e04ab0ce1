"""Single steps of the jobs, each run on its own over a whole input table.

The daily jobs chain these steps; running one alone, over the full table it
applies to, lets a step be checked, timed or reused in isolation. Every
entry point takes a folder holding one Parquet file per input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martflow.functions.text import (
    field_count,
    int_or_zero,
    normalize_text,
    resolve_visitor_id,
    split_token,
    strip_control_chars,
    with_audit_columns,
    yn_flag,
)
from martflow.operators.cleanse import (
    filter_exact_eq,
    filter_normalized_eq,
    filter_normalized_in,
    null_fill,
    null_sentinel_replace,
    project_dynamic,
    project_rename,
)
from martflow.plans.theme_mart import (
    DEFAULT_AS_OF,
    LINE_FIELDS_SQL,
    LOG_FIELDS,
    LOG_WIDTH,
)
from martflow.plans.touch import TOUCH_FIELDS_SQL, json_field_sql, json_members, touch_fields_from_lines
from martflow.plans.extracts import read_csv_back
from martflow.session import configure, table_path, work_dir
from martflow.sources.files import parse_tsv_lines
from martflow.sources.sinks import write_csv, write_orc, write_parquet_new


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, name))


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _table(spark, tables_dir, "app_log_lines")
    return parse_tsv_lines(lines, "line", LOG_WIDTH, keep=["dt", "poc"])


def _named_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return project_rename(_log(spark, tables_dir), {"dt": "dt", **LOG_FIELDS})


LOG_FIELDS_SQL = f"""
SELECT dt, f[1] AS log_time, f[2] AS vstr_id, f[6] AS mbr_id, f[29] AS page_id, f[30] AS actn_id,
       f[64] AS theme_code
FROM (SELECT dt, {LINE_FIELDS_SQL} AS f FROM app_log_lines)
"""


# ------------------------------------------------------------ sources

def scan_lines_as_tsv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every integrated-log line as 64 positional string fields."""
    return _log(spark, tables_dir).drop("dt", "poc")


SCAN_TSV_SQL = ("SELECT " + ", ".join(f"f[{i + 1}] AS _c{i}" for i in range(LOG_WIDTH))
                + f" FROM (SELECT {LINE_FIELDS_SQL} AS f FROM app_log_lines)")


def active_themes_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``seq, title`` of active themes, selected with SQL from the catalog table."""
    _table(spark, tables_dir, "app_themes").createOrReplaceTempView("martflow_app_themes")
    return spark.sql("SELECT seq, title FROM martflow_app_themes WHERE lower(trim(dbsts)) = :status",
                     args={"status": "o"})


ACTIVE_THEMES_SQL = "SELECT seq, title FROM app_themes WHERE lower(trim(dbsts)) = 'o'"


def load_default_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily visit mart loaded with the default source format (Parquet)."""
    configure(spark)
    return spark.read.load(table_path(tables_dir, "app_visit_daily"))


LOAD_DEFAULT_FORMAT_SQL = "SELECT * FROM app_visit_daily"

VISIT_COLUMNS_SQL = "SELECT {} FROM app_visit_daily"

_VISIT_COLUMNS = ["base_dt", "poc_fg_cd", "mbr_id", "dvc_id", "new_vst_yn", "vst_cnt",
                  "first_vst_dttm", "last_vst_dttm", "os_typ", "app_ver"]


ROUND_TRIP_SQL = VISIT_COLUMNS_SQL.format(", ".join(_VISIT_COLUMNS))


def orc_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily visit mart written as ORC to a fresh folder and read back."""
    path = work_dir(spark, "orc_round_trip")
    write_orc(_table(spark, tables_dir, "app_visit_daily"), path)
    return spark.read.orc(path).select(*_VISIT_COLUMNS)


def csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily visit mart written as headerless CSV and read back as text."""
    path = work_dir(spark, "csv_round_trip")
    write_csv(_table(spark, tables_dir, "app_visit_daily"), path)
    return read_csv_back(spark, path, _VISIT_COLUMNS)


CSV_ROUND_TRIP_SQL = "SELECT " + ", ".join(
    f"nullif(trim(CAST({c} AS VARCHAR)), '') AS {c}" for c in _VISIT_COLUMNS) + " FROM app_visit_daily"


def parquet_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily visit mart written as Parquet to a new folder and read back."""
    path = work_dir(spark, "parquet_round_trip")
    write_parquet_new(_table(spark, tables_dir, "app_visit_daily"), path)
    return spark.read.parquet(path).select(*_VISIT_COLUMNS)


# ------------------------------------------------------------ projections and filters

def rename_log_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart's fields of every log line, renamed from their positions."""
    return _named_log(spark, tables_dir)


def project_visit_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested visit-mart columns, matched ignoring case, over the whole table."""
    return project_dynamic(_table(spark, tables_dir, "app_visit_daily"),
                           ["MBR_ID", "DVC_ID", "NEW_VST_YN"])


PROJECT_VISIT_COLUMNS_SQL = "SELECT mbr_id, dvc_id, new_vst_yn FROM app_visit_daily"


def page_view_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines whose page, trimmed and lower-cased, is ``/main`` or ``/intro``."""
    return filter_normalized_in(_named_log(spark, tables_dir), "page_id", ["/main", "/intro"])


PAGE_VIEW_LINES_SQL = f"SELECT * FROM ({LOG_FIELDS_SQL}) WHERE lower(trim(page_id)) IN ('/main', '/intro')"


def view_action_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log lines whose action, trimmed and lower-cased, is ``unknown``."""
    return filter_normalized_eq(_named_log(spark, tables_dir), "actn_id", "unknown")


VIEW_ACTION_LINES_SQL = f"SELECT * FROM ({LOG_FIELDS_SQL}) WHERE lower(trim(actn_id)) = 'unknown'"


def member_sentinel_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line with a ``\\N`` member id turned into NULL (other fields untouched)."""
    return null_sentinel_replace(_named_log(spark, tables_dir), "mbr_id")


MEMBER_SENTINEL_NULLS_SQL = f"""
SELECT dt, log_time, vstr_id, CASE WHEN mbr_id = '\\N' THEN NULL ELSE mbr_id END AS mbr_id, page_id,
       actn_id, theme_code
FROM ({LOG_FIELDS_SQL})
"""


def _touch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return touch_fields_from_lines(_table(spark, tables_dir, "touch_log_lines"), ["dt"])


def touch_action_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every touch line with a NULL action filled as ``UNKNOWN``."""
    return null_fill(_touch(spark, tables_dir), {"actn_id": "UNKNOWN"})


TOUCH_ACTION_FILLED_SQL = f"""
SELECT dt, dvc_id, session_id, page_id, coalesce(actn_id, 'UNKNOWN') AS actn_id, body
FROM ({TOUCH_FIELDS_SQL})
"""


def touch_unknown_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Touch lines whose (filled) action is exactly ``UNKNOWN``."""
    return filter_exact_eq(null_fill(_touch(spark, tables_dir), {"actn_id": "UNKNOWN"}),
                           "actn_id", "UNKNOWN")


TOUCH_UNKNOWN_ACTIONS_SQL = f"SELECT * FROM ({TOUCH_ACTION_FILLED_SQL}) WHERE actn_id = 'UNKNOWN'"


def touch_json_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every touch line with its strict JSON ``mbr_id`` and ``common_code`` appended."""
    return json_members(_touch(spark, tables_dir))


TOUCH_JSON_COLUMNS_SQL = f"""
SELECT *, {json_field_sql('body', 'mbr_id')} AS mbr_id,
       {json_field_sql('body', 'common_code')} AS common_code
FROM ({TOUCH_FIELDS_SQL})
"""


# ------------------------------------------------------------ column rules

def normalized_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line's page, trimmed and lower-cased, next to the raw text."""
    log = _named_log(spark, tables_dir)
    return log.select("page_id", normalize_text("page_id").alias("page"))


NORMALIZED_PAGES_SQL = f"SELECT page_id, lower(trim(page_id)) AS page FROM ({LOG_FIELDS_SQL})"


def theme_code_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every log line's theme code with its first two ``_`` tokens (NULL past the end)."""
    log = _named_log(spark, tables_dir)
    return log.select("theme_code", split_token("theme_code", 0).alias("code"),
                      split_token("theme_code", 1).alias("suffix"))


THEME_CODE_TOKENS_SQL = f"""
SELECT theme_code, string_split(theme_code, '_')[1] AS code, string_split(theme_code, '_')[2] AS suffix
FROM ({LOG_FIELDS_SQL})
"""


def page_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``Y``/``N`` intro and main flags of every log line's normalised page."""
    page = normalize_text("page_id")
    return _named_log(spark, tables_dir).select(
        "page_id", yn_flag(page == "/intro").alias("ldng_them_vst_yn"),
        yn_flag(page == "/main").alias("main_them_vst_yn"))


PAGE_FLAGS_SQL = f"""
SELECT page_id, CASE WHEN lower(trim(page_id)) = '/intro' THEN 'Y' ELSE 'N' END AS ldng_them_vst_yn,
       CASE WHEN lower(trim(page_id)) = '/main' THEN 'Y' ELSE 'N' END AS main_them_vst_yn
FROM ({LOG_FIELDS_SQL})
"""


def touch_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every touch line's visitor id: the session's second token, else the device id."""
    return _touch(spark, tables_dir).select(
        "session_id", "dvc_id", resolve_visitor_id("session_id", "dvc_id").alias("vstr_id"))


TOUCH_VISITORS_SQL = f"""
SELECT session_id, dvc_id,
       CASE WHEN length(string_split(session_id, '_')[2]) > 0 THEN string_split(session_id, '_')[2]
            ELSE dvc_id END AS vstr_id
FROM ({TOUCH_FIELDS_SQL})
"""


def touch_codes_stripped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every touch body's ``common_code`` with LF, CR and TAB deleted."""
    lifted = json_members(_touch(spark, tables_dir))
    return lifted.select("common_code", strip_control_chars("common_code").alias("common_cd"))


TOUCH_CODES_STRIPPED_SQL = f"""
SELECT c AS common_code, translate(c, chr(10) || chr(13) || chr(9), '') AS common_cd
FROM (SELECT {json_field_sql('body', 'common_code')} AS c FROM ({TOUCH_FIELDS_SQL}))
"""


def visit_audit_columns(spark: SparkSession, tables_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The whole daily visit mart with the two audit stamps appended."""
    return with_audit_columns(_table(spark, tables_dir, "app_visit_daily"), as_of)


VISIT_AUDIT_COLUMNS_SQL = (f"SELECT *, '{DEFAULT_AS_OF}' AS ld_dttm, '{DEFAULT_AS_OF}' AS mart_upd_dttm "
                           "FROM app_visit_daily")


def person_ages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every person line's second comma field read as a 32-bit integer, else 0."""
    lines = _table(spark, tables_dir, "person_lines")
    return lines.select("value", int_or_zero(split_token("value", 1, ",")).alias("age"))


PERSON_AGES_SQL = """
SELECT value, CASE WHEN regexp_full_match(string_split(value, ',')[2], '[+-]?[0-9]+')
                   THEN coalesce(TRY_CAST(string_split(value, ',')[2] AS INTEGER), 0) ELSE 0 END AS age
FROM person_lines
"""


def message_field_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click message's value with its field count by Java's split rules."""
    return _table(spark, tables_dir, "click_messages").select(
        "value", field_count("value").alias("n_fields"))


MESSAGE_FIELD_COUNTS_SQL = """
SELECT value, CASE WHEN value IS NULL THEN 0 WHEN value = '' THEN 1
                   WHEN regexp_replace(value, ',+$', '') = '' THEN 0
                   ELSE len(string_split(regexp_replace(value, ',+$', ''), ',')) END AS n_fields
FROM click_messages
"""

