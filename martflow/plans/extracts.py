"""Column extracts with audit time stamps, driven by a JSON request.

A request names a day (``year``, ``month``, ``day``), a source ``path`` and a
list of ``columns``. Names match the source's columns ignoring case and come
out in request order under the source's own names, followed by ``ld_dttm``
and ``mart_upd_dttm``. With no columns only the audit columns come out. An
unknown name fails before anything is read or written. Each extract is one
scan-project-write stage with no shuffle.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from martflow.functions.text import with_audit_columns
from martflow.operators.cleanse import project_dynamic, project_literals
from martflow.session import configure, table_path
from martflow.sources.files import day_path, parse_day
from martflow.sources.sinks import write_csv, write_orc

AUDIT_COLUMNS = ["ld_dttm", "mart_upd_dttm"]


@dataclass
class ExtractRequest:
    """A parsed extract request."""

    year: str = ""
    month: str = ""
    day: str = ""
    path: str = ""
    columns: list[str] = field(default_factory=list)

    @property
    def date(self):
        return parse_day(self.year, self.month, self.day)


def parse_request(text: str) -> ExtractRequest:
    """Parse and check the JSON request argument."""
    raw = json.loads(text)
    if not isinstance(raw, dict):
        raise ValueError("extract request must be a JSON object")
    columns = raw.get("columns") or []
    if not isinstance(columns, list) or not all(isinstance(c, str) for c in columns):
        raise ValueError("'columns' must be a list of names")
    return ExtractRequest(str(raw.get("year", "")), str(raw.get("month", "")),
                          str(raw.get("day", "")), str(raw.get("path", "")), columns)


def with_requested_columns(df: DataFrame, columns: list[str], as_of=None) -> DataFrame:
    """Requested columns (case-insensitive, request order) plus the audit columns."""
    return with_audit_columns(project_dynamic(df, columns), as_of)


def extract_columns_csv(spark: SparkSession, request: str, target: str, as_of=None,
                        source_format: str = "orc") -> list[str]:
    """Export requested columns of the source at ``request.path`` as headerless CSV.

    Replaces ``target``; returns the output column names in order.
    """
    req = parse_request(request)
    source = spark.read.format(source_format).load(req.path)
    out = with_requested_columns(source, req.columns, as_of)
    write_csv(out, target)
    return out.columns


def read_csv_back(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Headerless CSV read back with the given names, all as strings."""
    schema = StructType([StructField(n, StringType()) for n in names])
    return (spark.read.schema(schema).option("header", "false").option("multiLine", "true")
            .option("escape", '"').option("lineSep", "\n").csv(path))


def extract_partition_orc(spark: SparkSession, request: str, target: str, channel: str = "01",
                          as_of=None) -> list[str]:
    """Export requested columns of one ``yyyy/MM/dd/poc_fg_cd=<channel>`` partition as ORC.

    The partition lies under ``request.path``, and only its directory is read.
    ``base_dt`` and ``poc_fg_cd``, which the directory's name holds, can be
    requested like any other column. Replaces ``target``; returns the output
    column names in order.
    """
    req = parse_request(request)
    source = spark.read.orc(day_path(req.path, "ymd/channel", req.date, channel=channel))
    stored = {name.lower() for name in source.columns}
    for name, value in {"base_dt": f"{req.date:%Y%m%d}", "poc_fg_cd": channel}.items():
        if name not in stored:
            source = source.withColumn(name, F.lit(value))
    out = with_requested_columns(source, req.columns, as_of)
    write_orc(out, target)
    return out.columns


def literal_columns(df: DataFrame, names: list[str], as_of=None) -> DataFrame:
    """Each name as a constant text column (its own value), once per row, plus audit columns."""
    return with_audit_columns(project_literals(df, names), as_of)


def visit_partition(visits: DataFrame, day: str, channel: str) -> DataFrame:
    """Rows of one day and channel of the daily visit mart (filters reach the scan)."""
    return visits.where((F.col("base_dt") == day) & (F.col("poc_fg_cd") == channel))


CHECK_DAY, CHECK_CHANNEL = "20250615", "01"
CHECK_NAMES = ["MBR_ID", "DVC_ID", "NEW_VST_YN"]
CHECK_AS_OF = "20250701000000"


def project_visit_literals(spark: SparkSession, tables_dir: str, day: str = CHECK_DAY,
                           channel: str = CHECK_CHANNEL, names: list[str] | None = None,
                           as_of=CHECK_AS_OF) -> DataFrame:
    """Literal-name columns over one partition of the daily visit mart."""
    configure(spark)
    visits = spark.read.parquet(table_path(tables_dir, "app_visit_daily"))
    return literal_columns(visit_partition(visits, day, channel),
                           CHECK_NAMES if names is None else names, as_of)


PROJECT_LITERALS_SQL = f"""
SELECT 'MBR_ID' AS "MBR_ID", 'DVC_ID' AS "DVC_ID", 'NEW_VST_YN' AS "NEW_VST_YN",
       '{CHECK_AS_OF}' AS ld_dttm, '{CHECK_AS_OF}' AS mart_upd_dttm
FROM app_visit_daily WHERE base_dt = '{CHECK_DAY}' AND poc_fg_cd = '{CHECK_CHANNEL}'
"""

EXTRACT_PARTITION_ORC_SQL = f"""
SELECT mbr_id, dvc_id, new_vst_yn, '{CHECK_AS_OF}' AS ld_dttm, '{CHECK_AS_OF}' AS mart_upd_dttm
FROM app_visit_daily WHERE base_dt = '{CHECK_DAY}' AND poc_fg_cd = '{CHECK_CHANNEL}'
"""
