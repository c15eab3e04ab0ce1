"""Routing, rendering and archiving of log-record tables.

The routing rules are data: a small ``(logger, min_level, sink)`` table keyed
by the first dotted segment of the logger name. Records keep their sink when
their normalised level (trimmed, upper-cased) is at least the rule's level
in the order TRACE < DEBUG < INFO < WARN < ERROR < FATAL; records with an
unknown or NULL level, or with no rule for their logger, go nowhere.

Lines are rendered per sink: ``file`` as ``yyyy-MM-dd HH:mm:ss L [LEVEL] M``,
``console`` as ``yy/MM/dd HH:mm:ss LEVEL L: M``, ``kafka`` as the bare message,
where ``L`` is the logger's last dotted segment and ``M`` the message (the
text ``null`` when NULL, line breaks kept). Times are rendered in the session
time zone, which :func:`martflow.session.configure` sets to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.relational import broadcast_if_small
from martflow.session import configure, table_path, work_dir
from martflow.sources.sinks import rebalanced

# Log levels from least to most severe.
LEVELS = ["TRACE", "DEBUG", "INFO", "WARN", "ERROR", "FATAL"]

# Default rules: each named logger keeps INFO and above and goes to its sink.
DEFAULT_ROUTES = [("console", "INFO", "console"), ("file", "INFO", "file"), ("kafka", "INFO", "kafka")]

FILE_TIME, CONSOLE_TIME = "yyyy-MM-dd HH:mm:ss", "yy/MM/dd HH:mm:ss"


def level_rank(level: Column) -> Column:
    """Position of a normalised level in :data:`LEVELS`; NULL for anything else."""
    rank = F.lit(None).cast("int")
    for i, name in reversed(list(enumerate(LEVELS))):
        rank = F.when(level == name, F.lit(i)).otherwise(rank)
    return rank


def normalized_level(c: str = "level") -> Column:
    """The level trimmed of spaces and upper-cased (NULL stays NULL)."""
    return F.upper(F.trim(F.col(c)))


def routes_table(spark: SparkSession, routes=DEFAULT_ROUTES) -> DataFrame:
    """The rule table ``logger, min_level, sink`` from tuples."""
    return spark.createDataFrame(list(routes), "logger string, min_level string, sink string")


def route(logs: DataFrame, routes: DataFrame) -> DataFrame:
    """Kept records with their sink: ``ts, logger, level, message, sink``.

    The rule table is small and broadcast after a size check; the join is on
    the logger's first segment, so a heavy logger never meets a shuffle.
    """
    rules = routes.select(F.col("logger").alias("__segment"),
                          level_rank(F.upper(F.trim("min_level"))).alias("__min_rank"), "sink")
    records = logs.select("ts", "logger", normalized_level().alias("level"), "message",
                          F.substring_index("logger", ".", 1).alias("__segment"))
    joined = records.join(broadcast_if_small(rules), "__segment", "inner")
    return (joined.where(level_rank(F.col("level")) >= F.col("__min_rank"))
            .select("ts", "logger", "level", "message", "sink"))


def render(routed: DataFrame) -> DataFrame:
    """``ts, sink, line``: each routed record rendered in its sink's layout."""
    leaf = F.substring_index("logger", ".", -1)
    message = F.coalesce(F.col("message"), F.lit("null"))
    file_line = F.concat_ws(" ", F.date_format("ts", FILE_TIME), leaf,
                            F.concat(F.lit("["), F.col("level"), F.lit("]")), message)
    console_line = F.concat(F.date_format("ts", CONSOLE_TIME), F.lit(" "), F.col("level"),
                            F.lit(" "), leaf, F.lit(": "), message)
    line = (F.when(F.col("sink") == "file", file_line)
            .when(F.col("sink") == "console", console_line)
            .otherwise(message))
    return routed.select("ts", "sink", line.alias("line"))


def level_counts(logs: DataFrame) -> DataFrame:
    """Records per UTC day, logger and normalised level (NULLs are groups)."""
    return (logs.select(F.date_format("ts", "yyyy-MM-dd").alias("day"), "logger",
                        normalized_level().alias("level"))
            .groupBy("day", "logger", "level").agg(F.count(F.lit(1)).alias("n")))


def archive_lines(routed: DataFrame) -> DataFrame:
    """``day, line`` of the file-sink records, rendered as file lines."""
    files = routed.where(F.col("sink") == "file")
    return (render(files).select(F.date_format("ts", "yyyy-MM-dd").alias("day"), "line"))


def append_archive(routed: DataFrame, path: str) -> None:
    """Append file lines to an archive with one folder per calendar day.

    Lines are stored as JSON-lines text, so a multi-line message stays one
    record when read back. Existing days are appended to, never replaced.
    """
    rebalanced(archive_lines(routed), "day").write.mode("append").partitionBy("day").json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's ``day, line`` rows."""
    return (spark.read.schema("line string, day string").json(path)
            .select(F.col("day").cast("string"), "line"))


# ------------------------------------------------------------ table entry points

def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "log_records"))


def log_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records kept by the default rules, with their sink."""
    return route(_logs(spark, tables_dir), routes_table(spark))


def log_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every routed log record rendered as a line in its sink's layout."""
    return render(log_route(spark, tables_dir))


def log_level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records per UTC day, logger and normalised level."""
    return level_counts(_logs(spark, tables_dir))


def log_daily_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One archive run into a fresh archive folder, read back."""
    path = work_dir(spark, "log_archive")
    append_archive(log_route(spark, tables_dir), path)
    return read_archive(spark, path)


_LEVEL_SQL = "upper(trim(level))"
_RANK_SQL = ("CASE {l} WHEN 'TRACE' THEN 0 WHEN 'DEBUG' THEN 1 WHEN 'INFO' THEN 2 "
             "WHEN 'WARN' THEN 3 WHEN 'ERROR' THEN 4 WHEN 'FATAL' THEN 5 END")

LOG_ROUTE_SQL = f"""
SELECT ts, logger, {_LEVEL_SQL} AS level, message, split_part(logger, '.', 1) AS sink
FROM log_records
WHERE split_part(logger, '.', 1) IN ('console', 'file', 'kafka')
  AND {_RANK_SQL.format(l=_LEVEL_SQL)} >= 2
"""

_LEAF_SQL = "regexp_extract(logger, '[^.]*$')"
LOG_FORMAT_SQL = f"""
SELECT ts, sink, CASE sink
  WHEN 'file' THEN strftime(ts, '%Y-%m-%d %H:%M:%S') || ' ' || {_LEAF_SQL} || ' [' || level || '] '
                   || coalesce(message, 'null')
  WHEN 'console' THEN strftime(ts, '%y/%m/%d %H:%M:%S') || ' ' || level || ' ' || {_LEAF_SQL}
                   || ': ' || coalesce(message, 'null')
  ELSE coalesce(message, 'null') END AS line
FROM ({LOG_ROUTE_SQL})
"""

LOG_LEVEL_COUNTS_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d') AS day, logger, {_LEVEL_SQL} AS level, count(*) AS n
FROM log_records GROUP BY ALL
"""

LOG_DAILY_ARCHIVE_SQL = f"""
SELECT strftime(ts, '%Y-%m-%d') AS day, line FROM ({LOG_FORMAT_SQL}) WHERE sink = 'file'
"""
