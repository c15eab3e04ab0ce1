"""Stream queries over a folder of input tables, run to completion and read back.

Each entry point streams one table of the folder (a Parquet file or a folder of
them), runs its query with ``availableNow`` (every available file, then stop) into a
fresh folder under the shared root, and returns the output as a DataFrame.
In production the same ``start_*`` functions run on a Kafka source with a
3-second processing-time trigger.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from martflow.logs.routing import LOG_ROUTE_SQL, routes_table
from martflow.plans.theme_mart import DEFAULT_AS_OF, LINE_FIELDS_SQL, THEME_VISIT_ROWS_SQL
from martflow.session import configure, table_path, work_dir
from martflow.sources.files import parse_tsv_lines
from martflow.streaming import clicks, marts

UNTIL_DONE = {"availableNow": True}
LOG_SCHEMA = "ts timestamp, logger string, level string, thread string, message string"
LINES_SCHEMA = "poc string, dt string, line string"


def _table(spark: SparkSession, tables_dir: str, name: str, schema: str) -> DataFrame:
    """A table as a stream; its path is a pattern, as Spark streams a single file only by one."""
    return clicks.read_files(spark, table_path(tables_dir, f"{{{name}}}"), schema)


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return _table(spark, tables_dir, "click_messages", clicks.CLICK_SCHEMA)


def _run(query) -> None:
    query.awaitTermination()


def stream_field_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-3-second keyed field sums of the click stream, read back."""
    base = work_dir(spark, "stream_field_sum")
    _run(clicks.start_field_sum(_clicks(spark, tables_dir), f"{base}/out", f"{base}/checkpoint",
                                UNTIL_DONE))
    return clicks.read_field_sums(spark, f"{base}/out")


def stream_field_sum_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running keyed field totals of the click stream, read back."""
    base = work_dir(spark, "stream_cumulative")
    _run(clicks.start_cumulative_sum(_clicks(spark, tables_dir), f"{base}/out",
                                     f"{base}/checkpoint", UNTIL_DONE))
    return clicks.read_cumulative(spark, f"{base}/out")


def stream_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click message passed through (with per-batch previews), read back."""
    base = work_dir(spark, "stream_tail")
    _run(clicks.start_tail(_clicks(spark, tables_dir), f"{base}/out", f"{base}/checkpoint",
                           trigger=UNTIL_DONE))
    return spark.read.parquet(f"{base}/out").select("topic", "partition", "offset", "ts", "key",
                                                     "value")


def _file_sink(spark: SparkSession, stream: DataFrame, name: str) -> DataFrame:
    base = work_dir(spark, name)
    _run(clicks.start_file_sink(stream, f"{base}/out", f"{base}/checkpoint", UNTIL_DONE))
    return spark.read.parquet(f"{base}/out")


def stream_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every comma field of every click message value, read back."""
    return _file_sink(spark, clicks.tokens(_clicks(spark, tables_dir)), "stream_explode")


def stream_pair_one(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every click message paired with the count 1, read back."""
    return _file_sink(spark, clicks.pair_with_one(_clicks(spark, tables_dir)), "stream_pair_one")


def stream_dedup_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click message once per (topic, partition, offset), read back."""
    deduped = clicks.dedup_messages(_clicks(spark, tables_dir))
    return _file_sink(spark, deduped, "stream_dedup").select(
        "topic", "partition", "offset", "ts", "key", "value")


def stream_page_minute_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """De-duplicated click messages per producer minute and page, read back."""
    base = work_dir(spark, "stream_page_minutes")
    _run(clicks.start_page_minute_counts(_clicks(spark, tables_dir), f"{base}/out",
                                         f"{base}/checkpoint", UNTIL_DONE))
    return clicks.read_page_minute_counts(spark, f"{base}/out")


def stream_log_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log records routed as a stream to one folder per sink, read back."""
    configure(spark)
    base = work_dir(spark, "stream_log_route")
    logs = _table(spark, tables_dir, "log_records", LOG_SCHEMA)
    folders = {sink: f"{base}/{sink}" for sink in ("console", "file", "kafka")}
    targets = {sink: marts.to_folder(folder) for sink, folder in folders.items()}
    _run(marts.start_log_route(logs, routes_table(spark), targets, f"{base}/checkpoint", UNTIL_DONE))
    return reduce(DataFrame.unionByName, [marts.read_routed(spark, f) for f in folders.values()])


def stream_theme_visit_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The theme visit mart built from the log lines as a stream, read back."""
    configure(spark)
    base = work_dir(spark, "stream_theme_mart")
    table = "stream_theme_visit_mart_" + base.rsplit("/", 1)[-1][:12]
    lines = _table(spark, tables_dir, "app_log_lines", LINES_SCHEMA)
    themes = spark.read.parquet(table_path(tables_dir, "app_themes"))
    _run(marts.start_theme_visit_mart(lines, themes, f"{base}/mart", table, f"{base}/checkpoint",
                                      DEFAULT_AS_OF, trigger=UNTIL_DONE))
    return marts.read_stream_mart(spark, table)


def publish_log_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every app log line as a message, through a folder standing in for the topic."""
    configure(spark)
    lines = spark.read.parquet(table_path(tables_dir, "app_log_lines"))
    topic = work_dir(spark, "topic_app_page_views")
    # Fields 0, 1, 5 and 28 are all a message needs; later fields are not parsed.
    clicks.publish(clicks.log_messages(parse_tsv_lines(lines, "line", 29)), topic, fmt="json")
    return clicks.consume(spark, topic, fmt="json")


# DuckDB: comma fields by Java's split rules (trailing empty fields dropped).
_PARTS_SQL = ("CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' "
              "THEN []::VARCHAR[] ELSE string_split(regexp_replace(value, ',+$', ''), ',') END")
_FIELD_COUNT_SQL = f"CASE WHEN value IS NULL THEN 0 ELSE len({_PARTS_SQL}) END"

STREAM_FIELD_SUM_SQL = f"""
SELECT to_timestamp(floor(epoch(ts) / 3) * 3) AS batch_start, key,
       CAST(sum({_FIELD_COUNT_SQL}) AS BIGINT) AS n_fields
FROM click_messages GROUP BY ALL
"""

STREAM_FIELD_SUM_CUMULATIVE_SQL = f"""
SELECT key, CAST(sum({_FIELD_COUNT_SQL}) AS BIGINT) AS n_fields, count(*) AS n_messages
FROM click_messages GROUP BY key
"""

STREAM_TAIL_SQL = 'SELECT topic, partition, "offset", ts, key, value FROM click_messages'

STREAM_EXPLODE_SQL = f"""
SELECT unnest({_PARTS_SQL}) AS token FROM click_messages WHERE value IS NOT NULL
"""

STREAM_PAIR_ONE_SQL = "SELECT key, value, 1 AS one FROM click_messages"

STREAM_DEDUP_MESSAGES_SQL = ('SELECT DISTINCT topic, partition, "offset", ts, key, value '
                             'FROM click_messages')

STREAM_PAGE_MINUTE_COUNTS_SQL = f"""
WITH d AS (SELECT DISTINCT topic, partition, "offset", key, value FROM click_messages),
t AS (SELECT CASE WHEN regexp_full_match(key, '[0-9]{{14}}')
                  THEN try_strptime(key, '%Y%m%d%H%M%S') END AS event_time,
             string_split(value, ',')[3] AS page
      FROM d)
SELECT date_trunc('minute', event_time) AS window_start, page, count(*) AS n
FROM t WHERE event_time IS NOT NULL GROUP BY ALL
"""

STREAM_LOG_ROUTE_SQL = LOG_ROUTE_SQL
STREAM_THEME_VISIT_MART_SQL = THEME_VISIT_ROWS_SQL

PUBLISH_MESSAGES_SQL = f"""
SELECT f[1] AS key, coalesce(f[6], '') || ',' || coalesce(f[2], '') || ',' || coalesce(f[29], '') AS value
FROM (SELECT {LINE_FIELDS_SQL} AS f FROM app_log_lines)
"""
