"""Keyed click-message streams with Structured Streaming.

Sources are Kafka topics in production (``key``/``value`` decoded as
strings) or, equivalently, a folder of files with the same columns. Every
query keeps its source offsets in a checkpoint and writes idempotently, so a
stop and restart loses and repeats nothing:

- stateless outputs (tail, explode, pair-with-one, dedup) use the file sink,
  whose commit log makes each batch visible exactly once;
- per-batch aggregates use ``foreachBatch`` and overwrite a folder named by
  the batch id, so a replayed batch replaces itself.

The per-interval keyed field sum groups by 3-second windows of the message
time stamp. Each micro-batch writes partial sums per window and key; reading
the output adds the partials up. That keeps the query free of state, takes
any lateness, and stays exact however micro-batches cut the windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martflow.functions.text import concat_fields, field_count, java_split

CLICK_SCHEMA = "topic string, partition int, offset bigint, ts timestamp, key string, value string"
BATCH_INTERVAL = "3 seconds"
KEY_TIME_FORMAT = "yyyyMMddHHmmss"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_kafka(spark: SparkSession, brokers: str, topics: str,
               starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to topics; ``key`` and ``value`` decoded as strings.

    ``max_offsets_per_trigger`` bounds a batch, also the first one after an outage.
    """
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topics).option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    raw = reader.load()
    return raw.select("topic", "partition", "offset", F.col("timestamp").alias("ts"),
                      F.col("key").cast("string"), F.col("value").cast("string"))


def read_files(spark: SparkSession, folder: str, schema: str = CLICK_SCHEMA, fmt: str = "parquet",
               name_glob: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of files as a stream (new files are picked up as they arrive)."""
    reader = spark.readStream.schema(schema).format(fmt)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or {"processingTime": BATCH_INTERVAL}))


def start_file_sink(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                    partition_by: list[str] | None = None, fmt: str = "parquet") -> StreamingQuery:
    """Append a stream to files with exactly-once commits."""
    writer = stream.writeStream.format(fmt).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _trigger(writer, trigger).start(path)


def start_batch_writer(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                       trigger: dict | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``write(batch, batch_id)`` for each micro-batch."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, trigger).start()


def batch_folder(out: str, batch_id: int) -> str:
    """The output folder of one micro-batch."""
    return f"{out.rstrip('/')}/batch={batch_id}"


# ------------------------------------------------------------ per-batch field sum

def window_field_sums(batch: DataFrame, interval: str = BATCH_INTERVAL) -> DataFrame:
    """Sum of each key's field counts per ``interval`` window of ``ts`` (NULL key is a key)."""
    return batch.groupBy(F.window("ts", interval).start.alias("batch_start"), "key").agg(
        F.sum(field_count("value")).cast("long").alias("n_fields"))


def start_field_sum(stream: DataFrame, out: str, checkpoint: str,
                    trigger: dict | None = None) -> StreamingQuery:
    """Per-interval keyed field sums; each micro-batch replaces its own folder."""
    def write(batch: DataFrame, batch_id: int) -> None:
        window_field_sums(batch).write.mode("overwrite").parquet(batch_folder(out, batch_id))
    return start_batch_writer(stream, write, checkpoint, trigger)


def read_field_sums(spark: SparkSession, out: str) -> DataFrame:
    """One row per interval and key: the partial sums of all micro-batches added up."""
    return (spark.read.parquet(out).groupBy("batch_start", "key")
            .agg(F.sum("n_fields").cast("long").alias("n_fields")))


# ------------------------------------------------------------ running totals

def start_cumulative_sum(stream: DataFrame, out: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Running field-count total and message count per key, kept in checkpointed state.

    Each micro-batch writes the keys it updated to its own folder.
    """
    totals = stream.groupBy("key").agg(F.sum(field_count("value")).cast("long").alias("n_fields"),
                                       F.count(F.lit(1)).alias("n_messages"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))
    return start_batch_writer(totals, write, checkpoint, trigger, output_mode="update")


def read_cumulative(spark: SparkSession, out: str) -> DataFrame:
    """The latest total per key."""
    latest = spark.read.parquet(out).groupBy("key").agg(
        F.max_by(F.struct("n_fields", "n_messages"), "batch").alias("t"))
    return latest.select("key", "t.n_fields", "t.n_messages")


# ------------------------------------------------------------ stateless streams

def tokens(stream: DataFrame) -> DataFrame:
    """One row per comma-separated field of each value (Java split; NULL gives none)."""
    return stream.select(F.explode(java_split("value", ",")).alias("token"))


def pair_with_one(stream: DataFrame) -> DataFrame:
    """Each whole message ``(key, value)`` with the count 1."""
    return stream.select("key", "value", F.lit(1).alias("one"))


def start_tail(stream: DataFrame, out: str, checkpoint: str, n: int = 10,
               trigger: dict | None = None, show: Callable[[list], None] = print) -> StreamingQuery:
    """Pass every record through to ``out`` and show the first ``n`` of each batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("overwrite").parquet(batch_folder(out, batch_id))
            preview = batch.limit(n).collect()
        finally:
            batch.unpersist()
        show([f"batch {batch_id}"] + [str(tuple(r)) for r in preview])
    return start_batch_writer(stream, write, checkpoint, trigger)


# ------------------------------------------------------------ de-duplication

def dedup_messages(stream: DataFrame) -> DataFrame:
    """Each (topic, partition, offset) once, however late or out of order it comes.

    Seen offsets are kept for the life of the stream, on disk in the RocksDB
    state store; no watermark drops a message that arrives behind newer ones.
    """
    stream.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE_STORE)
    return stream.dropDuplicates(["topic", "partition", "offset"])


def key_time(key: Column) -> Column:
    """The producer time in a ``yyyyMMddHHmmss`` key; NULL when it is not such a time."""
    return F.when(key.rlike(r"^[0-9]{14}\z"), F.try_to_timestamp(key, F.lit(KEY_TIME_FORMAT)))


def minute_page_counts(batch: DataFrame) -> DataFrame:
    """Messages per minute of producer time and page (third ``,`` field, NULL if none)."""
    timed = batch.select(key_time(F.col("key")).alias("event_time"),
                         F.get(F.split("value", ","), 2).alias("page"))
    return (timed.where(F.col("event_time").isNotNull())
            .groupBy(F.window("event_time", "1 minute").start.alias("window_start"), "page")
            .agg(F.count(F.lit(1)).alias("n")))


def start_page_minute_counts(stream: DataFrame, out: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """De-duplicated per-minute page counts; late messages count in their own minute."""
    def write(batch: DataFrame, batch_id: int) -> None:
        minute_page_counts(batch).write.mode("overwrite").parquet(batch_folder(out, batch_id))
    return start_batch_writer(dedup_messages(stream), write, checkpoint, trigger)


def read_page_minute_counts(spark: SparkSession, out: str) -> DataFrame:
    """Per-minute page counts, the micro-batch partials added up."""
    return (spark.read.parquet(out).groupBy("window_start", "page")
            .agg(F.sum("n").cast("long").alias("n")))


# ------------------------------------------------------------ publishing

def log_messages(fields: DataFrame) -> DataFrame:
    """Messages of a positional app log: key = log time, value = member, visitor, page."""
    return fields.select(F.col("_c0").alias("key"),
                         concat_fields(["_c5", "_c1", "_c28"], ",").alias("value"))


def publish(messages: DataFrame, topic: str, brokers: str | None = None,
            fmt: str = "kafka") -> None:
    """Publish ``key, value`` rows with leader acknowledgement (at least once).

    With ``fmt='kafka'`` the rows go to the topic on ``brokers``; any other
    format appends them to the folder ``topic`` instead.
    """
    if fmt == "kafka":
        (messages.write.format("kafka").option("kafka.bootstrap.servers", brokers)
         .option("topic", topic).option("kafka.acks", "1").save())
    else:
        messages.write.mode("append").format(fmt).save(topic)


def start_publish(stream: DataFrame, topic: str, checkpoint: str, brokers: str | None = None,
                  fmt: str = "kafka", trigger: dict | None = None) -> StreamingQuery:
    """Publish a stream of ``key, value`` rows continuously (at least once to Kafka)."""
    writer = stream.select("key", "value").writeStream.option("checkpointLocation", checkpoint)
    if fmt == "kafka":
        writer = (writer.format("kafka").option("kafka.bootstrap.servers", brokers)
                  .option("topic", topic).option("kafka.acks", "1"))
        return _trigger(writer, trigger).start()
    return _trigger(writer.format(fmt), trigger).start(topic)


def consume(spark: SparkSession, topic: str, brokers: str | None = None,
            fmt: str = "kafka") -> DataFrame:
    """Read published messages back as ``key, value`` strings."""
    if fmt == "kafka":
        raw = (spark.read.format("kafka").option("kafka.bootstrap.servers", brokers)
               .option("subscribe", topic).option("startingOffsets", "earliest").load())
        return raw.select(F.col("key").cast("string"), F.col("value").cast("string"))
    return spark.read.schema("key string, value string").format(fmt).load(topic)
