"""The dimension join, grouping and row limits.

The dimension side of a join is broadcast only after its size has been
measured against a bound; above the bound the join is left to Spark's
shuffle join, where adaptive execution splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

# Largest dimension, in bytes of column data, that is shipped to every task.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Bytes of column data in a (small) frame, measured with one aggregate.

    Strings count their UTF-8 length, numerics 8 bytes, other types 16.
    """
    parts = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, NumericType):
            parts.append(F.lit(8))
        else:
            parts.append(F.lit(16))
    row_bytes = sum(parts[1:], parts[0]) if parts else F.lit(0)
    total = df.agg(F.coalesce(F.sum(row_bytes.cast("long")), F.lit(0)).alias("b")).first()
    return int(total["b"])


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only when its measured size is within ``max_bytes``."""
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   broadcast_max_bytes: int | None = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Inner equi-join of a text key to a typed dimension key.

    The fact key is read with ``try_cast`` to the dimension key's type, so
    ``'007'`` and ``' 7'`` match 7 while ``'7.0'`` and ``'none'`` match nothing
    and raise no error. NULL and unmatched keys drop out; duplicate keys on
    either side multiply rows. Both keys stay in the result.
    """
    key_type = dim.schema[dim_key].dataType
    right = dim if broadcast_max_bytes is None else broadcast_if_small(dim, broadcast_max_bytes)
    return fact.join(right, F.col(fact_key).try_cast(key_type) == right[dim_key], "inner")


def group_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Rows per key (NULL is a key of its own)."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def group_max_distinct(df: DataFrame, key: str, col: str, max_name: str = "max",
                       distinct_name: str = "n_distinct") -> DataFrame:
    """Maximum and exact number of distinct values per key."""
    return df.groupBy(key).agg(F.max(col).alias(max_name),
                               F.count_distinct(col).alias(distinct_name))


def group_concat(df: DataFrame, key: str, label, name: str = "labels",
                 partitions: int | None = None) -> DataFrame:
    """Concatenate per key its labels sorted by code point, with no separator.

    Equal labels are counted before the shuffle. The distinct ones are
    range-partitioned by ``(key, label)``, each partition joins its sorted run
    per key, and the final step joins these partial strings in partition order.
    The result is one row per key, so one task writes each key's whole text.
    """
    labeled = (df.select(F.col(key).alias("__key"), label.alias("__label"))
               .groupBy("__key", "__label").agg(F.count(F.lit(1)).cast("int").alias("__n")))
    spark = labeled.sparkSession
    n = partitions or max(spark.sparkContext.defaultParallelism,
                          int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (labeled.repartitionByRange(n, "__key", "__label")
              .withColumn("__part", F.spark_partition_id()))
    partial = ranged.groupBy("__key", "__part").agg(
        F.array_sort(F.collect_list(F.struct("__label", "__n"))).alias("__run"))
    partial = partial.withColumn("__chunk", F.array_join(F.transform(
        "__run", lambda x: F.call_function("repeat", x["__label"], x["__n"])), ""))
    chunks = F.array_sort(F.collect_list(F.struct("__part", "__chunk")))
    return partial.groupBy(F.col("__key").alias(key)).agg(
        F.array_join(F.transform(chunks, lambda x: x["__chunk"]), "").alias(name))


def limit_rows(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """First ``n`` rows, in no set order unless ``order_by`` is given."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
