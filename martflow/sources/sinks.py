"""Writers and catalog registration for published and staged data.

Published marts are replaced one day at a time: each day has its own
directory, which is overwritten on its own and then registered as the table
partition at that location. Overwriting a table root with ``partitionBy``
would, under Spark's default static overwrite mode, erase every other day.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def rebalanced(df: DataFrame, *cols: str) -> DataFrame:
    """Ask adaptive execution to pack rows by ``cols`` into advisory-size output partitions.

    A filtered result written per day would otherwise leave one small file per
    input task and day; rebalancing gathers each day into few, full files and
    splits a large day over several tasks instead of funnelling it into one.
    """
    return df.hint("rebalance", *cols)


def write_orc(df: DataFrame, path: str) -> None:
    """Replace the directory with ORC files."""
    df.write.mode("overwrite").orc(path)


def _files(spark: SparkSession, folder: str) -> set[str]:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return {str(f.getPath()) for f in store.listStatus(path)} if store.exists(path) else set()


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether the path is a file or a folder with anything in it."""
    return bool(_files(spark, path))


def replace_days(rows: DataFrame, root: str, days: list[str], day_col: str = "base_dt") -> None:
    """Write ``rows`` as ORC, one directory per day, replacing exactly the given days.

    The new rows are written first, which replaces the days that have any; if that
    fails, the old rows are still there. Then the given days whose files have not
    changed, and so got no rows, are emptied, whoever wrote those files. Other days
    are not touched.
    """
    spark = rows.sparkSession
    folders = [f"{root.rstrip('/')}/{day_col}={day}" for day in days]
    before = {folder: _files(spark, folder) for folder in folders}
    (rebalanced(rows, day_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(day_col).orc(root))
    empty = spark.createDataFrame([], rows.drop(day_col).schema)
    for folder, files in before.items():
        if files and _files(spark, folder) == files:
            write_orc(empty, folder)


def write_csv(df: DataFrame, path: str) -> None:
    """Replace the directory with headerless CSV.

    Text values lose surrounding spaces (other white space such as tabs is
    kept) and NULL is written as empty, so empty text reads back as NULL.
    Quotes are doubled. Values may hold line breaks: read such files with
    ``multiLine``. They cannot be split, so no file gets more than a million rows.
    """
    trimmed = df.select(*[F.trim(F.col(f"`{f.name}`")).alias(f.name)
                          if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
                          for f in df.schema.fields])
    (trimmed.write.mode("overwrite").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("escape", '"').option("lineSep", "\n").option("maxRecordsPerFile", "1000000")
     .csv(path))


def write_parquet_new(df: DataFrame, path: str) -> None:
    """Write Parquet to a new target; an existing target is an error."""
    df.write.mode("errorifexists").parquet(path)


def stage_table(df: DataFrame, path: str, fmt: str = "orc") -> DataFrame:
    """Write an intermediate result durably and continue from the stored copy.

    This cuts the lineage: later stages, and retries after lost executors,
    start from the files rather than recomputing the raw parse.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).load(path)


def _ddl(schema: StructType, skip: set[str]) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields
                     if f.name not in skip)


def ensure_partitioned_table(spark: SparkSession, table: str, schema: StructType, location: str,
                             partition_col: str | list[str] = "base_dt", fmt: str = "orc",
                             partition_types: dict[str, str] | None = None) -> None:
    """Create the partitioned table over ``location`` if it does not exist.

    Partition columns are text unless ``partition_types`` says otherwise.
    """
    parts = [partition_col] if isinstance(partition_col, str) else list(partition_col)
    types = partition_types or {}
    cols = _ddl(schema, set(parts))
    part_ddl = ", ".join(f"`{p}` {types.get(p, 'string')}" for p in parts)
    part_names = ", ".join(f"`{p}`" for p in parts)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}, {part_ddl}) "
        f"USING {fmt} PARTITIONED BY ({part_names}) LOCATION {json.dumps(location)}"
    )


def register_partition(spark: SparkSession, table: str, value: str, location: str,
                       partition_col: str = "base_dt") -> None:
    """Idempotently register one partition at an explicit directory."""
    spark.sql(
        f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (`{partition_col}` = :value) "
        "LOCATION :location",
        args={"value": value, "location": location},
    )
    spark.catalog.refreshTable(table)


def register_partitions(spark: SparkSession, table: str, locations: dict[str, str],
                        partition_col: str = "base_dt") -> None:
    """Idempotently register many partitions, each at its own directory, in one statement."""
    if not locations:
        return
    specs, args = [], {}
    for i, (value, location) in enumerate(locations.items()):
        specs.append(f"PARTITION (`{partition_col}` = :v{i}) LOCATION :l{i}")
        args[f"v{i}"], args[f"l{i}"] = value, location
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(specs), args=args)
    spark.catalog.refreshTable(table)


def register_partition_specs(spark: SparkSession, table: str,
                             specs: list[tuple[dict[str, object], str]]) -> None:
    """Idempotently register partitions given as ``({column: value}, location)`` pairs."""
    if not specs:
        return
    clauses, args = [], {}
    for i, (spec, location) in enumerate(specs):
        parts = []
        for j, (col, value) in enumerate(spec.items()):
            parts.append(f"`{col}` = :v{i}_{j}")
            args[f"v{i}_{j}"] = value
        clauses.append(f"PARTITION ({', '.join(parts)}) LOCATION :l{i}")
        args[f"l{i}"] = location
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS " + " ".join(clauses), args=args)
    spark.catalog.refreshTable(table)
