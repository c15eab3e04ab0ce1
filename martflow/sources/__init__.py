"""Readers, writers and partition registration."""

from martflow.sources.files import (
    LAYOUTS,
    day_path,
    parse_day,
    parse_tsv,
    parse_tsv_lines,
    tsv_options,
    read_libsvm,
    read_libsvm_entries,
    read_text_lines,
    read_tsv,
    tsv_schema,
)
from martflow.sources.sinks import (
    ensure_partitioned_table,
    register_partition,
    register_partitions,
    stage_table,
    write_csv,
    write_orc,
    write_parquet_new,
)

__all__ = [
    "LAYOUTS",
    "day_path",
    "ensure_partitioned_table",
    "parse_day",
    "parse_tsv",
    "parse_tsv_lines",
    "tsv_options",
    "read_libsvm",
    "read_libsvm_entries",
    "read_text_lines",
    "read_tsv",
    "register_partition",
    "register_partitions",
    "stage_table",
    "tsv_schema",
    "write_csv",
    "write_orc",
    "write_parquet_new",
]
