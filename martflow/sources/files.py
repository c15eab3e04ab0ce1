"""Readers for the raw inputs: headerless TSV logs, text lines, LIBSVM.

Raw logs are wide, headerless, tab-separated lines. They are read with an
explicit all-string positional schema (``_c0`` .. ``_cN``), so Spark never
runs a schema-inference pass, and the CSV reader prunes unused columns. The
same parser (univocity, through ``from_csv``) also parses lines already held
in a string column, so a table of raw lines and a folder of TSV files give
identical fields:

- a field opening with a double quote runs, tabs included, to the next double
  quote (quotes removed) or to the end of the line;
- empty fields are NULL; short lines are padded with NULL, long lines cut.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def tsv_schema(width: int) -> StructType:
    """Positional all-string schema ``_c0 .. _c{width-1}``."""
    return StructType([StructField(f"_c{i}", StringType(), True) for i in range(width)])


def tsv_options(quote: str = '"') -> dict[str, str]:
    """Reader options for headerless TSV with the quoting rule above."""
    return {
        "sep": "\t",
        "header": "false",
        "quote": quote,
        "mode": "PERMISSIVE",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def read_tsv(spark: SparkSession, paths: str | list[str], width: int, quote: str = '"') -> DataFrame:
    """Read headerless TSV files as ``width`` string columns.

    ``quote=''`` turns quote handling off, so a leading double quote is data.
    """
    reader = spark.read.schema(tsv_schema(width)).options(**tsv_options(quote))
    return reader.csv(paths)


def parse_tsv(line: Column | str, width: int, quote: str = '"') -> Column:
    """Parse a column of raw TSV lines into a struct of ``width`` string fields."""
    line = F.col(line) if isinstance(line, str) else line
    ddl = ", ".join(f"_c{i} string" for i in range(width))
    return F.from_csv(line, ddl, tsv_options(quote))


def parse_tsv_lines(df: DataFrame, line_col: str, width: int, keep: list[str] | None = None,
                    quote: str = '"') -> DataFrame:
    """Replace a raw-line column by its positional fields, keeping ``keep`` columns.

    The parse runs once per line: it is produced by a generator, so filters on
    the fields are applied to its output instead of being pushed below it with
    a second copy of the parse.
    """
    keep = keep or []
    return df.select(*keep, F.inline(F.array(parse_tsv(line_col, width, quote))))


# Day-folder layouts of the raw and curated stores. Tokens yyyy, MM and dd are
# replaced by the day; {name} placeholders come from keyword arguments.
LAYOUTS = {
    "poc/dt": "poc={poc}/dt=yyyyMMdd",
    "ymd/any/any": "yyyy/MM/dd/*/*",
    "ymd/channel": "yyyy/MM/dd/poc_fg_cd={channel}",
}


def day_path(root: str, layout: str, day: _dt.date, **keys: str) -> str:
    """Folder (or glob) holding one day of data under ``root``.

    ``layout`` is a key of :data:`LAYOUTS` or a pattern in the same style.
    """
    pattern = LAYOUTS.get(layout, layout)
    text = (pattern.replace("yyyy", f"{day.year:04d}").replace("MM", f"{day.month:02d}")
            .replace("dd", f"{day.day:02d}")).format(**keys)
    return f"{root.rstrip('/')}/{text}"


def parse_day(year: str | int, month: str | int, day: str | int) -> _dt.date:
    """The day given as three parts (``'2025', '06', '15'``), checked."""
    return _dt.date(int(year), int(month), int(day))


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per text line, in a ``value`` column."""
    return spark.read.text(paths)


def read_libsvm(spark: SparkSession, paths: str | list[str], num_features: int) -> DataFrame:
    """LIBSVM text as ``label double, features vector`` of a fixed size.

    File indices are 1-based; vector indices are 0-based. Lines are trimmed,
    and blank lines and ``#`` comments are skipped by Spark's reader.
    """
    return (spark.read.format("libsvm").option("numFeatures", str(num_features))
            .load(paths))


def read_libsvm_entries(spark: SparkSession, paths: str | list[str], num_features: int) -> DataFrame:
    """LIBSVM text as ``label double, indices array<int>, values array<double>``, as written.

    Explicit zeros stay. Indices count from 0; they must ascend and stay below
    ``num_features``, or the job fails. Blank lines and ``#`` comments are skipped.
    """
    pieces = F.filter(F.split("value", r"\s+"), lambda x: x != "")
    entries = (spark.read.text(paths).select(pieces.alias("p"))
               .where((F.size("p") > 0) & ~F.get("p", F.lit(0)).startswith("#"))
               .select(F.get("p", F.lit(0)).cast("double").alias("label"),
                       F.transform(F.slice("p", 2, F.size("p")), lambda x: F.split(x, ":")).alias("e"))
               .select("label", F.transform("e", lambda x: x[0].cast("int") - 1).alias("indices"),
                       F.transform("e", lambda x: x[1].cast("double")).alias("values")))
    ordered = F.col("indices") == F.array_sort(F.array_distinct("indices"))
    inside = F.forall("indices", lambda i: (i >= 0) & (i < num_features))
    return entries.withColumn("indices", F.when(ordered & inside, F.col("indices")).otherwise(
        F.raise_error(F.lit("LIBSVM indices must ascend within the number of features")).cast("array<int>")))
