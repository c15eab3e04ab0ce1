"""City population tables, wide to long and long to wide."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martflow.operators.reshape import pivot_first, unpivot
from martflow.session import configure, table_path

YEAR_PREFIX = "pop_"


def city_years_long(wide: DataFrame) -> DataFrame:
    """One row per city and ``pop_<year>`` column: ``city, year, pop`` (NULL cells kept)."""
    return unpivot(wide, ["city"], "year", "pop", strip_prefix=YEAR_PREFIX)


def city_years_wide(long: DataFrame) -> DataFrame:
    """Back to one ``pop_<year>`` column per year, taking the one value per cell."""
    years = sorted(r[0] for r in long.select("year").distinct().collect())
    wide = long.groupBy("city").pivot("year", years).agg(F.first("pop"))
    return wide.select("city", *[F.col(f"`{y}`").alias(f"{YEAR_PREFIX}{y}") for y in years])


def earliest_reports_wide(reports: DataFrame) -> DataFrame:
    """One row per city, one column per reported year: the earliest report's pop.

    Among reports tied at the earliest time the smallest non-NULL pop wins.
    The year list is discovered with one small distinct aggregate.
    """
    years = sorted(r[0] for r in reports.select("year").distinct().collect())
    return pivot_first(reports, "city", "year", "pop", years,
                       order_by=[F.col("reported_at")])


def unpivot_city_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide city population table as ``city, year, pop`` rows."""
    configure(spark)
    return city_years_long(spark.read.parquet(table_path(tables_dir, "city_population")))


def pivot_population_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population reports pivoted to one column per year, earliest report per cell."""
    configure(spark)
    return earliest_reports_wide(spark.read.parquet(table_path(tables_dir, "population_reports")))


UNPIVOT_SQL = " UNION ALL ".join(
    f"SELECT city, '{y}' AS year, pop_{y} AS pop FROM city_population"
    for y in ("2010", "2015", "2020", "2025"))

_YEARS = ("2010", "2015", "2020", "2025", "2030")
PIVOT_FIRST_SQL = f"""
WITH c AS (SELECT city, year, first(pop ORDER BY reported_at, pop NULLS LAST) AS pop
           FROM population_reports GROUP BY city, year)
SELECT city, {", ".join(f"max(pop) FILTER (WHERE year = '{y}') AS \"{y}\"" for y in _YEARS)}
FROM c GROUP BY city
"""
