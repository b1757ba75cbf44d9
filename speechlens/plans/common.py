"""Shared inputs of the analyses: the speech table with its derived columns.

The SQL fragments below restate the same derivations for DuckDB, so that the
reference SQL of each analysis can be checked against the Spark job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechlens.functions.text import period_of, year_of
from speechlens.sources.tables import speeches


def speeches_with_year(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """The speech export with ``year`` and ``period`` added, reading only ``columns``."""
    needed = sorted(set(columns) | {"sitting_date"})
    df = speeches(spark, data_dir, needed)
    df = df.withColumn("year", year_of("sitting_date"))
    return df.withColumn("period", period_of("year"))


# DuckDB expression for the year of a sitting (third '/' field as an integer).
YEAR_SQL = (
    "CASE WHEN regexp_full_match(string_split(sitting_date, '/')[3], '\\s*[+-]?[0-9]+\\s*') "
    "THEN TRY_CAST(regexp_replace(string_split(sitting_date, '/')[3], '\\s', '', 'g') AS INTEGER) END"
)

# DuckDB expression for the tokens of the cleaned text.
TOKENS_SQL = "list_filter(string_split(lower(speech_processed), ' '), lambda x: x <> '')"
