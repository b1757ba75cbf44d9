"""Reading the speech tables from a data folder.

A data folder holds one Parquet table per name: ``speeches``,
``speech_sample``, ``stopwords`` and ``topic_terms``. Reads name only the
columns a job uses, so Parquet prunes the rest; ``speech`` (the raw
transcript) is by far the widest column and is read only by jobs that need it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SPEECH_COLUMNS = [
    "speech_id",
    "member_name",
    "sitting_date",
    "parliamentary_period",
    "parliamentary_session",
    "parliamentary_sitting",
    "political_party",
    "government",
    "member_region",
    "roles",
    "member_gender",
    "speech",
    "speech_processed",
    "loaded_at",
]

SPEECH_SCHEMA = T.StructType(
    [T.StructField("speech_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in SPEECH_COLUMNS[1:-1]]
    + [T.StructField("loaded_at", T.TimestampType())]
)

# The categorical columns the party classifier encodes, label last.
CATEGORICAL_COLUMNS = [
    "member_name",
    "sitting_date",
    "parliamentary_period",
    "parliamentary_session",
    "parliamentary_sitting",
    "government",
    "member_region",
    "roles",
    "member_gender",
    "political_party",
]


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def speeches(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The speech export, one row per exported row (repeats and revisions included)."""
    return read_table(spark, data_dir, "speeches", columns)


def distinct_versions(df: DataFrame) -> DataFrame:
    """One row per (speech_id, loaded_at): exact repeated rows collapse.

    Rows equal in those two columns are copies of each other, so any of them
    stands for the version.
    """
    return df.dropDuplicates(["speech_id", "loaded_at"])
