"""Who a member is and which party the member spoke for, over time."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from speechlens.functions.text import sitting_day
from speechlens.plans.ingest import SITTING_DAY_SQL
from speechlens.session import new_work_dir
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import speeches


@F.pandas_udf(StringType())
def _composed(names: pd.Series) -> pd.Series:
    return names.map(lambda name: unicodedata.normalize("NFC", name))


def member_spellings(rows: DataFrame) -> DataFrame:
    """``(member_name, member)``: every stored spelling and the one name it stands for.

    Spellings that differ only in white space or Unicode composition are one
    member. Only distinct spellings are normalised. Blank names stand for nobody.
    """
    spaced = F.regexp_replace(_composed("member_name"), r"\p{IsWhite_Space}+", " ")
    names = rows.select("member_name").where("member_name IS NOT NULL").distinct()
    return names.select("member_name", F.trim(spaced).alias("member")).where("member <> ''")


def with_members(rows: DataFrame) -> DataFrame:
    """Add ``member``, the one name that ``member_name`` stands for; null where it names nobody.

    The spellings are written beside the checkpoints of the session, so that
    Spark knows their size when it joins them.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, "member-spellings")
    member_spellings(rows).write.parquet(path)
    return rows.join(spark.read.parquet(path), "member_name", "left")


def _runs(rows: DataFrame, value: str, within: list[str], order: list[str], name: str) -> DataFrame:
    """Number the runs of equal ``value`` of each group in ``name``, from 1."""
    group = Window.partitionBy(*within).orderBy(*order)
    before = F.lag(value).over(group)
    starts = rows.withColumn("_starts", F.when(before == F.col(value), 0).otherwise(1))
    return starts.withColumn(name, F.sum("_starts").over(group).cast("int")).drop("_starts")


def member_party_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member's successive spells in one party, with first and last day and number of speeches.

    Speeches are first reduced to runs within a member's day and those are
    then joined across days, so no task sees more than one day's speeches or
    one row per day and run, however much a member speaks.
    """
    columns = ["speech_id", "loaded_at", "member_name", "sitting_date", "political_party"]
    rows = latest_versions(speeches(spark, data_dir, columns), columns)
    rows = (
        with_members(rows)
        .withColumn("day", sitting_day("sitting_date"))
        .where("member IS NOT NULL AND political_party IS NOT NULL AND day IS NOT NULL")
        .select("member", "day", "speech_id", "political_party")
    )
    in_day = _runs(rows, "political_party", ["member", "day"], ["speech_id"], "run")
    in_day = in_day.groupBy("member", "day", "run", "political_party").agg(F.count("*").alias("n"))
    spells = _runs(in_day, "political_party", ["member"], ["day", "run"], "spell")
    return (
        spells.groupBy("member", "spell", "political_party")
        .agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.sum("n").alias("speeches"))
        .select("member", "spell", "political_party", "first_day", "last_day", "speeches")
    )


# DuckDB expression for the one name that a stored spelling stands for.
MEMBER_SQL = (
    "trim(regexp_replace(nfc_normalize(member_name), "
    "'[\\s\\x{85}\\x{a0}\\x{2000}-\\x{200a}\\x{202f}\\x{3000}]+', ' ', 'g'))"
)

MEMBER_PARTY_HISTORY_SQL = f"""
WITH l AS (SELECT * FROM speeches QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY loaded_at DESC) = 1),
r AS (
  SELECT {MEMBER_SQL} AS member,
    {SITTING_DAY_SQL} AS day, speech_id, political_party
  FROM l WHERE political_party IS NOT NULL
),
s AS (
  SELECT *, row_number() OVER (PARTITION BY member ORDER BY day, speech_id)
    - row_number() OVER (PARTITION BY member, political_party ORDER BY day, speech_id) AS island
  FROM r WHERE member <> '' AND day IS NOT NULL
),
g AS (
  SELECT member, political_party, min(day) AS first_day, max(day) AS last_day, count(*) AS speeches,
    min((day, speech_id)) AS start
  FROM s GROUP BY member, political_party, island
)
SELECT member, row_number() OVER (PARTITION BY member ORDER BY start) AS spell, political_party, first_day, last_day, speeches FROM g
"""
