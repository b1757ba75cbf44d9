"""Common phrases: word trigrams per speech, and the most frequent trigrams per member and per year.

Trigrams are formed within a single speech (none spans two speeches) from the
tokens of its cleaned text. Counting is a map-side combined aggregate on
(key, phrase), and the top ten per key come from a ranked window whose limit
runs before the shuffle, so a prolific speaker costs no more than the phrases
they use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.text import ngrams, tokens
from speechlens.operators.common_phrases import common_phrases as mined
from speechlens.operators.relational import top_k_per_group
from speechlens.operators.sketches import heavy_hitters
from speechlens.plans.common import TOKENS_SQL, YEAR_SQL, speeches_with_year
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import distinct_versions, speeches

TOP_PHRASES = 10


def phrase_counts(rows: DataFrame, key: str, n: int = 3) -> DataFrame:
    """``(key, phrase, count)``: occurrences of each n-gram per key, repeated rows counted."""
    return (
        rows.where(F.col(key).isNotNull())
        .select(key, F.explode(ngrams(tokens("speech_processed"), n)).alias("phrase"))
        .groupBy(key, "phrase")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def top_phrases(
    rows: DataFrame, key: str, k: int = TOP_PHRASES, denominator: str = "occurrences", n: int = 3
) -> DataFrame:
    """``(key, rank, phrase, count, frequency)``: the ``k`` commonest phrases of ``n`` words per key.

    ``frequency`` divides the count by the key's phrase occurrences, or with
    ``denominator='distinct'`` by its number of distinct phrases.
    """
    counts = phrase_counts(rows, key, n)
    if denominator == "distinct":
        totals = counts.groupBy(key).agg(F.count(F.lit(1)).alias("_total"))
    else:
        totals = counts.groupBy(key).agg(F.sum("count").alias("_total"))
    ranked = top_k_per_group(counts, [key], [F.desc("count"), F.asc("phrase")], k)
    return ranked.join(totals, key).select(
        key,
        F.col("rank").cast("int"),
        "phrase",
        F.col("count").cast("long"),
        (F.col("count") / F.col("_total")).alias("frequency"),
    )


def member_top_phrases(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Ten commonest phrases of ``n`` words of each member with their share of the member's phrases."""
    return top_phrases(speeches(spark, data_dir, ["member_name", "speech_processed"]), "member_name", n=n)


def common_phrases(spark: SparkSession, data_dir: str, least: int = 3, share: float = 0.001) -> DataFrame:
    """Common phrases of any length in the latest version of every speech.

    Phrases that only occur as part of a longer one are left out.
    """
    columns = ["speech_id", "loaded_at", "speech_processed"]
    rows = latest_versions(speeches(spark, data_dir, columns), columns)
    return mined(rows, "speech_id", "speech_processed", least, share).withColumnRenamed("documents", "speeches")


def member_top_phrases_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member trigrams with frequency over the member's number of distinct trigrams."""
    return top_phrases(speeches(spark, data_dir, ["member_name", "speech_processed"]), "member_name", denominator="distinct")


def year_top_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten commonest trigrams of each year with their share of the year's trigrams."""
    return top_phrases(speeches_with_year(spark, data_dir, ["speech_processed"]), "year")


def speech_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trigram of every speech version with its position."""
    versions = distinct_versions(speeches(spark, data_dir, ["speech_id", "loaded_at", "speech_processed"]))
    return versions.select(
        "speech_id", "loaded_at", F.posexplode(ngrams(tokens("speech_processed"), 3)).alias("position", "phrase")
    ).select("speech_id", "loaded_at", F.col("position").cast("int"), "phrase")


def approx_year_top_phrases(spark: SparkSession, data_dir: str, counters: int = 4000) -> DataFrame:
    """Ten commonest trigrams per year from bounded-memory Misra-Gries summaries.

    Each estimate undercounts by at most 2T / (counters + 1), T being the
    year's trigram occurrences, and no task holds more than a bounded number
    of phrases per year.
    """
    rows = speeches_with_year(spark, data_dir, ["speech_processed"]).where(F.col("year").isNotNull())
    grams = rows.select("year", F.explode(ngrams(tokens("speech_processed"), 3)).alias("phrase"))
    summary = heavy_hitters(grams, "year", "phrase", counters)
    ranked = top_k_per_group(summary, ["year"], [F.desc("estimate"), F.asc("phrase")], TOP_PHRASES)
    return ranked.select("year", F.col("rank").cast("int"), "phrase", F.col("estimate").cast("long"))


def _trigram_sql(key_expr: str, key: str, where: str) -> str:
    return f"""
WITH s AS (SELECT {key_expr} AS {key}, {TOKENS_SQL} AS t FROM speeches),
g AS (SELECT {key}, t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] AS phrase
      FROM (SELECT {key}, t, unnest(range(1, len(t) - 1)) AS i FROM s WHERE {where} AND len(t) >= 3)),
c AS (SELECT {key}, phrase, count(*) AS count FROM g GROUP BY ALL)"""


def _top_phrases_sql(key_expr: str, key: str, where: str, total: str) -> str:
    return f"""{_trigram_sql(key_expr, key, where)},
tot AS (SELECT {key}, {total} AS total FROM c GROUP BY {key}),
rk AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY count DESC, phrase) AS rank FROM c)
SELECT rk.{key}, CAST(rank AS INTEGER) AS rank, phrase, count, count / tot.total AS frequency
FROM rk JOIN tot USING ({key}) WHERE rank <= 10"""


MEMBER_TOP_PHRASES_SQL = _top_phrases_sql("member_name", "member_name", "member_name IS NOT NULL", "sum(count)")
MEMBER_TOP_PHRASES_DISTINCT_SQL = _top_phrases_sql("member_name", "member_name", "member_name IS NOT NULL", "count(*)")
YEAR_TOP_PHRASES_SQL = _top_phrases_sql(YEAR_SQL, "year", "year IS NOT NULL", "sum(count)")

SPEECH_TRIGRAMS_SQL = f"""
WITH v AS (SELECT DISTINCT ON (speech_id, loaded_at) speech_id, loaded_at, {TOKENS_SQL} AS t FROM speeches)
SELECT speech_id, loaded_at, CAST(i - 1 AS INTEGER) AS position, t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] AS phrase
FROM (SELECT speech_id, loaded_at, t, unnest(range(1, len(t) - 1)) AS i FROM v WHERE len(t) >= 3)"""
