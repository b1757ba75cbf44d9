"""Corpus descriptions: years, counts, profiles, word counts and activity grids.

These are the inputs and sanity checks of the heavier analyses: how many
speeches, speakers and tokens each year holds, which member-party profiles
exist, how often each speaker or party uses each word, and the curated topic
dictionary applied to those counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.text import token_count, tokens
from speechlens.operators.relational import distinct_counts
from speechlens.operators.weights import slice_term_stats
from speechlens.plans.common import TOKENS_SQL, YEAR_SQL, speeches_with_year
from speechlens.sources.tables import distinct_versions, read_table


def speech_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year of each speech version and its side of the 2009 pivot."""
    df = speeches_with_year(spark, data_dir, ["speech_id", "loaded_at"])
    return distinct_versions(df).select("speech_id", "loaded_at", "year", "period")


def corpus_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct speeches, distinct members and tokens per year (null year included)."""
    df = speeches_with_year(spark, data_dir, ["speech_id", "member_name", "speech_processed"])
    totals = df.groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(token_count("speech_processed")).cast("long").alias("tokens"),
    )
    speeches_per_year = distinct_counts(df, ["year"], "speech_id", "speeches").withColumnRenamed("year", "_ys")
    members_per_year = distinct_counts(df, ["year"], "member_name", "members").withColumnRenamed("year", "_ym")
    # The null year is a group of its own, so the joins are null-safe.
    return (
        totals.join(speeches_per_year, F.col("year").eqNullSafe(F.col("_ys")), "left")
        .join(members_per_year, F.col("year").eqNullSafe(F.col("_ym")), "left")
        .select(
            "year",
            "rows",
            F.coalesce("speeches", F.lit(0)).cast("long").alias("speeches"),
            F.coalesce("members", F.lit(0)).cast("long").alias("members"),
            "tokens",
        )
    )


def member_party_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member-party profile's speeches, tokens, first and last year, and the
    member's number of parties, which exposes members who changed party."""
    df = speeches_with_year(spark, data_dir, ["member_name", "political_party", "speech_processed"]).where(
        F.col("member_name").isNotNull()
    )
    profiles = df.groupBy("member_name", "political_party").agg(
        F.count(F.lit(1)).alias("speeches"),
        F.sum(token_count("speech_processed")).cast("long").alias("tokens"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )
    parties = df.groupBy("member_name").agg(F.count_distinct("political_party").alias("parties"))
    return profiles.join(parties, "member_name").select(
        "member_name", "political_party", "speeches", "tokens", "first_year", "last_year", "parties"
    )


def member_year_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full member-by-year grid of speeches and tokens, zeros where a member was silent.

    The grid is built by giving every member the array of distinct years (a
    scalar subquery bounded by the calendar) and exploding it.
    """
    df = speeches_with_year(spark, data_dir, ["member_name", "speech_processed"])
    years = df.where(F.col("year").isNotNull()).select(F.sort_array(F.collect_set("year"))).scalar()
    members = df.where(F.col("member_name").isNotNull()).select("member_name").distinct()
    grid = members.select("member_name", F.explode(years).alias("year"))
    cells = (
        df.where(F.col("member_name").isNotNull() & F.col("year").isNotNull())
        .groupBy("member_name", "year")
        .agg(F.count(F.lit(1)).alias("speeches"), F.sum(token_count("speech_processed")).alias("tokens"))
    )
    return grid.join(cells, ["member_name", "year"], "left").select(
        "member_name",
        F.col("year").cast("int"),
        F.coalesce("speeches", F.lit(0)).cast("long").alias("speeches"),
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
    )


def members_both_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members who spoke both before and after the 2009 pivot, with their rows on each side."""
    df = speeches_with_year(spark, data_dir, ["member_name"]).where(
        F.col("member_name").isNotNull() & F.col("year").isNotNull()
    )
    counts = df.groupBy("member_name").agg(
        F.count(F.when(F.col("period") == "before", 1)).alias("before"),
        F.count(F.when(F.col("period") == "after", 1)).alias("after"),
    )
    return counts.where((F.col("before") > 0) & (F.col("after") > 0))


def term_trend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each term's yearly occurrences, share of the year's tokens, and speeches using it."""
    df = speeches_with_year(spark, data_dir, ["speech_processed"]).where(F.col("year").isNotNull())
    stats = slice_term_stats(df, ["year"])
    totals = stats.groupBy("year").agg(F.sum("tf").alias("_total"))
    return stats.join(totals, "year").select(
        "year",
        "term",
        F.col("tf").alias("occurrences"),
        (F.col("tf") / F.col("_total")).alias("share"),
        F.col("df").alias("speeches"),
    )


def _word_counts(df: DataFrame, entity: str) -> DataFrame:
    return (
        df.where(F.col(entity).isNotNull())
        .select(entity, F.explode(tokens("speech_processed")).alias("term"))
        .groupBy(entity, "term")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def member_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each member uses each word of the cleaned text."""
    df = speeches_with_year(spark, data_dir, ["member_name", "speech_processed"])
    return _word_counts(df, "member_name")


def party_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each party's speakers use each word of the cleaned text."""
    df = speeches_with_year(spark, data_dir, ["political_party", "speech_processed"])
    return _word_counts(df, "political_party")


def topic_usage(df: DataFrame, entity: str, topic_terms: DataFrame) -> DataFrame:
    """``(entity, topic, words)``: uses of each topic's listed terms by each entity.

    A term listed under two topics counts for each, a term listed twice in one
    topic counts twice, and unused topics give no row. Tokens are first cut
    down to the listed terms with a semi join, so only topic words are counted
    and shuffled.
    """
    listed = topic_terms.select("term").distinct()
    used = (
        df.where(F.col(entity).isNotNull())
        .select(entity, F.explode(tokens("speech_processed")).alias("term"))
        .join(listed, "term", "left_semi")
        .groupBy(entity, "term")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        used.join(topic_terms.select("topic", "term"), "term")
        .groupBy(entity, F.col("topic").cast("int").alias("topic"))
        .agg(F.sum("_n").cast("long").alias("words"))
        .where(F.col("words") > 0)
    )


def member_topic_usage_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each member uses the words of each topic of the curated dictionary."""
    df = speeches_with_year(spark, data_dir, ["member_name", "speech_processed"])
    return topic_usage(df, "member_name", read_table(spark, data_dir, "topic_terms"))


def party_topic_usage_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each party uses the words of each topic of the curated dictionary."""
    df = speeches_with_year(spark, data_dir, ["political_party", "speech_processed"])
    return topic_usage(df, "political_party", read_table(spark, data_dir, "topic_terms"))


SPEECH_YEARS_SQL = f"""
SELECT DISTINCT speech_id, loaded_at, year,
  CASE WHEN year < 2009 THEN 'before' WHEN year >= 2009 THEN 'after' END AS period
FROM (SELECT speech_id, loaded_at, {YEAR_SQL} AS year FROM speeches)
"""

CORPUS_COUNTS_SQL = f"""
SELECT year, count(*) AS rows, count(DISTINCT speech_id) AS speeches,
  count(DISTINCT member_name) AS members,
  CAST(sum(coalesce(len({TOKENS_SQL}), 0)) AS BIGINT) AS tokens
FROM (SELECT *, {YEAR_SQL} AS year FROM speeches)
GROUP BY year
"""

MEMBER_PARTY_PROFILES_SQL = f"""
WITH s AS (SELECT *, {YEAR_SQL} AS year FROM speeches WHERE member_name IS NOT NULL),
p AS (SELECT member_name, count(DISTINCT political_party) AS parties FROM s GROUP BY member_name)
SELECT member_name, political_party, count(*) AS speeches,
  CAST(sum(coalesce(len({TOKENS_SQL}), 0)) AS BIGINT) AS tokens,
  min(year) AS first_year, max(year) AS last_year, any_value(p.parties) AS parties
FROM s JOIN p USING (member_name)
GROUP BY member_name, political_party
"""

MEMBER_YEAR_ACTIVITY_SQL = f"""
WITH s AS (SELECT *, {YEAR_SQL} AS year FROM speeches),
m AS (SELECT DISTINCT member_name FROM s WHERE member_name IS NOT NULL),
y AS (SELECT DISTINCT year FROM s WHERE year IS NOT NULL),
c AS (SELECT member_name, year, count(*) AS speeches,
        sum(coalesce(len({TOKENS_SQL}), 0)) AS tokens
      FROM s WHERE member_name IS NOT NULL AND year IS NOT NULL GROUP BY member_name, year)
SELECT m.member_name, y.year, CAST(coalesce(c.speeches, 0) AS BIGINT) AS speeches,
  CAST(coalesce(c.tokens, 0) AS BIGINT) AS tokens
FROM m CROSS JOIN y LEFT JOIN c ON c.member_name = m.member_name AND c.year = y.year
"""

MEMBERS_BOTH_PERIODS_SQL = f"""
SELECT member_name, count(*) FILTER (WHERE year < 2009) AS before,
  count(*) FILTER (WHERE year >= 2009) AS after
FROM (SELECT member_name, {YEAR_SQL} AS year FROM speeches)
WHERE member_name IS NOT NULL AND year IS NOT NULL
GROUP BY member_name
HAVING before > 0 AND after > 0
"""

TERM_TREND_BY_YEAR_SQL = f"""
WITH s AS (SELECT row_number() OVER () AS rid, {YEAR_SQL} AS year, speech_processed FROM speeches),
t AS (SELECT rid, year, unnest({TOKENS_SQL}) AS term FROM s WHERE year IS NOT NULL),
tot AS (SELECT year, count(*) AS total FROM t GROUP BY year)
SELECT year, term, count(*) AS occurrences, count(*) / any_value(tot.total) AS share,
  count(DISTINCT rid) AS speeches
FROM t JOIN tot USING (year)
GROUP BY year, term
"""

MEMBER_WORD_COUNTS_SQL = f"""
SELECT member_name, term, count(*) AS count
FROM (SELECT member_name, unnest({TOKENS_SQL}) AS term FROM speeches WHERE member_name IS NOT NULL)
GROUP BY member_name, term
"""

PARTY_WORD_COUNTS_SQL = f"""
SELECT political_party, term, count(*) AS count
FROM (SELECT political_party, unnest({TOKENS_SQL}) AS term FROM speeches WHERE political_party IS NOT NULL)
GROUP BY political_party, term
"""


def _topic_usage_sql(entity: str) -> str:
    return f"""
WITH t AS (SELECT {entity}, unnest({TOKENS_SQL}) AS term FROM speeches WHERE {entity} IS NOT NULL)
SELECT {entity}, CAST(tt.topic AS INTEGER) AS topic, CAST(count(*) AS BIGINT) AS words
FROM t JOIN topic_terms tt USING (term)
GROUP BY {entity}, tt.topic
"""


MEMBER_TOPIC_USAGE_FIXED_SQL = _topic_usage_sql("member_name")
PARTY_TOPIC_USAGE_FIXED_SQL = _topic_usage_sql("political_party")
