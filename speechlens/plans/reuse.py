"""Passages that members took over from earlier speeches of others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlens.functions.text import sitting_day, tokens
from speechlens.operators.relational import top_k_per_group
from speechlens.plans.common import TOKENS_SQL
from speechlens.plans.ingest import SITTING_DAY_SQL
from speechlens.plans.members import MEMBER_SQL, with_members
from speechlens.session import materialize
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import speeches

PASSAGE_WORDS = 10


def _windows(t: Column, n: int) -> Column:
    """A 128-bit key of every ``n`` consecutive tokens, in order; none for shorter texts."""
    first = F.sequence(F.lit(1), F.size(t) - n + 1)

    def key(i: Column) -> Column:
        words = F.slice(t, i, n)
        return F.struct(F.xxhash64(words).alias("a"), F.xxhash64(F.lit(n), words).alias("b"))

    return F.when(F.size(t) >= n, F.transform(first, key))


def shared_passages(docs: DataFrame, n: int = PASSAGE_WORDS) -> DataFrame:
    """``(id, start, length, source)``: runs of tokens that an earlier document of another author holds.

    ``docs`` has ``id``, ``author``, ``day`` and the array ``tokens``; documents
    are ordered by day, then id. A token is taken over if ``n`` consecutive
    tokens around it also stand in an earlier document of another author. ``start`` counts
    from 0. ``source`` holds ``id`` and ``author`` of the earliest such document
    with the run's first ``n`` tokens.

    Only keys of the windows are shuffled. Of each key, the first place of two
    authors is enough: whoever is not the first author takes it from them, and
    the first author can only take it from the second.
    """
    place = F.struct("day", "id", "author")
    found = docs.select("id", "author", "day", F.posexplode(_windows(F.col("tokens"), n)).alias("at", "key"))
    by_author = found.groupBy("key", "author").agg(F.min(place).alias("place"))
    two = top_k_per_group(by_author, ["key"], [F.asc("place")], 2)
    firsts = two.groupBy("key").agg(F.min("place").alias("one"), F.max("place").alias("two")).where("one <> two")
    source = F.when(F.col("one.author") != F.col("author"), F.col("one")).otherwise(F.col("two"))
    taken = found.join(firsts, "key").select("id", "at", place.alias("own"), source.alias("source")).where("source < own")
    in_document = Window.partitionBy("id").orderBy("at")
    starts = F.when(F.col("at") - F.lag("at").over(in_document) <= n, 0).otherwise(1)
    runs = taken.withColumn("starts", starts).withColumn("run", F.sum("starts").over(in_document))
    return runs.groupBy("id", "run").agg(
        F.min("at").alias("start"),
        (F.max("at") - F.min("at") + n).alias("length"),
        F.min_by(F.struct("source.id", "source.author"), "at").alias("source"),
    ).drop("run")


def reused_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The passages of each speech that another member had already spoken, with who said them first."""
    columns = ["speech_id", "loaded_at", "member_name", "sitting_date", "speech_processed"]
    rows = with_members(materialize(latest_versions(speeches(spark, data_dir, columns), columns)))
    docs = rows.select(
        F.col("speech_id").alias("id"),
        F.col("member").alias("author"),
        sitting_day("sitting_date").alias("day"),
        tokens("speech_processed").alias("tokens"),
    ).where("author IS NOT NULL AND day IS NOT NULL")
    return (
        shared_passages(docs)
        .join(docs, "id")
        .select(
            F.col("id").alias("speech_id"),
            F.col("author").alias("member"),
            "start",
            "length",
            F.array_join(F.slice("tokens", F.col("start") + 1, F.col("length")), " ").alias("passage"),
            F.col("source.id").alias("source_id"),
            F.col("source.author").alias("source_member"),
        )
    )


REUSED_PASSAGES_SQL = f"""
WITH l AS (SELECT * FROM speeches QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY loaded_at DESC) = 1),
d AS (
  SELECT speech_id, {MEMBER_SQL} AS member, {SITTING_DAY_SQL} AS day, {TOKENS_SQL} AS t FROM l
  WHERE {MEMBER_SQL} <> '' AND {SITTING_DAY_SQL} IS NOT NULL
),
i AS (SELECT *, unnest(range(len(t) - {PASSAGE_WORDS - 1})) AS p FROM d WHERE len(t) >= {PASSAGE_WORDS}),
g AS (SELECT speech_id, member, day, p, array_to_string(t[p + 1 : p + {PASSAGE_WORDS}], ' ') AS g FROM i),
m AS (
  SELECT a.speech_id, a.p, min((b.day, b.speech_id, b.member)) AS source
  FROM g a JOIN g b ON a.g = b.g AND a.member <> b.member AND (b.day, b.speech_id) < (a.day, a.speech_id)
  GROUP BY ALL
),
w AS (SELECT DISTINCT speech_id, unnest(range(p, p + {PASSAGE_WORDS})) AS w FROM m),
r AS (SELECT speech_id, w, w - row_number() OVER (PARTITION BY speech_id ORDER BY w) AS run FROM w),
s AS (SELECT speech_id, min(w) AS start, count(*) AS length FROM r GROUP BY speech_id, run)
SELECT speech_id, member, start::INTEGER AS start, length::INTEGER AS length,
  array_to_string(t[start + 1 : start + length], ' ') AS passage, source[2] AS source_id, source[3] AS source_member
FROM s JOIN d USING (speech_id) JOIN m ON m.speech_id = s.speech_id AND m.p = s.start
"""
