"""Full-text search over the speeches with BM25 ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.text import tokens
from speechlens.operators.relational import top_k_per_group
from speechlens.plans.common import TOKENS_SQL
from speechlens.plans.text_prep import stop_word_array
from speechlens.session import materialize
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import read_table, speeches

# BM25's usual settings: how fast repeats of a term saturate, how much long speeches are held back.
SATURATION = 1.2
LENGTH_WEIGHT = 0.75


def search(docs: DataFrame, queries: DataFrame, id: str, query: str, text: str = "speech_processed", k: int = 10) -> DataFrame:
    """``(query, rank, id, score)``: the ``k`` documents most relevant to each query.

    ``queries`` has one row for each term of each query. All queries are
    answered in one pass: tokens that no query asks for are dropped by the
    join with the terms before anything is shuffled.
    """
    docs = docs.select(id, tokens(text).alias("_t"))
    return search_tokens(docs.select(id, F.size("_t").alias("len"), "_t"), queries, id, query, k)


def search_tokens(docs: DataFrame, queries: DataFrame, id: str, query: str, k: int = 10) -> DataFrame:
    """As :func:`search`, over documents of (``id``, ``len`` in tokens, array ``_t``).

    The array may lack tokens that no query asks for.
    """
    docs = docs.where("len > 0")
    asked = queries.select(query, "term").distinct()
    n, average = docs.agg(F.count("*"), F.avg("len")).first()
    hits = (
        docs.select(id, "len", F.explode("_t").alias("term"))
        .join(asked.select("term").distinct(), "term")
        .groupBy(id, "len", "term")
        .agg(F.count("*").alias("tf"))
    )
    hits = materialize(hits)
    df = hits.groupBy("term").agg(F.count("*").alias("df"))
    idf = F.ln(1 + (F.lit(n) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("len") / F.lit(average)
    gain = idf * (SATURATION + 1) * F.col("tf") / (F.col("tf") + SATURATION * length)
    scored = hits.join(df, "term").join(asked, "term").groupBy(query, id).agg(F.sum(gain).alias("score"))
    ranked = top_k_per_group(scored.where("score > 0"), [query], [F.round("score", 6).desc(), F.asc(id)], k)
    return ranked.select(query, F.col("rank").cast("int"), id, "score")


def speech_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten speeches most relevant to each topic of the curated dictionary.

    Texts are reduced to the dictionary's words as they are read, so choosing
    each speech's latest version moves and stores those words only.
    """
    columns = ["speech_id", "loaded_at", "member_name", "sitting_date"]
    topics = read_table(spark, data_dir, "topic_terms")
    # Counted first and refused if it is no curated list: the words travel with every task.
    words = stop_word_array(topics.select(F.col("term").alias("word")), fold=False)
    rows = speeches(spark, data_dir, [*columns, "speech_processed"]).withColumn("_all", tokens("speech_processed"))
    rows = rows.withColumn("len", F.size("_all")).withColumn("_words", words)
    rows = rows.withColumn("_t", F.filter("_all", lambda t: F.array_contains("_words", t)))
    docs = materialize(latest_versions(rows, [*columns, "len", "_t"]))
    found = search_tokens(docs, topics, "speech_id", "topic")
    return found.join(docs, "speech_id").select("topic", "rank", "speech_id", "member_name", "sitting_date", "score")


SPEECH_SEARCH_SQL = f"""
WITH l AS (SELECT * FROM speeches QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY loaded_at DESC) = 1),
t AS (SELECT speech_id, member_name, sitting_date, {TOKENS_SQL} AS t FROM l WHERE len({TOKENS_SQL}) > 0),
n AS (SELECT count(*) AS n, avg(len(t)) AS av FROM t),
p AS (SELECT speech_id, len, term, count(*) AS tf FROM (SELECT speech_id, len(t) AS len, unnest(t) AS term FROM t) GROUP BY ALL),
d AS (SELECT term, count(*) AS df FROM p GROUP BY term),
s AS (
  SELECT topic, speech_id, sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len / av))) AS score
  FROM p JOIN d USING (term) JOIN (SELECT DISTINCT topic, term FROM topic_terms) USING (term), n GROUP BY ALL
)
SELECT topic, row_number() OVER (PARTITION BY topic ORDER BY round(score, 6) DESC, speech_id) AS rank, speech_id,
  member_name, sitting_date, score
FROM s JOIN t USING (speech_id) WHERE score > 0 QUALIFY rank <= 10
"""
