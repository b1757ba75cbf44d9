"""What sets a part of the debates apart: a party from all others, a month from the year before.

Use of a term in two parts of the corpus is compared by the log-likelihood
ratio (Dunning, Computational Linguistics 19, 1993): how much likelier the
counts are if each part has a rate of its own than if both share one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlens.functions.text import ngrams, sitting_day, tokens
from speechlens.operators.relational import parts_by_size, top_k_per_group
from speechlens.plans.common import TOKENS_SQL
from speechlens.plans.ingest import SITTING_DAY_SQL
from speechlens.session import materialize
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import speeches

BASELINE_MONTHS = 12
PHRASE_CHARS = 4_000_000


def log_likelihood_ratio(a: Column, b: Column, c: Column, d: Column) -> Column:
    """Score of ``a`` occurrences among ``c`` against ``b`` among ``d``; null unless the first rate is higher."""
    share = (a + b) / (c + d)
    other = F.when(b > 0, b * F.ln(b / (d * share))).otherwise(0.0)
    return F.when((d > 0) & (a / c > b / d), 2 * (a * F.ln(a / (c * share)) + other))


def _latest(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    columns = ["speech_id", "loaded_at", column, "speech_processed"]
    return latest_versions(speeches(spark, data_dir, columns), columns).where(F.col(column).isNotNull())


def party_distinctive_phrases(spark: SparkSession, data_dir: str, lengths: Sequence[int] = (1, 2, 3), k: int = 10) -> DataFrame:
    """The ``k`` words and phrases of each length that a party uses most beyond all other parties' use."""
    grams = [F.struct(F.lit(n).alias("n"), ngrams("t", n).alias("phrases")) for n in lengths]
    # A text has more than ten times its size in phrases, so both are dealt out to as many tasks as the texts need.
    columns = ["speech_id", "loaded_at", "political_party", "speech_processed"]
    exported = speeches(spark, data_dir, columns)
    parts = parts_by_size(exported, "speech_processed", PHRASE_CHARS)
    latest = latest_versions(exported.repartition(parts, "speech_id"), columns).where("political_party IS NOT NULL")
    rows = latest.select("political_party", tokens("speech_processed").alias("t"))
    counts = (
        rows.select("political_party", F.inline(F.array(*grams)))
        .select("political_party", "n", F.explode("phrases").alias("phrase"))
        .repartition(parts, "n", "phrase")
        .groupBy("political_party", "n", "phrase")
        .agg(F.count("*").alias("count"))
    )
    # One row for each party and length: a text of s words has s - n + 1 phrases of n words.
    held = [F.struct(F.lit(n).alias("n"), F.greatest(F.size("t") - (n - 1), F.lit(0)).alias("held")) for n in lengths]
    sizes = rows.where("t IS NOT NULL").select("political_party", F.inline(F.array(*held)))
    sizes = sizes.groupBy("political_party", "n").agg(F.sum("held").alias("c"))
    sizes = sizes.withColumn("d", F.sum("c").over(Window.partitionBy("n")) - F.col("c"))
    used = F.sum("count").over(Window.partitionBy("n", "phrase"))
    scored = (
        counts.withColumn("other_count", used - F.col("count"))
        .join(F.broadcast(sizes), ["political_party", "n"])
        .withColumn("score", log_likelihood_ratio(*map(F.col, ("count", "other_count", "c", "d"))))
        .where("score IS NOT NULL")
    )
    ranked = top_k_per_group(scored, ["political_party", "n"], [F.round("score", 6).desc(), F.asc("phrase")], k)
    return ranked.select("political_party", "n", F.col("rank").cast("int"), "phrase", "count", "other_count", "score")


def monthly_term_surges(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` words of each month whose use rose most against the twelve calendar months before."""
    month = F.trunc(sitting_day("sitting_date"), "month")
    rows = _latest(spark, data_dir, "sitting_date").select(month.alias("month"), F.explode(tokens("speech_processed")).alias("term"))
    counts = materialize(rows.where("month IS NOT NULL").groupBy("month", "term").agg(F.count("*").alias("count")))
    number = F.year("month") * 12 + F.month("month")

    def before(*keys: str) -> Window:
        return Window.partitionBy(*keys).orderBy(number).rangeBetween(-BASELINE_MONTHS, -1)

    # One row for each month.
    sizes = counts.groupBy("month").agg(F.sum("count").alias("c"))
    sizes = sizes.withColumn("d", F.coalesce(F.sum("c").over(before()), F.lit(0)))
    scored = (
        counts.withColumn("baseline_count", F.coalesce(F.sum("count").over(before("term")), F.lit(0)))
        .join(sizes, "month")
        .withColumn("score", log_likelihood_ratio(*map(F.col, ("count", "baseline_count", "c", "d"))))
        .where("score IS NOT NULL")
    )
    ranked = top_k_per_group(scored, ["month"], [F.round("score", 6).desc(), F.asc("term")], k)
    return ranked.select("month", F.col("rank").cast("int"), "term", "count", "baseline_count", "score")


_LATEST_SQL = "SELECT * FROM speeches QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY loaded_at DESC) = 1"
_SCORE_SQL = (
    "2 * (a * ln(a / (c * (a + b) / (c + d))) + CASE WHEN b > 0 THEN b * ln(b / (d * (a + b) / (c + d))) ELSE 0 END)"
)

PARTY_DISTINCTIVE_PHRASES_SQL = f"""
WITH w AS (
  SELECT speech_id, political_party, unnest({TOKENS_SQL}) AS a, generate_subscripts({TOKENS_SQL}, 1) AS i
  FROM ({_LATEST_SQL}) WHERE political_party IS NOT NULL
),
x AS (
  SELECT *, lead(a) OVER s AS b, lead(a, 2) OVER s AS c FROM w WINDOW s AS (PARTITION BY speech_id ORDER BY i)
),
g AS (
  SELECT political_party, 1 AS n, a AS phrase FROM x
  UNION ALL SELECT political_party, 2, a || ' ' || b FROM x WHERE b IS NOT NULL
  UNION ALL SELECT political_party, 3, a || ' ' || b || ' ' || c FROM x WHERE c IS NOT NULL
),
k AS (SELECT political_party, n, phrase, count(*)::DOUBLE AS a FROM g GROUP BY ALL),
s AS (
  SELECT *, sum(a) OVER (PARTITION BY n, phrase) - a AS b, sum(a) OVER (PARTITION BY n, political_party) AS c,
    sum(a) OVER (PARTITION BY n) - c AS d
  FROM k
),
r AS (SELECT *, {_SCORE_SQL} AS score FROM s WHERE d > 0 AND a / c > b / d)
SELECT political_party, n, row_number() OVER (PARTITION BY political_party, n ORDER BY round(score, 6) DESC, phrase) AS rank,
  phrase, a::BIGINT AS count, b::BIGINT AS other_count, score
FROM r QUALIFY rank <= 10
"""

MONTHLY_TERM_SURGES_SQL = f"""
WITH t AS (
  SELECT date_trunc('month', {SITTING_DAY_SQL})::DATE AS month, unnest({TOKENS_SQL}) AS term FROM ({_LATEST_SQL})
),
k AS (SELECT month, term, count(*)::DOUBLE AS a FROM t WHERE month IS NOT NULL GROUP BY ALL),
m AS (SELECT month, sum(a) AS c FROM k GROUP BY month),
md AS (
  SELECT m.month, m.c, sum(o.c) AS d
  FROM m JOIN m o ON o.month < m.month AND o.month >= m.month - INTERVAL 12 MONTH GROUP BY ALL
),
s AS (
  SELECT k.month, k.term, k.a, coalesce(sum(o.a), 0) AS b
  FROM k LEFT JOIN k o ON o.term = k.term AND o.month < k.month AND o.month >= k.month - INTERVAL 12 MONTH GROUP BY ALL
),
r AS (SELECT s.*, c, d, {_SCORE_SQL} AS score FROM s JOIN md USING (month) WHERE a / c > b / d)
SELECT month, row_number() OVER (PARTITION BY month ORDER BY round(score, 6) DESC, term) AS rank, term,
  a::BIGINT AS count, b::BIGINT AS baseline_count, score
FROM r QUALIFY rank <= 10
"""
