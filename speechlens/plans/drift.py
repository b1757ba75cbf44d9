"""Language change over time: divergent years, drift across the 2009 pivot, keyword evolution.

A profile is the bag of words of an entity (member or party) over a year or a
period, weighted by TF-IDF with one vocabulary over all profiles of that kind.
Two profiles compare by the cosine of their weight vectors aligned by term.
Every comparison is between two profiles of the same entity, so the join work
is linear in the postings, and the fifty lowest similarities come from a
bounded top-k, not a sort of everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlens.operators.keywords import slice_tfidf_keywords
from speechlens.operators.relational import dense_index, top_k, top_k_per_group
from speechlens.operators.weights import cosine_for_pairs, document_tfidf
from speechlens.plans.common import TOKENS_SQL, YEAR_SQL, speeches_with_year

TOP_PAIRS = 50


def _entity_rows(spark: SparkSession, data_dir: str, entity: str, drop_null_member: bool = False) -> DataFrame:
    cols = sorted({entity, "speech_processed", "member_name"})
    df = speeches_with_year(spark, data_dir, cols).where(F.col(entity).isNotNull() & F.col("year").isNotNull())
    if drop_null_member:
        df = df.where(F.col("member_name").isNotNull())
    return df


def successive_year_similarity(rows: DataFrame, entity: str) -> DataFrame:
    """``(entity, year_a, year_b, similarity)`` for each entity's successive active years."""
    weights, _ = document_tfidf(rows, [entity, "year"])
    docs = rows.select(entity, "year").distinct()
    pairs = (
        docs.withColumn("year_b", F.lead("year").over(Window.partitionBy(entity).orderBy("year")))
        .where(F.col("year_b").isNotNull())
        .select(entity, F.col("year").alias("year_a"), "year_b")
    )
    return cosine_for_pairs(weights, pairs, [entity, "year"], [entity, "year_a"], [entity, "year_b"])


def divergent_entity_years(rows: DataFrame, entity: str, k: int = TOP_PAIRS) -> DataFrame:
    """The ``k`` successive-year transitions with the lowest cosine, nulls last."""
    sims = successive_year_similarity(rows, entity)
    order = [F.round("similarity", 9).asc_nulls_last(), F.col(entity).asc(), F.col("year_a").asc()]
    return top_k(sims, order, k).select(entity, "year_a", "year_b", "similarity")


def divergent_member_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 member transitions between successive active years whose language changed most."""
    return divergent_entity_years(_entity_rows(spark, data_dir, "member_name"), "member_name")


def divergent_party_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 party transitions between successive active years whose language changed most."""
    return divergent_entity_years(_entity_rows(spark, data_dir, "political_party"), "political_party")


def divergent_years_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member-year profiles paired by position across the two halves of their sorted list.

    Profile i of the first half meets profile ``h + i`` of the second, ``h``
    being half the number of profiles; the 50 lowest cosines are reported.
    """
    rows = _entity_rows(spark, data_dir, "member_name")
    weights, _ = document_tfidf(rows, ["member_name", "year"])
    indexed = dense_index(rows.select("member_name", "year").distinct(), ["member_name", "year"], "i")
    half = indexed.select(F.floor(F.count(F.lit(1)) / 2)).scalar()
    first = indexed.where(F.col("i") < half).select(
        "i", F.col("member_name").alias("member_a"), F.col("year").alias("year_a")
    )
    second = indexed.where((F.col("i") >= half) & (F.col("i") < 2 * half)).select(
        (F.col("i") - half).alias("i"), F.col("member_name").alias("member_b"), F.col("year").alias("year_b")
    )
    pairs = first.join(second, "i")
    sims = cosine_for_pairs(weights, pairs, ["member_name", "year"], ["member_a", "year_a"], ["member_b", "year_b"])
    order = [F.round("similarity", 9).asc_nulls_last(), F.col("i").asc()]
    return top_k(sims, order, TOP_PAIRS).select("member_a", "year_a", "member_b", "year_b", "similarity")


def language_drift(rows: DataFrame, entity: str, k: int = TOP_PAIRS) -> DataFrame:
    """``(entity, similarity)``: cosine of each entity's before and after profiles, lowest ``k``.

    One vocabulary and IDF serve all entity-period profiles, so the two
    vectors of an entity are aligned by term.
    """
    weights, _ = document_tfidf(rows, [entity, "period"])
    sides = rows.groupBy(entity).agg(
        F.max(F.col("period") == "before").alias("_b"), F.max(F.col("period") == "after").alias("_a")
    )
    pairs = sides.where(F.col("_b") & F.col("_a")).select(
        entity, F.lit("before").alias("period_a"), F.lit("after").alias("period_b")
    )
    sims = cosine_for_pairs(weights, pairs, [entity, "period"], [entity, "period_a"], [entity, "period_b"])
    order = [F.round("similarity", 9).asc_nulls_last(), F.col(entity).asc()]
    return top_k(sims, order, k).select(entity, "similarity")


def member_language_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 members whose language changed most across the 2009 pivot."""
    return language_drift(_entity_rows(spark, data_dir, "member_name"), "member_name")


def party_language_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 parties whose language changed most across the 2009 pivot (speaker-less rows left out)."""
    return language_drift(_entity_rows(spark, data_dir, "political_party", drop_null_member=True), "political_party")


def drift_terms(rows: DataFrame, entity: str, k: int = 10) -> DataFrame:
    """``(entity, rank, term, before, after, change)``: terms whose weight moved most across the pivot.

    Weights are those of :func:`language_drift` (one vocabulary and IDF over
    all entity-period profiles); a term missing on one side weighs 0 there.
    Only entities with a profile on both sides take part. Terms rank by the
    absolute change rounded to 9 decimals, descending, then term.
    """
    weights, _ = document_tfidf(rows, [entity, "period"])
    sides = rows.groupBy(entity).agg(
        F.max(F.col("period") == "before").alias("_b"), F.max(F.col("period") == "after").alias("_a")
    )
    both = sides.where(F.col("_b") & F.col("_a")).select(entity)
    per_term = (
        weights.join(both, entity, "left_semi")
        .groupBy(entity, "term")
        .agg(
            F.sum(F.when(F.col("period") == "before", F.col("weight")).otherwise(0.0)).alias("before"),
            F.sum(F.when(F.col("period") == "after", F.col("weight")).otherwise(0.0)).alias("after"),
        )
        .withColumn("change", F.col("after") - F.col("before"))
    )
    order = [F.round(F.abs("change"), 9).desc(), F.col("term").asc()]
    ranked = top_k_per_group(per_term, [entity], order, k)
    return ranked.select(entity, F.col("rank").cast("int"), "term", "before", "after", "change")


def member_drift_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each member on both sides of the 2009 pivot, the ten terms whose TF-IDF weight changed most."""
    return drift_terms(_entity_rows(spark, data_dir, "member_name"), "member_name")


def party_drift_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each party on both sides of the 2009 pivot, the ten terms whose TF-IDF weight changed most.

    Rows come from the same party-period profiles as ``party_language_drift``
    (speaker-less rows left out).
    """
    rows = _entity_rows(spark, data_dir, "political_party", drop_null_member=True)
    return drift_terms(rows, "political_party")


def keyword_evolution_tfidf(rows: DataFrame, divergent: DataFrame, entity: str, k: int = 10) -> DataFrame:
    """TF-IDF keywords of every (entity, year) cell spanned by a divergence result.

    Cells are every entity of ``divergent`` crossed with every year it names;
    ``divergent`` has at most 50 rows, so both key lists are tiny and are
    broadcast into semi joins that cut the speeches down to those cells.
    """
    entities = divergent.select(entity).distinct()
    years = divergent.select(F.col("year_a").alias("year")).union(divergent.select(F.col("year_b").alias("year"))).distinct()
    cells = rows.join(F.broadcast(entities), entity, "left_semi").join(F.broadcast(years), "year", "left_semi")
    return slice_tfidf_keywords(cells, [entity, "year"], k)


def member_keyword_evolution_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year TF-IDF keywords of the members with the most divergent years."""
    rows = _entity_rows(spark, data_dir, "member_name")
    return keyword_evolution_tfidf(rows, divergent_entity_years(rows, "member_name"), "member_name")


def party_keyword_evolution_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-by-year TF-IDF keywords of the parties with the most divergent years."""
    rows = _entity_rows(spark, data_dir, "political_party")
    return keyword_evolution_tfidf(rows, divergent_entity_years(rows, "political_party"), "political_party")


def _profile_weights_sql(entity: str, doc: str, extra_filter: str = "") -> str:
    """DuckDB CTEs: rows ``s``, documents ``(entity, doc)`` and their weights ``w``."""
    return f"""
s AS (SELECT *, CASE WHEN year < 2009 THEN 'before' WHEN year >= 2009 THEN 'after' END AS period
      FROM (SELECT *, {YEAR_SQL} AS year FROM speeches)
      WHERE {entity} IS NOT NULL AND year IS NOT NULL {extra_filter}),
docs AS (SELECT DISTINCT {entity}, {doc} FROM s),
n AS (SELECT count(*) AS n FROM docs),
p AS (SELECT {entity}, {doc}, term, count(*) AS tf
      FROM (SELECT {entity}, {doc}, unnest({TOKENS_SQL}) AS term FROM s) GROUP BY ALL),
st AS (SELECT term, sum(tf) AS tf, count(*) AS df FROM p GROUP BY term),
vocab AS (SELECT term, ln((n.n + 1)::DOUBLE / (df + 1)) AS idf FROM st, n
          WHERE df >= 3 ORDER BY tf DESC, term LIMIT 5000),
w AS (SELECT p.{entity}, p.{doc}, p.term, p.tf * vocab.idf AS weight FROM p JOIN vocab USING (term)),
nrm AS (SELECT {entity}, {doc}, sqrt(sum(weight * weight)) AS norm FROM w GROUP BY ALL)"""


def _cosine_sql(pairs: str, ea: str, da: str, eb: str, db: str, entity: str, doc: str) -> str:
    """DuckDB: cosine for each row of ``pairs`` naming docs (ea, da) and (eb, db)."""
    return f"""
SELECT pr.*,
  CASE WHEN na.norm > 0 AND nb.norm > 0 THEN coalesce((
    SELECT sum(wa.weight * wb.weight) FROM w wa JOIN w wb ON wa.term = wb.term
    WHERE wa.{entity} = pr.{ea} AND wa.{doc} = pr.{da} AND wb.{entity} = pr.{eb} AND wb.{doc} = pr.{db}
  ), 0) / (na.norm * nb.norm) END AS similarity
FROM {pairs} pr
LEFT JOIN nrm na ON na.{entity} = pr.{ea} AND na.{doc} = pr.{da}
LEFT JOIN nrm nb ON nb.{entity} = pr.{eb} AND nb.{doc} = pr.{db}"""


def _divergent_sql(entity: str) -> str:
    return f"""
WITH {_profile_weights_sql(entity, "year")},
pairs AS (SELECT {entity} AS ent, year AS year_a, lead(year) OVER (PARTITION BY {entity} ORDER BY year) AS year_b
          FROM docs QUALIFY year_b IS NOT NULL),
sims AS ({_cosine_sql("pairs", "ent", "year_a", "ent", "year_b", entity, "year")})
SELECT ent AS {entity}, year_a, year_b, similarity FROM sims
ORDER BY round(similarity, 9) ASC NULLS LAST, ent, year_a LIMIT 50"""


DIVERGENT_MEMBER_YEARS_SQL = _divergent_sql("member_name")
DIVERGENT_PARTY_YEARS_SQL = _divergent_sql("political_party")

DIVERGENT_YEARS_POSITIONAL_SQL = f"""
WITH {_profile_weights_sql("member_name", "year")},
idx AS (SELECT member_name, year, row_number() OVER (ORDER BY member_name, year) - 1 AS i FROM docs),
h AS (SELECT count(*) // 2 AS h FROM idx),
pairs AS (SELECT a.i, a.member_name AS member_a, a.year AS year_a, b.member_name AS member_b, b.year AS year_b
          FROM idx a, h, idx b WHERE a.i < h.h AND b.i = a.i + h.h),
sims AS ({_cosine_sql("pairs", "member_a", "year_a", "member_b", "year_b", "member_name", "year")})
SELECT member_a, year_a, member_b, year_b, similarity FROM sims
ORDER BY round(similarity, 9) ASC NULLS LAST, i LIMIT 50"""


def _drift_sql(entity: str, extra_filter: str = "") -> str:
    return f"""
WITH {_profile_weights_sql(entity, "period", extra_filter)},
pairs AS (SELECT {entity} AS ent, 'before' AS pa, 'after' AS pb FROM docs GROUP BY {entity}
          HAVING count(*) FILTER (WHERE period = 'before') > 0 AND count(*) FILTER (WHERE period = 'after') > 0),
sims AS ({_cosine_sql("pairs", "ent", "pa", "ent", "pb", entity, "period")})
SELECT ent AS {entity}, similarity FROM sims
ORDER BY round(similarity, 9) ASC NULLS LAST, ent LIMIT 50"""


MEMBER_LANGUAGE_DRIFT_SQL = _drift_sql("member_name")
PARTY_LANGUAGE_DRIFT_SQL = _drift_sql("political_party", "AND member_name IS NOT NULL")


def _evolution_sql(entity: str) -> str:
    from speechlens.plans.keywords import _keywords_sql

    slices = _keywords_sql([entity, "year"], "(n.n + 1)::DOUBLE / (d.df + 1)")
    return f"""
WITH dv AS ({_divergent_sql(entity)}),
kw AS ({slices})
SELECT kw.* FROM kw
WHERE {entity} IN (SELECT {entity} FROM dv)
  AND year IN (SELECT year_a FROM dv UNION SELECT year_b FROM dv)"""


MEMBER_KEYWORD_EVOLUTION_TFIDF_SQL = _evolution_sql("member_name")
PARTY_KEYWORD_EVOLUTION_TFIDF_SQL = _evolution_sql("political_party")

def _drift_terms_sql(entity: str, extra_filter: str = "") -> str:
    return f"""
WITH {_profile_weights_sql(entity, "period", extra_filter)},
both_sides AS (SELECT {entity} FROM docs GROUP BY {entity}
               HAVING count(*) FILTER (WHERE period = 'before') > 0 AND count(*) FILTER (WHERE period = 'after') > 0),
t AS (SELECT {entity}, term,
        sum(CASE WHEN period = 'before' THEN weight ELSE 0 END) AS before,
        sum(CASE WHEN period = 'after' THEN weight ELSE 0 END) AS after
      FROM w WHERE {entity} IN (SELECT {entity} FROM both_sides) GROUP BY {entity}, term),
rk AS (SELECT *, after - before AS change,
         row_number() OVER (PARTITION BY {entity} ORDER BY round(abs(after - before), 9) DESC, term) AS rank FROM t)
SELECT {entity}, CAST(rank AS INTEGER) AS rank, term, before, after, change FROM rk WHERE rank <= 10"""


MEMBER_DRIFT_TERMS_SQL = _drift_terms_sql("member_name")
PARTY_DRIFT_TERMS_SQL = _drift_terms_sql("political_party", "AND member_name IS NOT NULL")
