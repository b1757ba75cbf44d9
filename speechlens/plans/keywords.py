"""Keywords of parties, members and years by slice-local TF-IDF.

Each speech of a slice is a document; a term scores ``sum(tf * idf)`` over the
slice's speeches with ``idf = ln((N + 1) / (df + 1))`` local to the slice, and
the ten best terms of every slice are reported. The whole table is scored in
one grouped plan: there is no loop over parties, members or years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.operators.keywords import slice_tfidf_keywords
from speechlens.plans.common import TOKENS_SQL, YEAR_SQL, speeches_with_year
from speechlens.sources.ingest import ingest_speeches, read_clean, read_csv_export
from speechlens.sources.tables import SPEECH_COLUMNS, SPEECH_SCHEMA


def _slices(spark: SparkSession, data_dir: str, entity: str | None) -> DataFrame:
    cols = ["speech_processed"] + ([entity] if entity else [])
    df = speeches_with_year(spark, data_dir, cols).where(F.col("year").isNotNull())
    if entity:
        df = df.where(F.col(entity).isNotNull())
    return df


def party_year_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten TF-IDF keywords of each party in each year."""
    return slice_tfidf_keywords(_slices(spark, data_dir, "political_party"), ["political_party", "year"])


def member_year_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten TF-IDF keywords of each member in each year."""
    return slice_tfidf_keywords(_slices(spark, data_dir, "member_name"), ["member_name", "year"])


def year_keywords_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten TF-IDF keywords of each year over all its speeches."""
    return slice_tfidf_keywords(_slices(spark, data_dir, None), ["year"])


def party_keywords_from_export(
    spark: SparkSession, csv_path: str, out_dir: str, years: tuple[int, int] | None = None
) -> DataFrame:
    """Top ten TF-IDF keywords of each party in each year, from a headed CSV export.

    The export is first turned into a clean table by year below ``out_dir``,
    with quarantined rows and malformed records beside it; empty values count
    as missing. ``years`` (first, last) limits the report, and only those
    years' files are read for it.
    """
    rows, rejects = read_csv_export(spark, csv_path)
    rejects.write.parquet(f"{out_dir}/rejects")
    texts = {f.name for f in SPEECH_SCHEMA if f.dataType.typeName() == "string"}
    ingest_speeches(rows.select(*[F.nullif(c, F.lit("")).alias(c) if c in texts else c for c in SPEECH_COLUMNS]), out_dir)
    clean = read_clean(spark, out_dir).where("political_party IS NOT NULL")
    if years:
        clean = clean.where(F.col("year").between(*years))
    return slice_tfidf_keywords(clean, ["political_party", "year"])


def party_year_keywords_floor_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party-year keywords with the IDF ratio rounded down to a whole number.

    This keeps the behaviour of integer division inside the logarithm: a term
    in more than about half of a slice's speeches gets ratio 1 and scores 0.
    """
    return slice_tfidf_keywords(
        _slices(spark, data_dir, "political_party"), ["political_party", "year"], floor_ratio=True
    )


def _keywords_sql(keys: list[str], log_arg: str) -> str:
    k = ", ".join(keys)
    not_null = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    return f"""
WITH base AS (
  SELECT row_number() OVER () AS rid, * EXCLUDE (year_raw), year_raw AS year FROM (
    SELECT {", ".join(c for c in keys if c != "year")}{", " if len(keys) > 1 else ""}speech_processed, {YEAR_SQL} AS year_raw
    FROM speeches)
),
docs AS (SELECT * FROM base WHERE {not_null} AND speech_processed IS NOT NULL),
n AS (SELECT {k}, count(*) AS n FROM docs GROUP BY {k}),
tok AS (SELECT rid, {k}, unnest({TOKENS_SQL}) AS term FROM docs),
tf AS (SELECT rid, {k}, term, count(*) AS tf FROM tok GROUP BY rid, {k}, term),
dfc AS (SELECT {k}, term, count(*) AS df FROM tf GROUP BY {k}, term),
sc AS (
  SELECT {", ".join("t." + c for c in keys)}, t.term, sum(t.tf * ln({log_arg})) AS score
  FROM tf t JOIN dfc d USING ({k}, term) JOIN n USING ({k})
  GROUP BY {", ".join("t." + c for c in keys)}, t.term
),
rk AS (SELECT *, row_number() OVER (PARTITION BY {k} ORDER BY round(score, 9) DESC, term) AS rank FROM sc)
SELECT {k}, CAST(rank AS INTEGER) AS rank, term, score FROM rk WHERE rank <= 10
"""


_REAL_RATIO = "(n.n + 1)::DOUBLE / (d.df + 1)"
_FLOOR_RATIO = "floor((n.n + 1)::DOUBLE / (d.df + 1))"

PARTY_YEAR_KEYWORDS_TFIDF_SQL = _keywords_sql(["political_party", "year"], _REAL_RATIO)
MEMBER_YEAR_KEYWORDS_TFIDF_SQL = _keywords_sql(["member_name", "year"], _REAL_RATIO)
YEAR_KEYWORDS_TFIDF_SQL = _keywords_sql(["year"], _REAL_RATIO)
PARTY_YEAR_KEYWORDS_FLOOR_IDF_SQL = _keywords_sql(["political_party", "year"], _FLOOR_RATIO)
