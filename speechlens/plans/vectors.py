"""Vectorisation jobs: row index, postings, vocabulary, TF-IDF vectors, category codes, split.

Postings (occurrences of each term in each speech version) are the base of
all weighting jobs; the vocabulary is the top 5,000 terms by total count among
terms in at least three documents, with smoothed IDF; member-party profiles
are documents made of all of a member's speeches under one party.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlens.operators.relational import dense_index
from speechlens.operators.weights import (
    document_tfidf,
    fit_vocabulary,
    row_postings,
    slice_term_stats,
)
from speechlens.plans.common import TOKENS_SQL
from speechlens.session import new_work_dir
from speechlens.sources.tables import CATEGORICAL_COLUMNS, SPEECH_COLUMNS, distinct_versions, speeches

# Seed of the reproducible train/test assignment.
SPLIT_SEED = 5043
TEST_SHARE = 0.2


def dense_speech_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive index from 0 over distinct speech versions ordered by id, then load time."""
    versions = distinct_versions(speeches(spark, data_dir, ["speech_id", "loaded_at"]))
    return dense_index(versions, ["speech_id", "loaded_at"]).select("speech_id", "loaded_at", "row_index")


def build_postings(df: DataFrame, path: str) -> None:
    """Write ``(speech_id, loaded_at, term, tf)`` for the distinct versions in ``df`` as Parquet."""
    versions = distinct_versions(df.select("speech_id", "loaded_at", "speech_processed"))
    row_postings(versions, ["speech_id", "loaded_at"]).write.parquet(path)


def postings_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the postings table below the checkpoint folder and read it back."""
    path = new_work_dir(spark, "postings")
    build_postings(speeches(spark, data_dir), path)
    return spark.read.parquet(path).select("speech_id", "loaded_at", "term", F.col("tf").cast("long"))


def corpus_vocabulary(docs: DataFrame, size: int = 5000, min_df: int = 3) -> DataFrame:
    """Vocabulary over documents that are rows (repeats counted) with non-null text."""
    docs = docs.where(F.col("speech_processed").isNotNull())
    n_docs = docs.select(F.count(F.lit(1))).scalar()
    return fit_vocabulary(slice_term_stats(docs, []), n_docs, size, min_df)


def vocabulary_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus vocabulary with total count, document frequency and smoothed IDF."""
    return corpus_vocabulary(speeches(spark, data_dir, ["speech_processed"]))


def speech_tfidf_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unnormalised TF-IDF of each speech version's vocabulary terms."""
    df = speeches(spark, data_dir, ["speech_id", "loaded_at", "speech_processed"])
    vocab = corpus_vocabulary(df)
    postings = row_postings(distinct_versions(df), ["speech_id", "loaded_at"])
    return postings.join(F.broadcast(vocab.select("term", "idf")), "term").select(
        "speech_id", "loaded_at", "term", "tf", (F.col("tf") * F.col("idf")).alias("weight")
    )


def member_profile_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(member_name, political_party, term, tf, weight)`` of member-party profiles."""
    df = speeches(spark, data_dir, ["member_name", "political_party", "speech_processed"]).where(
        F.col("member_name").isNotNull()
    )
    weights, _ = document_tfidf(df, ["member_name", "political_party"])
    return weights


def member_profile_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF vectors of member-party profiles over the 5,000-term profile vocabulary."""
    return member_profile_weights(spark, data_dir)


def complete_rows(df: DataFrame) -> DataFrame:
    """Rows with a value in every column of the export."""
    return df.dropna(how="any", subset=SPEECH_COLUMNS)


def category_codes_of(df: DataFrame, columns: list[str] = CATEGORICAL_COLUMNS) -> DataFrame:
    """``(column_name, value, frequency, code)``: values coded by descending frequency, ties by value."""
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("p")
    ).select("p.column_name", "p.value")
    freq = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return freq.withColumn("code", (F.row_number().over(w) - 1).cast("int"))


def category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer codes of the ten categorical speech columns, as the classifier's encoders assign them."""
    return category_codes_of(complete_rows(speeches(spark, data_dir)))


# Fractional parts of the golden ratio and of the square root of two, to 18 digits.
GOLDEN_FRACTION = Decimal("0.618033988749894848")
ROOT_TWO_FRACTION = Decimal("0.414213562373095048")


def split_position(speech_id, seed: int = SPLIT_SEED):
    """A number in [0, 1) fixed by the speech id and the seed: ``frac(id * phi + frac(seed * sqrt 2))``.

    Successive multiples of the golden ratio spread as evenly as any sequence
    can, so any run of ids (and any large subset of them) sends very nearly
    the intended share to test, while the seed shifts the whole assignment.
    Decimal arithmetic keeps it exact and the same on every executor.
    """
    shifted = Decimal(seed) * ROOT_TWO_FRACTION
    offset = shifted - int(shifted)
    x = F.col(speech_id).cast("decimal(20,0)") * F.lit(GOLDEN_FRACTION) + F.lit(offset)
    return x - F.floor(x)


def split_of(speech_id: str = "speech_id", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """``'test'`` or ``'train'`` from the speech id and the seed alone."""
    return F.when(split_position(speech_id, seed) < F.lit(Decimal(str(test_share))), F.lit("test")).otherwise(
        F.lit("train")
    )


def train_test_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test for every speech id, four to one, fixed by the id and the seed; written as a table."""
    path = new_work_dir(spark, "assignment")
    ids = speeches(spark, data_dir, ["speech_id"]).distinct()
    ids.select("speech_id", split_of("speech_id").alias("split")).write.parquet(path)
    return spark.read.parquet(path)


DENSE_SPEECH_INDEX_SQL = """
SELECT speech_id, loaded_at, row_number() OVER (ORDER BY speech_id, loaded_at) - 1 AS row_index
FROM (SELECT DISTINCT speech_id, loaded_at FROM speeches)
"""

POSTINGS_BUILD_SQL = f"""
SELECT speech_id, loaded_at, term, count(*) AS tf
FROM (SELECT speech_id, loaded_at, unnest({TOKENS_SQL}) AS term
      FROM (SELECT DISTINCT ON (speech_id, loaded_at) * FROM speeches))
GROUP BY speech_id, loaded_at, term
"""

_VOCAB_CTE = f"""
docs AS (SELECT row_number() OVER () AS rid, * FROM speeches WHERE speech_processed IS NOT NULL),
n AS (SELECT count(*) AS n FROM docs),
tok AS (SELECT rid, unnest({TOKENS_SQL}) AS term FROM docs),
st AS (SELECT term, count(*) AS tf, count(DISTINCT rid) AS df FROM tok GROUP BY term),
vocab AS (
  SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_index, term, tf, df,
    ln((n.n + 1)::DOUBLE / (df + 1)) AS idf
  FROM st, n WHERE df >= 3 ORDER BY tf DESC, term LIMIT 5000
)"""

VOCABULARY_FIT_SQL = f"""
WITH {_VOCAB_CTE}
SELECT term_index, term, tf, df, idf FROM vocab
"""

SPEECH_TFIDF_VECTORS_SQL = f"""
WITH {_VOCAB_CTE},
p AS (
  SELECT speech_id, loaded_at, term, count(*) AS tf
  FROM (SELECT speech_id, loaded_at, unnest({TOKENS_SQL}) AS term
        FROM (SELECT DISTINCT ON (speech_id, loaded_at) * FROM speeches))
  GROUP BY speech_id, loaded_at, term
)
SELECT p.speech_id, p.loaded_at, p.term, p.tf, p.tf * vocab.idf AS weight
FROM p JOIN vocab USING (term)
"""

MEMBER_PROFILE_TFIDF_SQL = f"""
WITH s AS (SELECT * FROM speeches WHERE member_name IS NOT NULL),
docs AS (SELECT DISTINCT member_name, political_party FROM s),
n AS (SELECT count(*) AS n FROM docs),
p AS (
  SELECT member_name, political_party, term, count(*) AS tf
  FROM (SELECT member_name, political_party, unnest({TOKENS_SQL}) AS term FROM s)
  GROUP BY member_name, political_party, term
),
st AS (SELECT term, sum(tf) AS tf, count(*) AS df FROM p GROUP BY term),
vocab AS (
  SELECT term, ln((n.n + 1)::DOUBLE / (df + 1)) AS idf
  FROM st, n WHERE df >= 3 ORDER BY tf DESC, term LIMIT 5000
)
SELECT p.member_name, p.political_party, p.term, p.tf, p.tf * vocab.idf AS weight
FROM p JOIN vocab USING (term)
"""

CATEGORY_CODES_SQL = """
WITH full_rows AS (
  SELECT * FROM speeches WHERE speech_id IS NOT NULL AND member_name IS NOT NULL AND sitting_date IS NOT NULL
    AND parliamentary_period IS NOT NULL AND parliamentary_session IS NOT NULL
    AND parliamentary_sitting IS NOT NULL AND political_party IS NOT NULL AND government IS NOT NULL
    AND member_region IS NOT NULL AND roles IS NOT NULL AND member_gender IS NOT NULL
    AND speech IS NOT NULL AND speech_processed IS NOT NULL AND loaded_at IS NOT NULL
),
pairs AS (
  UNPIVOT (SELECT member_name, sitting_date, parliamentary_period, parliamentary_session,
                  parliamentary_sitting, government, member_region, roles, member_gender, political_party
           FROM full_rows)
  ON member_name, sitting_date, parliamentary_period, parliamentary_session, parliamentary_sitting,
     government, member_region, roles, member_gender, political_party
  INTO NAME column_name VALUE value
),
freq AS (SELECT column_name, value, count(*) AS frequency FROM pairs GROUP BY column_name, value)
SELECT column_name, value, frequency,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS INTEGER) AS code
FROM freq
"""

TRAIN_TEST_ASSIGNMENT_SQL = """
WITH ids AS (SELECT DISTINCT speech_id FROM speeches),
pos AS (
  SELECT speech_id,
    CAST(speech_id AS DECIMAL(20, 0)) * 0.618033988749894848
      + (5043 * 0.414213562373095048 - floor(5043 * 0.414213562373095048)) AS x
  FROM ids
)
SELECT speech_id, CASE WHEN x - floor(x) < 0.2 THEN 'test' ELSE 'train' END AS split FROM pos
"""
