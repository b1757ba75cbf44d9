"""Hand-computed results on a six-row table, operator by operator."""

import math

import pytest
from pyspark.sql import functions as F

from speechlens.functions.text import period_of, year_of
from speechlens.operators.similarity import euclidean_join, jaccard_join
from speechlens.operators.weights import cosine_for_pairs, fit_vocabulary, slice_term_stats, smoothed_idf
from speechlens.plans.corpus import topic_usage
from speechlens.plans.phrases import top_phrases

# Made-up speeches for the test.
ROWS = [
    (1, "ann", "red", "10/03/2008", "tax cut tax law"),
    (2, "ann", "red", "11/05/2010", "debt tax debt law"),
    (3, "bob", "blue", "12/03/2008", "tax law farm"),
    (4, "bob", "blue", "13/06/2009", "debt cut tax law"),
    (5, "cy", "red", "14/07/2010", "debt debt farm"),
    (6, None, "blue", "2010", None),
]
SCHEMA = "speech_id long, member_name string, political_party string, sitting_date string, speech_processed string"


@pytest.fixture(scope="module")
def six(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def vocab(six):
    docs = six.where(F.col("speech_processed").isNotNull())
    n = docs.select(F.count(F.lit(1))).scalar()
    return fit_vocabulary(slice_term_stats(docs, []), n)


@pytest.fixture(scope="module")
def weights(six, vocab):
    toks = six.where(F.col("speech_processed").isNotNull()).select(
        F.col("speech_id").alias("doc"), F.explode(F.split("speech_processed", " ")).alias("term")
    )
    tf = toks.groupBy("doc", "term").count()
    return tf.join(vocab.select("term", "idf"), "term").select("doc", "term", (F.col("count") * F.col("idf")).alias("weight"))


def test_years_and_periods(six):
    rows = six.select("speech_id", year_of("sitting_date").alias("y")).withColumn("p", period_of("y")).orderBy("speech_id").collect()
    assert [r.y for r in rows] == [2008, 2010, 2008, 2009, 2010, None]
    assert [r.p for r in rows] == ["before", "after", "before", "after", "after", None]


def test_vocabulary_and_idf(vocab):
    rows = vocab.orderBy("term_index").collect()
    assert [(r.term, r.tf, r.df) for r in rows] == [("debt", 5, 3), ("tax", 5, 4), ("law", 4, 4)]
    idf = {r.term: r.idf for r in rows}
    assert idf["debt"] == pytest.approx(0.405465, abs=1e-6)
    assert idf["tax"] == pytest.approx(0.182322, abs=1e-6)
    assert idf["law"] == pytest.approx(0.182322, abs=1e-6)


def test_floor_idf(spark):
    df = spark.createDataFrame([(5, 3), (5, 2)], "n long, df long")
    got = [r.v for r in df.select(smoothed_idf(F.col("n"), F.col("df"), floor_ratio=True).alias("v")).collect()]
    assert got[0] == 0.0
    assert got[1] == pytest.approx(math.log(2), abs=1e-9)


def test_cosine(spark, weights):
    pairs = spark.createDataFrame([(2, 4), (1, 5)], "a long, b long")
    got = {(r.a, r.b): r.similarity for r in cosine_for_pairs(weights, pairs, ["doc"], ["a"], ["b"]).collect()}
    assert got[(2, 4)] == pytest.approx(0.966759, abs=1e-6)
    assert got[(1, 5)] == 0.0


def test_jaccard_join(weights):
    sets = weights.where(F.col("weight") > 0).select("doc", "term")
    got = {(r.doc_a, r.doc_b): 1 - r.similarity for r in jaccard_join(sets, 0.9).collect()}
    assert got == {(1, 3): 0.0, (2, 4): 0.0}


def test_euclidean_join(six, weights, vocab):
    docs = six.where(F.col("speech_processed").isNotNull()).select(F.col("speech_id").alias("doc"))
    got = {(r.doc_a, r.doc_b): r.distance for r in euclidean_join(weights, docs, vocab, 0.2).collect()}
    assert set(got) == {(1, 3)}
    assert got[(1, 3)] == pytest.approx(0.182322, abs=1e-6)


def test_trigrams_stay_within_speeches(six):
    got = top_phrases(six, "member_name").where(F.col("member_name") == "ann").collect()
    assert sorted(r.phrase for r in got) == ["cut tax law", "debt tax debt", "tax cut tax", "tax debt law"]
    assert all(r.frequency == 0.25 for r in got)


def test_topic_usage(spark, six):
    terms = spark.createDataFrame([(0, "tax"), (0, "law"), (1, "debt"), (1, "tax")], "topic int, term string")
    got = {(r.member_name, r.topic): r.words for r in topic_usage(six, "member_name", terms).collect()}
    assert got == {("ann", 0): 5, ("ann", 1): 5, ("bob", 0): 4, ("bob", 1): 3, ("cy", 1): 2}
