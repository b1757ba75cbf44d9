"""Our column expressions and weights agree with the MLlib transformers they stand in for."""

import math

import pytest
from pyspark.ml.feature import IDF, CountVectorizerModel, NGram, RegexTokenizer
from pyspark.sql import functions as F

from speechlens.functions.text import ngrams, tokens
from speechlens.operators.topics import TfidfFeaturizer
from speechlens.plans.vectors import corpus_vocabulary
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def docs(spark):
    df = spark.read.parquet(f"{data_dir('sf0.01')}/speeches.parquet")
    return df.where(F.col("speech_processed").isNotNull()).select("speech_id", "loaded_at", "speech_processed")


def test_tokens_match_regex_tokenizer(docs):
    mllib = RegexTokenizer(inputCol="speech_processed", outputCol="ml", pattern=" ", gaps=True, toLowercase=True, minTokenLength=1)
    both = mllib.transform(docs).withColumn("ours", tokens("speech_processed"))
    assert both.where(F.col("ml") != F.col("ours")).count() == 0


def test_trigrams_match_ngram(docs):
    base = docs.withColumn("t", tokens("speech_processed"))
    both = NGram(n=3, inputCol="t", outputCol="ml").transform(base).withColumn("ours", ngrams(F.col("t"), 3))
    assert both.where(F.col("ml") != F.col("ours")).count() == 0


def test_counts_and_idf_match_mllib(spark, docs):
    vocab = corpus_vocabulary(docs)
    featurizer = TfidfFeaturizer.from_vocabulary(vocab)
    ours = {r.term: r.idf for r in vocab.collect()}
    base = docs.withColumn("t", tokens("speech_processed"))
    counted = CountVectorizerModel.from_vocabulary(featurizer.terms, inputCol="t", outputCol="tf").transform(base)
    model = IDF(inputCol="tf", outputCol="w").fit(counted)
    for term, value in zip(featurizer.terms, model.idf.toArray()):
        assert math.isclose(value, ours[term], rel_tol=1e-12, abs_tol=1e-12)
    weighted = featurizer.transform(docs).select("speech_id", "loaded_at", "features")
    mllib = model.transform(counted).select("speech_id", "loaded_at", "w")
    pairs = weighted.join(mllib, ["speech_id", "loaded_at"]).collect()
    for r in pairs:
        a, b = r.features.toArray(), r.w.toArray()
        assert max(abs(x - y) for x, y in zip(a, b)) < 1e-9
