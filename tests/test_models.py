"""Topic models and party classifiers: invariants, planted structure and held-out quality."""

import pytest
from pyspark.sql import functions as F

from speechlens.operators.topics import TfidfFeaturizer, describe_topics, fit_lda, topic_mixes
from speechlens.operators.weights import fit_vocabulary, slice_term_stats
from speechlens.plans import classify, topics
from speechlens.plans.vectors import train_test_assignment
from tests.helpers import data_dir


def test_corpus_topics_shape(spark):
    df = topics.corpus_topics(spark, data_dir("sf0.01")).toPandas()
    assert sorted(df.topic.unique()) == list(range(10))
    for _, g in df.groupby("topic"):
        assert list(g.sort_values("rank")["rank"]) == list(range(1, 11))
        w = list(g.sort_values("rank").weight)
        assert w == sorted(w, reverse=True)
    assert df.log_perplexity.nunique() == 1 and (df.log_likelihood < 0).all()


def test_topic_mixes_sum_to_one(spark):
    df = topics.speech_topic_mixes(spark, data_dir("sf0.01"))
    sums = df.groupBy("speech_id", "loaded_at").agg(F.sum("weight").alias("s"), F.count("*").alias("n")).collect()
    assert all(abs(r.s - 1) < 1e-6 and r.n == 10 for r in sums)


def test_planted_topics_are_recovered(spark):
    # Made-up documents for the test: two disjoint word lists.
    a = [f"alpha{i}" for i in range(12)]
    b = [f"beta{i}" for i in range(12)]
    rows = []
    for d in range(60):
        words = a if d % 2 == 0 else b
        rows.append((d, " ".join(words[(d + k) % 12] for k in range(30))))
    df = spark.createDataFrame(rows, "doc long, speech_processed string")
    n = df.select(F.count(F.lit(1))).scalar()
    featurizer = TfidfFeaturizer.from_vocabulary(fit_vocabulary(slice_term_stats(df, []), n))
    features = featurizer.transform(df)
    model = fit_lda(features, k=2, max_iter=30)
    described = describe_topics(model, featurizer, spark, terms=5).toPandas()
    for _, g in described.groupby("topic"):
        prefixes = {t[:4] for t in g.term}
        assert len(prefixes) == 1
    mixes = topic_mixes(model, features, ["doc"]).toPandas()
    best = mixes.loc[mixes.groupby("doc").weight.idxmax()].set_index("doc").topic
    assert best[0] != best[1]
    assert all(best[d] == best[d % 2] for d in range(60))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forest_beats_majority(spark, folder):
    r = classify.party_classifier_accuracy(spark, data_dir(folder)).first()
    n = r.train_rows + r.test_rows
    share = r.test_rows / n
    # An id-only rule cannot promise a tight band on a few hundred ids.
    assert abs(share - 0.2) <= (0.02 if n >= 1000 else 0.05)
    assert 0 <= r.baseline_accuracy <= r.accuracy <= 1


def test_predictions_use_training_parties(spark):
    preds = classify.predict_party(spark, data_dir("sf0.01"))
    assert preds.columns == ["speech_id", "member_name", "sitting_date", "political_party", "predicted_party"]
    trained = {r.political_party for r in spark.read.parquet(f"{data_dir('sf0.01')}/speeches.parquet").select("political_party").distinct().collect()}
    assert {r.predicted_party for r in preds.select("predicted_party").distinct().collect()} <= trained
    assert preds.select("speech_id").distinct().count() == preds.count()


def test_text_model_ignores_metadata(spark):
    folder = data_dir("sf0.01")
    preds = classify.predict_party_from_text(spark, folder)
    acc = preds.agg(F.avg((F.col("political_party") == F.col("predicted_party")).cast("double"))).first()[0]
    assert acc > 0.5
    assert "member_name" not in preds.columns


def test_split_is_stable_and_seeded(spark):
    from speechlens.plans.vectors import split_of

    a = train_test_assignment(spark, data_dir("sf0.1"))
    assert a.select("speech_id").distinct().count() == a.count()
    share = a.agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) <= 0.01
    shuffled = a.repartition(7).select("speech_id", split_of("speech_id").alias("again"))
    assert shuffled.join(a, "speech_id").where(F.col("again") != F.col("split")).count() == 0
    other = a.select("speech_id", split_of("speech_id", seed=1).alias("other"))
    assert other.join(a, "speech_id").where(F.col("other") != F.col("split")).count() > 0


def test_forest_sees_no_label(spark, tmp_path):
    # Made-up labels for the test: party replaced by a hash of the speech id,
    # so nothing in the features can predict it.
    src = spark.read.parquet(f"{data_dir('sf0.1')}/speeches.parquet")
    noisy = src.withColumn("political_party", F.concat(F.lit("party "), F.pmod(F.xxhash64("speech_id"), F.lit(6)).cast("string")))
    noisy.write.parquet(str(tmp_path / "speeches.parquet"))
    r = classify.party_classifier_accuracy(spark, str(tmp_path)).first()
    assert r.accuracy < 0.35
