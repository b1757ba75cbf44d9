"""Work and memory of a task stay bounded as speeches, phrases and profiles grow in number."""

import re

from pyspark.sql import functions as F

from speechlens.operators import classify
from speechlens.operators.similarity import part_norms, projection_candidates
from speechlens.plans import classify as party_plans
from speechlens.plans import contrast, similarity
from speechlens.sources.tables import SPEECH_SCHEMA


def test_vectors_of_unlike_lengths_are_no_candidates(spark):
    weights = spark.createDataFrame([(1, 7, 3.0), (2, 7, 3.5), (3, 7, 9.0), (4, 8, 3.0)], "doc long, term int, weight double")
    docs = spark.range(1, 6).withColumnRenamed("id", "doc")
    buckets = docs.select("doc", F.explode(F.sequence(F.lit(0), F.lit(2))).alias("table"), F.lit(0).alias("bucket"))
    found = projection_candidates(buckets, part_norms(weights, docs), 1.0, bands=1, rows=3)
    assert [tuple(r) for r in found.collect()] == [(1, 2)]


def made_up_speeches(spark, folder, n=40):
    """Made-up speeches for the test: two parties, 200 letters of cleaned text each."""
    i = F.col("id")
    columns = {
        "speech_id": i,
        "loaded_at": F.timestamp_seconds(i),
        "member_name": F.format_string("member %02d", i),
        "political_party": F.when(i % 2 == 0, "a").otherwise("b"),
        "speech_processed": F.repeat(F.when(i < n // 2, "bread ").otherwise("roads "), 40).substr(1, 200),
    }
    rows = [columns.get(f.name, F.lit("x")).cast(f.dataType).alias(f.name) for f in SPEECH_SCHEMA]
    spark.range(n).select(*rows).write.parquet(f"{folder}/speeches.parquet")
    return str(folder)


def test_phrases_are_dealt_out_by_the_size_of_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(contrast, "PHRASE_CHARS", 400, raising=False)
    found = contrast.party_distinctive_phrases(spark, made_up_speeches(spark, tmp_path))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\(n#\d+, phrase#\d+, (\d+)\)", plan) == ["20"]


def test_classified_speeches_are_dealt_out_by_the_size_of_the_texts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(party_plans, "PART_CHARS", 400, raising=False)
    rows = party_plans._complete_latest(spark, made_up_speeches(spark, tmp_path))
    assert rows.rdd.getNumPartitions() == 20 and rows.count() == 40


def test_pairs_within_a_half_are_not_compared(spark, tmp_path, monkeypatch):
    compared = []
    monkeypatch.setattr("speechlens.operators.similarity.verify_jaccard", lambda c, sets, f=similarity.verify_jaccard: compared.append(c.count()) or f(c, sets))
    assert similarity.similar_members_halves(spark, made_up_speeches(spark, tmp_path)).count() == 0
    assert compared == [0]


def test_texts_are_weighed_once_for_all_shuffled_features(spark, monkeypatch):
    rows = [(i, "ab"[i % 2], "ab"[i % 2], "bread" if i % 2 else "roads") for i in range(60)]
    table = spark.createDataFrame(rows, "speech_id long, political_party string, region string, speech_processed string")
    model = classify.fit_party_forest(table, ["region"])
    weighed, transform = [], model.featurizer.transform
    monkeypatch.setattr(model.featurizer, "transform", lambda *a, **b: weighed.append(1) or transform(*a, **b))
    found = classify.shuffled_accuracy(model, table, ["region", "speech_processed"], "speech_id", rounds=1)
    assert found.count() == 2 and len(weighed) == 1
