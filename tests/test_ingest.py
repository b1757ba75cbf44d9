"""Batch ingest: reruns overwrite, bad latest versions are quarantined with a reason."""

from pyspark.sql import functions as F

from speechlens.plans import drift, keywords, yake_keywords
from speechlens.sources.ingest import ingest_speeches, read_clean, read_quarantine
from speechlens.sources.tables import speeches
from tests.helpers import data_dir


def test_rerun_overwrites_and_quarantines(spark, tmp_path):
    raw = speeches(spark, data_dir("odd"))
    out = str(tmp_path / "tables")
    ingest_speeches(raw, out)
    first = sorted(tuple(r) for r in read_clean(spark, out).select("speech_id", "loaded_at", "year").collect())
    n_first = len(first)
    ingest_speeches(raw, out)
    again = read_clean(spark, out)
    assert sorted(tuple(r) for r in again.select("speech_id", "loaded_at", "year").collect()) == first
    first = again
    bad = read_quarantine(spark, out)
    reasons = {r.reason for r in bad.select("reason").distinct().collect()}
    assert reasons and None not in reasons
    ids = raw.select("speech_id").distinct().count()
    assert n_first + bad.count() == ids
    assert first.join(bad, "speech_id").count() == 0
    assert first.where(F.col("year").isNull() | F.col("speech_processed").isNull()).count() == 0


def test_keyword_evolution_repeats_slice_keywords(spark):
    folder = data_dir("sf0.01")
    combined = yake_keywords.member_keyword_evolution(spark, folder).where(F.col("method") == "tfidf")
    slices = keywords.member_year_keywords_tfidf(spark, folder)
    alone = drift.member_keyword_evolution_tfidf(spark, folder)
    left = combined.select("member_name", "year", "rank", F.col("keyword").alias("term"), "score")
    assert left.exceptAll(alone).count() == 0 and alone.exceptAll(left).count() == 0
    assert alone.join(slices, ["member_name", "year", "rank", "term"], "left_anti").count() == 0
