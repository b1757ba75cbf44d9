"""Saved models on later speeches, and party spells, on rows made up for the tests."""

import datetime

from pyspark.sql import functions as F

from speechlens.plans import arrivals, members
from tests.helpers import data_dir


def test_cut_is_the_least_time_that_reaches_the_share(spark):
    start = 1_500_000_000_000_000
    # Ties, neighbours within a second, and days apart.
    times = [start, start, start + 1, start + 2, start + 2, start + 10**6, start + 10**11, start + 10**11, start + 10**12, start + 10**13]
    rows = spark.createDataFrame([(t,) for t in times], "at long").select(F.timestamp_micros("at").alias("loaded_at"))
    for share in (0.1, 0.25, 0.5, 0.8, 1.0):
        want = min(t for t in times if sum(x <= t for x in times) >= share * len(times))
        assert arrivals.arrival_cut(rows, share) == want
    assert arrivals.arrival_cut(rows.where("false")) is None


def test_saved_party_model_scores_by_words_alone(spark):
    predicted = arrivals.new_speech_parties(spark, data_dir("sf0.01")).toPandas()
    assert predicted["speech_id"].is_unique and predicted["predicted_party"].notna().all()
    known = predicted.dropna(subset=["political_party"])
    majority = known["political_party"].value_counts(normalize=True).iloc[0]
    assert (known["political_party"] == known["predicted_party"]).mean() > majority


def test_return_to_a_former_party_starts_a_new_spell(spark, tmp_path):
    loaded = datetime.datetime(2020, 1, 1)
    rows = [
        (1, "Νίκη  Α", "1/2/2010", "x"),
        (2, "Νίκη Α ", "1/2/2010", "y"),
        (3, "Νίκη Α", "1/2/2010", "x"),
        (4, "Νίκη Α", " 2/2/2010", "x"),
        (5, "Νίκη Α", "2010", "y"),
        (6, "Νίκη Α", "3/2/2010", None),
        (7, "Νίκη Α", "31/2/2010", "y"),
        (8, " ", "3/2/2010", "x"),
        (9, None, "3/2/2010", "x"),
    ]
    schema = "speech_id long, member_name string, sitting_date string, political_party string"
    spark.createDataFrame(rows, schema).withColumn("loaded_at", F.lit(loaded)).write.parquet(f"{tmp_path}/speeches.parquet")
    got = members.member_party_history(spark, str(tmp_path)).orderBy("spell").collect()
    first, second = datetime.date(2010, 2, 1), datetime.date(2010, 2, 2)
    assert [tuple(r) for r in got] == [
        ("Νίκη Α", 1, "x", first, first, 1),
        ("Νίκη Α", 2, "y", first, first, 1),
        ("Νίκη Α", 3, "x", first, second, 2),
    ]
