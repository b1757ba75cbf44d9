"""Saved models applied to speeches that arrive later.

A model is fitted on what had arrived by a point in time and saved with all it
needs. A separate step loads it and scores newer speeches without touching the
history again. The queries here replay that on the export itself: the last
fifth of its rows plays the part of the new arrivals.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from speechlens.operators.classify import LABEL, PartyModel, fit_text_classifier
from speechlens.operators.lda import TopicModel
from speechlens.operators.topics import TfidfFeaturizer, describe_topics, topic_mixes
from speechlens.plans.topics import LDA_ITERATIONS, fit_topics
from speechlens.plans.vectors import corpus_vocabulary
from speechlens.session import materialize, new_work_dir
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import speeches

HISTORY_SHARE = 0.8


def arrival_cut(rows: DataFrame, share: float = HISTORY_SHARE) -> int | None:
    """The least ``loaded_at`` by which at least ``share`` of the rows had arrived, in microseconds; None without rows.

    Rows are counted by day, then by second within the day that holds the cut,
    then by microsecond, so no step sorts more than the parts of one period.
    """
    at = rows.select(F.unix_micros("loaded_at").alias("at")).where("at IS NOT NULL")
    wanted = at.count() * share
    before, low = 0, None
    for step in (86_400_000_000, 1_000_000, 1):
        parts = at.groupBy(F.floor(F.col("at") / step).alias("part")).agg(F.count("*").alias("n"))
        total = F.sum("n").over(Window.orderBy("part")) + before
        reached = parts.select("part", "n", total.alias("total")).where(F.col("total") >= wanted).orderBy("part").first()
        if reached is None:
            return None
        before, low = reached["total"] - reached["n"], reached["part"] * step
        at = at.where(F.col("at").between(low, low + step - 1))
    return low


def history_and_arrivals(rows: DataFrame, share: float = HISTORY_SHARE) -> tuple[DataFrame, DataFrame]:
    """Latest versions of the speeches known by the cut, as of then, and of those that came after it."""
    known = rows.where(F.unix_micros("loaded_at") <= F.lit(arrival_cut(rows, share)))
    new = rows.join(known.select("speech_id").distinct(), "speech_id", "left_anti")
    return latest_versions(known, rows.columns), latest_versions(new, rows.columns)


def save_topics(history: DataFrame, path: str, iterations: int = LDA_ITERATIONS) -> None:
    """Fit ten topics on speeches with cleaned text and save the model with its vocabulary and IDF."""
    featurizer = TfidfFeaturizer.from_vocabulary(corpus_vocabulary(history))
    fit_topics(featurizer.transform(history), iterations).save(history.sparkSession, f"{path}/topics")
    featurizer.save(history.sparkSession, f"{path}/vocabulary")


def score_topics(new: DataFrame, path: str) -> DataFrame:
    """``(speech_id, topic, weight, terms)`` of new speeches under a saved model; none for speeches it has no word of."""
    spark = new.sparkSession
    model, featurizer = TopicModel.load(spark, f"{path}/topics"), TfidfFeaturizer.load(spark, f"{path}/vocabulary")
    features = featurizer.transform(new).where(F.exists(vector_to_array("features"), lambda x: x > 0))
    ranked = F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda t: t["term"])
    terms = describe_topics(model, featurizer, spark).groupBy("topic").agg(F.array_join(ranked, " ").alias("terms"))
    return topic_mixes(model, features, ["speech_id"]).join(terms, "topic").select("speech_id", "topic", "weight", "terms")


def new_speech_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of ten topics, fitted on earlier speeches, in each newly arrived speech."""
    rows = speeches(spark, data_dir, ["speech_id", "loaded_at", "speech_processed"])
    history, new = (part.where("speech_processed IS NOT NULL") for part in history_and_arrivals(rows))
    path = new_work_dir(spark, "saved-topics")
    save_topics(materialize(history), path)
    score_topics(new, path).write.parquet(f"{path}/mixes")
    return spark.read.parquet(f"{path}/mixes")


def new_speech_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The party that a model of earlier speeches' words predicts for each newly arrived speech."""
    rows = speeches(spark, data_dir, ["speech_id", "loaded_at", LABEL, "speech_processed"])
    history, new = (part.where("speech_processed IS NOT NULL") for part in history_and_arrivals(rows))
    path = new_work_dir(spark, "saved-parties")
    fit_text_classifier(materialize(history.where(F.col(LABEL).isNotNull()))).save(f"{path}/model")
    predicted = PartyModel.load(spark, f"{path}/model").predict(new)
    predicted.select("speech_id", LABEL, "predicted_party").write.parquet(f"{path}/predictions")
    return spark.read.parquet(f"{path}/predictions")
