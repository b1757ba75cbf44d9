"""Can party be predicted? Held-out predictions, accuracy against a majority baseline, text-only model.

Speeches are reduced to their latest version; each speech id falls wholly in
train or test by a seeded hash (about one in five to test). The assignment,
the predictions and the fitted model are written below the checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.operators.classify import (
    LABEL,
    fit_party_forest,
    fit_text_classifier,
    majority_label,
    shuffled_accuracy,
)
from speechlens.operators.relational import parts_by_size
from speechlens.plans.vectors import split_of
from speechlens.session import materialize, new_work_dir
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import CATEGORICAL_COLUMNS, SPEECH_COLUMNS, speeches

FEATURE_COLUMNS = [c for c in CATEGORICAL_COLUMNS if c != LABEL]
PART_CHARS = 10_000_000


def _complete_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete rows, latest version per speech, with their side of the split; computed once."""
    rows = speeches(spark, data_dir).dropna(how="any", subset=SPEECH_COLUMNS)
    # The raw transcript only has to be there; no feature reads it, so it is not shuffled.
    columns = [c for c in SPEECH_COLUMNS if c != "speech"]
    rows = rows.select(*columns)
    parts = parts_by_size(rows, "speech_processed", PART_CHARS)
    if parts > max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        rows = rows.repartition(parts, "speech_id")
    return materialize(latest_versions(rows, columns).withColumn("split", split_of("speech_id")))


def _forest_run(spark: SparkSession, data_dir: str):
    out = new_work_dir(spark, "party-forest")
    rows = _complete_latest(spark, data_dir)
    rows.select("speech_id", "split").write.parquet(f"{out}/assignment")
    assignment = spark.read.parquet(f"{out}/assignment")
    rows = rows.drop("split").join(assignment, "speech_id")
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = fit_party_forest(train, FEATURE_COLUMNS)
    model.save(f"{out}/model")
    predicted = model.predict(test).select("speech_id", "member_name", "sitting_date", LABEL, "predicted_party")
    predicted.write.parquet(f"{out}/predictions")
    report = accuracy_report(spark.read.parquet(f"{out}/predictions"), train, test)
    report.write.parquet(f"{out}/accuracy")
    return out, train, test


def predict_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out speeches with their true party, speaker and date, and the forest's predicted party."""
    out, _, _ = _forest_run(spark, data_dir)
    return spark.read.parquet(f"{out}/predictions")


def accuracy_report(predictions: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """One row: train and test sizes, held-out accuracy, and the majority-party baseline."""
    majority = majority_label(train)
    spark = predictions.sparkSession
    return spark.range(1).select(
        train.select(F.count(F.lit(1))).scalar().alias("train_rows"),
        test.select(F.count(F.lit(1))).scalar().alias("test_rows"),
        predictions.select(F.avg((F.col(LABEL) == F.col("predicted_party")).cast("double"))).scalar().alias("accuracy"),
        test.select(F.avg((F.col(LABEL) == F.lit(majority)).cast("double"))).scalar().alias("baseline_accuracy"),
    )


def party_classifier_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out accuracy of the party forest next to always guessing the biggest training party."""
    out, _, _ = _forest_run(spark, data_dir)
    return spark.read.parquet(f"{out}/accuracy").select(
        F.col("train_rows").cast("long"), F.col("test_rows").cast("long"), "accuracy", "baseline_accuracy"
    )


def party_prediction_basis(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the party prediction rests on: the held-out accuracy lost when one feature's values are shuffled.

    ``noise`` is a column of random numbers; what it seems to lose shows how
    far the others' losses can be due to chance.
    """
    rows = _complete_latest(spark, data_dir)
    noise = F.pmod(F.xxhash64(F.lit("noise"), "speech_id"), F.lit(1 << 20)).cast("double")
    rows = rows.withColumn("noise", noise)
    model = fit_party_forest(rows.where(F.col("split") == "train"), FEATURE_COLUMNS, ["noise"])
    features = [*FEATURE_COLUMNS, "speech_processed", "noise"]
    return shuffled_accuracy(model, rows.where(F.col("split") == "test"), features, "speech_id")


def predict_party_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Party predicted from the cleaned words alone, for each held-out speech."""
    out = new_work_dir(spark, "party-text")
    rows = speeches(spark, data_dir, ["speech_id", "loaded_at", LABEL, "speech_processed"]).where(
        F.col(LABEL).isNotNull() & F.col("speech_processed").isNotNull()
    )
    rows = materialize(
        latest_versions(rows, ["speech_id", "loaded_at", LABEL, "speech_processed"]).withColumn(
            "split", split_of("speech_id")
        )
    )
    train = rows.where(F.col("split") == "train")
    test = rows.where(F.col("split") == "test")
    model = fit_text_classifier(train)
    model.save(f"{out}/model")
    model.predict(test).select("speech_id", LABEL, "predicted_party").write.parquet(f"{out}/predictions")
    return spark.read.parquet(f"{out}/predictions")
