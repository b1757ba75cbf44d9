"""The prepared corpus: one row for each complete speech, with names united, dates parsed and text cleaned."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.normalize import decomposed
from speechlens.functions.text import sitting_day
from speechlens.plans.members import with_members
from speechlens.plans.text_prep import clean_transcripts
from speechlens.session import materialize, new_work_dir
from speechlens.sources.ingest import CSV_FORMAT, latest_versions
from speechlens.sources.tables import read_table, speeches

CORPUS = "corpus"
QUARANTINE = "quarantine"
CORPUS_SCHEMA = "speech_id long, member string, sitting_day date, political_party string, text string, first_id long"


def prepare_corpus(rows: DataFrame, stopwords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(corpus, quarantined)`` from the latest version of each speech.

    ``first_id`` is the least ``speech_id`` with the same text. Speeches without
    a member, a valid day, a party or any word besides stop words are set
    aside with the ``reason``.
    """
    # Decomposed first, so that the text does not depend on how its accents were stored.
    cleaned = clean_transcripts(
        with_members(rows).withColumn("speech", decomposed("speech")),
        stopwords.withColumn("word", decomposed("word")),
    )
    reason = (
        F.when(F.col("member").isNull(), "missing member")
        .when(F.col("sitting_day").isNull(), "no valid sitting_date")
        .when(F.coalesce("political_party", F.lit("")) == "", "missing political_party")
        .when(F.coalesce("text", F.lit("")) == "", "no words in speech")
    )
    checked = (
        cleaned.withColumn("sitting_day", sitting_day("sitting_date"))
        .withColumnRenamed("processed", "text")
        .withColumn("reason", reason)
        .select("speech_id", "member", "sitting_day", "political_party", "text", "reason", F.sha2("text", 256).alias("digest"))
    )
    checked = materialize(checked)
    good = checked.where("reason IS NULL")
    # Grouped by digest and joined back: a text that very many speeches share never stands in one task.
    firsts = good.groupBy("digest").agg(F.min("speech_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    corpus = good.join(firsts, "digest", "left").withColumn("first_id", F.coalesce("first_id", "speech_id"))
    return corpus.drop("digest", "reason", "n"), checked.where("reason IS NOT NULL").drop("digest")


def analysis_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus, as read back from the headed CSV files that it is written to.

    The quarantined speeches are written beside it as Parquet.
    """
    columns = ["speech_id", "loaded_at", "member_name", "sitting_date", "political_party", "speech"]
    rows = materialize(latest_versions(speeches(spark, data_dir, columns), columns))
    corpus, quarantined = prepare_corpus(rows, read_table(spark, data_dir, "stopwords"))
    out = new_work_dir(spark, "analysis-corpus")
    names = [field.split()[0] for field in CORPUS_SCHEMA.split(", ")]
    corpus.select(*names).write.options(**CSV_FORMAT).csv(f"{out}/{CORPUS}")
    quarantined.write.parquet(f"{out}/{QUARANTINE}")
    return spark.read.schema(CORPUS_SCHEMA).options(**CSV_FORMAT, multiLine=True).csv(f"{out}/{CORPUS}")
