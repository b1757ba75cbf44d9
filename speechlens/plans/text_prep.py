"""Preparing raw transcripts: cleaned text, sentences and sentence tokens.

Cleaning lower-cases the transcript, folds accents, keeps runs of letters and
drops the stop words of both curated lists; it reproduces the cleaned text of
the export from the raw speech. Sentences and their tokens keep case, accents
and punctuation; they are the input of keyphrase extraction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions import sentences as sent
from speechlens.functions.normalize import clean_words, fold_accents
from speechlens.sources.tables import distinct_versions, read_table, speeches

# A stop list larger than this is not a curated list and is refused rather
# than shipped to every task.
MAX_STOP_WORDS = 100_000


def stop_word_array(stopwords: DataFrame, fold: bool = True):
    """The stop words of both lists as one array column, lower-cased and by default accent-folded.

    The list is counted first and refused if it is not small, since the
    array travels with every task.
    """
    n = stopwords.count()
    if n > MAX_STOP_WORDS:
        raise ValueError(f"stop-word list has {n} entries, more than {MAX_STOP_WORDS}")
    word = F.lower("word")
    return stopwords.select(F.collect_set(fold_accents(word) if fold else word)).scalar()


def clean_transcripts(df: DataFrame, stopwords: DataFrame, text: str = "speech") -> DataFrame:
    """Add ``processed``: lower-cased, accent-free letter runs of ``text`` without stop words."""
    stop = stop_word_array(stopwords)
    with_stop = df.withColumn("_stop", stop)
    kept = F.filter(clean_words(F.col(text)), lambda w: ~F.array_contains(F.col("_stop"), w))
    return with_stop.withColumn("processed", F.array_join(kept, " ")).drop("_stop")


def speech_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned text derived from each raw transcript version."""
    versions = distinct_versions(speeches(spark, data_dir, ["speech_id", "loaded_at", "speech"]))
    cleaned = clean_transcripts(versions, read_table(spark, data_dir, "stopwords"))
    return cleaned.select("speech_id", "loaded_at", "processed")


def speech_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered sentences of each raw transcript version."""
    versions = distinct_versions(speeches(spark, data_dir, ["speech_id", "loaded_at", "speech"]))
    return versions.select(
        "speech_id", "loaded_at", F.posexplode(sent.sentences(F.col("speech"))).alias("sentence_no", "sentence")
    ).select("speech_id", "loaded_at", F.col("sentence_no").cast("int"), "sentence")


def sentence_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned tokens of each sentence of each raw transcript version."""
    sentences = speech_sentences(spark, data_dir)
    return sentences.select(
        "speech_id",
        "loaded_at",
        "sentence_no",
        F.posexplode(sent.sentence_tokens(F.col("sentence"))).alias("token_no", "token"),
    ).select("speech_id", "loaded_at", "sentence_no", F.col("token_no").cast("int"), "token")
