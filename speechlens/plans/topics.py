"""Topics of the debates: LDA over all speeches, per year, on the sample export, and topic usage.

Speeches are TF-IDF weighted over the 5,000-term corpus vocabulary (10,000
for the sample export) and modelled with ten topics by fifty passes over all
speeches. The corpus model is fitted once: it is saved below the checkpoint
folder under a name made from the speeches it saw, and every analysis that
needs it loads it from there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.text import year_of
from speechlens.operators.lda import TopicModel
from speechlens.operators.relational import dense_index
from speechlens.operators.topics import (
    TOPICS,
    TfidfFeaturizer,
    describe_topics,
    fit_lda,
    quality,
    term_coherence,
    topic_mixes,
)
from speechlens.operators.topics import topic_threads as followed
from speechlens.plans.common import speeches_with_year
from speechlens.plans.corpus import topic_usage
from speechlens.plans.vectors import corpus_vocabulary
from speechlens.session import checkpoint_root, materialize, new_work_dir
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import read_table, speeches

LDA_ITERATIONS = 50
SAMPLE_VOCABULARY = 10_000


def _corpus_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, TfidfFeaturizer]:
    rows = speeches_with_year(
        spark, data_dir, ["speech_id", "loaded_at", "member_name", "political_party", "speech_processed"]
    ).where(F.col("speech_processed").isNotNull())
    featurizer = TfidfFeaturizer.from_vocabulary(corpus_vocabulary(rows))
    return featurizer.transform(rows), featurizer


@contextmanager
def _kept(features: DataFrame) -> Iterator[DataFrame]:
    """The features alone, held by the cluster while models are fitted on them."""
    kept = features.select("features")
    cores = features.sparkSession.sparkContext.defaultParallelism
    if kept.rdd.getNumPartitions() < cores:  # a few large files would leave most cores idle in every pass
        kept = kept.repartition(cores)
    kept = kept.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def fit_topics(
    features: DataFrame, iterations: int, share: float = 1.0, k: int = TOPICS, optimizer: str = "online"
) -> TopicModel:
    """Fit on the features, which are kept only while the passes over them last."""
    with _kept(features) as kept:
        return fit_lda(kept, k=k, max_iter=iterations, share=share, optimizer=optimizer)


def corpus_model(
    spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS, optimizer: str = "online"
) -> tuple[TopicModel, DataFrame, TfidfFeaturizer]:
    """The ten-topic model of all speeches with the features it was fitted on; loaded if it was fitted before."""
    features, featurizer = _corpus_features(spark, data_dir)
    seen = features.agg(F.count("*"), F.sum(F.xxhash64("speech_id", "loaded_at", "speech_processed").cast("decimal(38,0)")))
    name = hashlib.sha256(repr((*seen.first(), iterations, optimizer, TOPICS, featurizer.terms)).encode()).hexdigest()[:24]
    path = f"{checkpoint_root(spark)}/corpus-topic-model-{name}"
    try:
        return TopicModel.load(spark, path), features, featurizer
    except PySparkException:  # not fitted yet
        model = fit_topics(features, iterations, optimizer=optimizer)
        model.save(spark, path)
        return model, features, featurizer


def _with_quality(df: DataFrame, model: TopicModel, features: DataFrame) -> DataFrame:
    log_likelihood, log_perplexity = quality(model, features)
    return df.withColumn("log_likelihood", F.lit(log_likelihood).cast("double")).withColumn(
        "log_perplexity", F.lit(log_perplexity).cast("double")
    )


def corpus_topics(
    spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS, optimizer: str = "online"
) -> DataFrame:
    """Ten topics over all speeches with their top terms, plus the model's likelihood bounds."""
    model, features, featurizer = corpus_model(spark, data_dir, iterations, optimizer)
    return _with_quality(describe_topics(model, featurizer, spark), model, features)


def corpus_topics_online(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus topics of a fit in small batches: each pass reads a quarter of the speeches.

    Two hundred passes take turns, so every speech is read fifty times, like the full
    passes of :func:`corpus_topics`, at a fraction of the memory for each.
    """
    features, featurizer = _corpus_features(spark, data_dir)
    model = fit_topics(features, LDA_ITERATIONS * 4, share=0.25)
    return _with_quality(describe_topics(model, featurizer, spark), model, features)


def _topics_of_years(
    spark: SparkSession, rows: DataFrame, iterations: int = LDA_ITERATIONS, parallel: int | None = None
) -> DataFrame:
    """Ten topics for each ``year`` of the rows, with one vocabulary for all.

    The vectors are written by year, so that a fit reads and keeps no others.
    As many years are fitted at a time as the cluster has cores, since the
    speeches of one year rarely keep all of them busy.
    """
    featurizer = TfidfFeaturizer.from_vocabulary(corpus_vocabulary(rows))
    if not featurizer.terms:
        return spark.createDataFrame([], _YEAR_TOPICS)
    path = new_work_dir(spark, "year-features")
    features = featurizer.transform(rows).select("year", "features").where(F.col("year").isNotNull())
    features.hint("rebalance", "year").write.partitionBy("year").parquet(path)
    stored = spark.read.schema(features.schema).parquet(path)
    years = sorted(r.year for r in stored.select("year").distinct().collect())

    def fit_year(year: int) -> list[tuple]:
        kept = stored.where(F.col("year") == year).select("features").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            model = fit_lda(kept, max_iter=iterations)
            return [(year, *row) for row in describe_topics(model, featurizer, spark).collect()]
        finally:
            kept.unpersist()

    with ThreadPoolExecutor(max_workers=parallel or spark.sparkContext.defaultParallelism) as pool:
        found = [row for part in pool.map(fit_year, years) for row in part]
    return spark.createDataFrame(found, _YEAR_TOPICS)


_YEAR_TOPICS = "year int, topic int, rank int, term string, weight double"


def topics_by_year(spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS) -> DataFrame:
    """Ten topics per year; vocabulary and IDF are fitted once over all years. Topic numbers are local to a year."""
    rows = speeches_with_year(spark, data_dir, ["speech_processed"]).where(F.col("speech_processed").isNotNull())
    return _topics_of_years(spark, rows, iterations)


def _latest_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["speech_id", "loaded_at", "sitting_date", "speech_processed"]
    latest = latest_versions(speeches(spark, data_dir, columns), columns)
    return latest.withColumn("year", year_of("sitting_date")).where(F.col("speech_processed").isNotNull())


def topic_threads(spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS) -> DataFrame:
    """Topics followed over the years: each year's ten topics, linked to the most similar ones of the year before.

    ``thread`` is the same for linked topics, so it shows which topics begin,
    last and end. ``shared`` counts the top terms shared with the linked topic
    of the year before; it is null where a thread begins.
    """
    rows = _latest_texts(spark, data_dir).where(F.col("year").isNotNull())
    found = _topics_of_years(spark, rows, iterations).orderBy("year", "topic", "rank").collect()
    # Ten topics of ten terms for each year.
    terms: dict[tuple[int, int], list[str]] = {}
    for row in found:
        terms.setdefault((row.year, row.topic), []).append(row.term)
    by_year: dict[int, list[set[str]]] = {}
    for (year, _), words in terms.items():
        by_year.setdefault(year, []).append(set(words))
    threads = followed(by_year)
    out = [(year, topic, " ".join(words), *threads[year, topic]) for (year, topic), words in terms.items()]
    return spark.createDataFrame(out, "year int, topic int, terms string, thread int, shared int")


def topic_count_comparison(
    spark: SparkSession,
    data_dir: str,
    counts: Sequence[int] = (5, 10, 20),
    iterations: int = LDA_ITERATIONS,
    optimizer: str = "online",
) -> DataFrame:
    """Topic models with 5, 10 and 20 topics, and how well each topic's ten terms belong together.

    ``coherence`` is the mean normalised pointwise mutual information of a
    topic's terms, over the latest version of every speech. Each model's
    likelihood bounds stand in its rows.
    """
    rows = materialize(_latest_texts(spark, data_dir).select("speech_processed"))
    featurizer = TfidfFeaturizer.from_vocabulary(corpus_vocabulary(rows))
    if not featurizer.terms:
        return spark.createDataFrame([], _TOPIC_COMPARISON)
    with _kept(featurizer.transform(rows)) as features, ThreadPoolExecutor(len(counts)) as pool:

        def fit(k: int) -> list[tuple]:
            model = fit_lda(features, k=k, max_iter=iterations, optimizer=optimizer)
            topics = _with_quality(describe_topics(model, featurizer, spark), model, features)
            return [(k, *row) for row in topics.collect()]

        found = [row for part in pool.map(fit, counts) for row in part]
    described = spark.createDataFrame(
        found, "topics int, topic int, rank int, term string, weight double, log_likelihood double, log_perplexity double"
    )
    coherence = term_coherence(rows, described, ["topics", "topic"])
    joined = described.join(F.broadcast(coherence), ["topics", "topic"])
    return joined.select(*[c.split()[0] for c in _TOPIC_COMPARISON.split(", ")])


_TOPIC_COMPARISON = (
    "topics int, topic int, rank int, term string, coherence double, log_likelihood double, log_perplexity double"
)


def speech_topic_mixes(spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS) -> DataFrame:
    """Each speech version's distribution over the ten corpus topics."""
    model, features, _ = corpus_model(spark, data_dir, iterations)
    return topic_mixes(model, features.dropDuplicates(["speech_id", "loaded_at"]), ["speech_id", "loaded_at"])


def lda_quality(spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS) -> DataFrame:
    """Log-likelihood and log-perplexity bounds of the corpus topic model on its training corpus."""
    model, features, featurizer = corpus_model(spark, data_dir, iterations)
    log_likelihood, log_perplexity = quality(model, features)
    row = [(TOPICS, iterations, features.count(), len(featurizer.terms), log_likelihood, log_perplexity)]
    schema = "topics int, iterations int, documents long, vocabulary int, log_likelihood double, log_perplexity double"
    return spark.createDataFrame(row, schema)


def _fitted_topic_terms(spark: SparkSession, data_dir: str, iterations: int) -> DataFrame:
    model, _, featurizer = corpus_model(spark, data_dir, iterations)
    return describe_topics(model, featurizer, spark).select("topic", "term")


def member_topic_usage(spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS) -> DataFrame:
    """How often each member uses the ten top terms of each fitted corpus topic."""
    terms = _fitted_topic_terms(spark, data_dir, iterations)
    rows = speeches_with_year(spark, data_dir, ["member_name", "speech_processed"])
    return topic_usage(rows, "member_name", terms)


def party_topic_usage(spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS) -> DataFrame:
    """How often each party uses the ten top terms of each fitted corpus topic."""
    terms = _fitted_topic_terms(spark, data_dir, iterations)
    rows = speeches_with_year(spark, data_dir, ["political_party", "speech_processed"])
    return topic_usage(rows, "political_party", terms)


def sample_topic_mixes(spark: SparkSession, data_dir: str, iterations: int = LDA_ITERATIONS) -> DataFrame:
    """Ten topics of the sample export and each sample speech's topic mix, with likelihood bounds.

    The sample has no id, so its rows are numbered in the order of date and text.
    """
    rows = read_table(spark, data_dir, "speech_sample").where(F.col("speech_processed").isNotNull())
    rows = dense_index(rows, ["sitting_date", "speech_processed"], "sample_row")
    rows = rows.withColumn("year", year_of("sitting_date"))
    featurizer = TfidfFeaturizer.from_vocabulary(corpus_vocabulary(rows, size=SAMPLE_VOCABULARY))
    features = featurizer.transform(rows)
    model = fit_topics(features, iterations)
    return _with_quality(topic_mixes(model, features, ["sample_row", "year"]), model, features)
