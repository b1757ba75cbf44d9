"""Topic models: LDA over TF-IDF weighted speeches.

The vocabulary (top terms by count among terms in at least ``min_df``
documents, ties by term) and the IDF come from the deterministic DataFrame
fit in :mod:`speechlens.operators.weights`; MLlib's ``CountVectorizerModel``
is built from that fixed vocabulary, so results do not depend on how ties
fall across partitions. Both the vocabulary (at most ``size`` terms) and the
IDF vector are bounded, which is what lets them travel with the model.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from speechlens.functions.text import tokens
from speechlens.operators import lda
from speechlens.operators.lda import TopicModel

TOPICS = 10
TERMS_PER_TOPIC = 10


@dataclass
class TfidfFeaturizer:
    """Turns cleaned text into TF-IDF vectors over a fixed vocabulary."""

    terms: list[str]
    idf: list[float]

    @classmethod
    def from_vocabulary(cls, vocab: DataFrame) -> "TfidfFeaturizer":
        rows = vocab.orderBy("term_index").select("term", "idf").collect()
        return cls([r.term for r in rows], [float(r.idf) for r in rows])

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, t, w) for i, (t, w) in enumerate(zip(self.terms, self.idf, strict=True))]
        spark.createDataFrame(rows, "term_index int, term string, idf double").write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TfidfFeaturizer":
        return cls.from_vocabulary(spark.read.parquet(path))

    def transform(self, df: DataFrame, text: str = "speech_processed", output: str = "features") -> DataFrame:
        counts = CountVectorizerModel.from_vocabulary(self.terms, inputCol="_tokens", outputCol="_tf")
        weigh = ElementwiseProduct(scalingVec=Vectors.dense(self.idf), inputCol="_tf", outputCol=output)
        with_tokens = df.withColumn("_tokens", F.coalesce(tokens(text), F.array().cast("array<string>")))
        return weigh.transform(counts.transform(with_tokens)).drop("_tokens", "_tf")


def fit_lda(
    features: DataFrame,
    k: int = TOPICS,
    max_iter: int = 50,
    seed: int = 0,
    share: float = 1.0,
    optimizer: str = "online",
) -> TopicModel:
    """Fit LDA on the ``features`` column by ``max_iter`` passes over a ``share`` of the documents, by default all.

    The variational optimiser ("online") keeps only topics by terms in one
    place, whatever the number of documents. With a smaller share, choose
    enough passes to reach every document. Expectation maximisation ("em") always
    reads all documents and keeps one vector of topic weights for each
    document and term on the cluster, so it suits smaller collections.
    """
    if optimizer == "em":
        fitted = LDA(k=k, maxIter=max_iter, optimizer=optimizer, seed=seed, featuresCol="features").fit(features).toLocal()
        return TopicModel(fitted.topicsMatrix().toArray().T, fitted.estimatedDocConcentration().toArray())
    return lda.fit(features, k, max_iter, seed, share)


def describe_topics(model: TopicModel, featurizer: TfidfFeaturizer, spark, terms: int = TERMS_PER_TOPIC) -> DataFrame:
    """``(topic, rank, term, weight)``: each topic's top terms, rank from 1."""
    rows = []
    for topic, weights in enumerate(model.weights / model.weights.sum(axis=1)[:, None]):
        top = np.argsort(-weights, kind="stable")[:terms]
        rows += [(topic, rank, featurizer.terms[i], float(weights[i])) for rank, i in enumerate(top, 1)]
    return spark.createDataFrame(rows, "topic int, rank int, term string, weight double")


def topic_mixes(model: TopicModel, features: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys..., topic, weight)``: each document's distribution over the topics."""
    mixed = features.select(*keys, lda.mix(model).alias("_mix"))
    return mixed.select(*keys, F.posexplode("_mix").alias("topic", "weight")).withColumn(
        "topic", F.col("topic").cast("int")
    )


def quality(model: TopicModel, features: DataFrame) -> tuple[float, float | None]:
    """Log-likelihood and log-perplexity bounds of the model on ``features``.

    The perplexity bound is the negative log-likelihood bound per corpus
    token (the sum of all feature weights), so one pass gives both. A corpus without weight (no vocabulary term in any
    document) has no perplexity, and None is returned for it.
    """
    bounded = features.select("features", lda.document_bound(model).alias("bound"))
    bounds, by_term = bounded.agg(F.sum("bound"), Summarizer.sum(F.col("features"))).first()
    log_likelihood = (bounds or 0.0) + lda.topic_bound(model)
    tokens_total = by_term.toArray().sum() if by_term is not None else 0
    if not tokens_total:
        return log_likelihood, None
    return log_likelihood, -log_likelihood / float(tokens_total)


def term_coherence(docs: DataFrame, topic_terms: DataFrame, keys: list[str], text: str = "speech_processed") -> DataFrame:
    """``(keys..., coherence)``: how well the terms of each topic belong together, by the documents that they share.

    ``topic_terms`` holds the few top ``term`` values of each topic. The
    coherence is the mean over all pairs of a topic's terms of their normalised
    pointwise mutual information: 1 if two terms always occur together, 0 if
    independently, -1 if never together. A topic with fewer than two terms has
    none. Every document adds the pairs that it holds, at most as many as the
    topics have, so only counts are shuffled.
    """
    terms = topic_terms.groupBy(*keys).agg(F.array_sort(F.collect_set("term")).alias("terms")).collect()
    if not terms:
        return topic_terms.select(*keys, F.lit(None).cast("double").alias("coherence")).limit(0)
    topics = F.array(*[F.struct(F.lit(i).alias("number"), F.lit(r["terms"]).alias("terms")) for i, r in enumerate(terms)])
    used = F.array_intersect(tokens(text), F.lit(sorted({t for r in terms for t in r["terms"]})))
    found = docs.select(used.alias("used")).where(F.size("used") > 0).select("used", F.inline(topics))
    found = found.select("number", F.array_sort(F.array_intersect("terms", "used")).alias("t"))
    # Every term is paired with itself, too; that counts its documents.
    pairs = found.select("number", "t", F.explode("t").alias("a")).select("number", "a", F.explode("t").alias("b")).where("a <= b")
    counted = {(r["number"], r["a"], r["b"]): r["count"] for r in pairs.groupBy("number", "a", "b").count().collect()}
    n = docs.where(F.col(text).isNotNull()).count()
    rows = []
    for number, row in enumerate(terms):
        scores = [
            _npmi(*(counted.get((number, *pair), 0) / n for pair in ((a, a), (b, b), (a, b))))
            for a, b in combinations(row["terms"], 2)
        ]
        rows.append((*[row[k] for k in keys], sum(scores) / len(scores) if scores else None))
    fields = [topic_terms.schema[k] for k in keys]
    return docs.sparkSession.createDataFrame(rows, StructType([*fields, StructField("coherence", DoubleType())]))


def _npmi(p1: float, p2: float, p12: float) -> float:
    """Normalised pointwise mutual information of two terms with these shares of the documents."""
    if p12 in (0, 1):
        return 2.0 * p12 - 1
    return math.log(p12 / (p1 * p2)) / -math.log(p12)


def best_links(shared: Sequence[Sequence[int]], least: int) -> list[tuple[int, int]]:
    """Pairs (row, column), each used at most once, whose values are ``least`` or more and have the greatest sum.

    Works through the rows and keeps the best sum for every set of columns
    used so far, so it is exact; meant for the ten or so topics of a year.
    """
    best: dict[int, tuple[int, list[tuple[int, int]]]] = {0: (0, [])}
    for i, row in enumerate(shared):
        following = dict(best)
        for used, (total, links) in best.items():
            for j, value in enumerate(row):
                if value >= least and not used >> j & 1 and total + value > following.get(used | 1 << j, (0,))[0]:
                    following[used | 1 << j] = total + value, [*links, (i, j)]
        best = following
    return max(best.values(), key=lambda x: x[0])[1]


def topic_threads(terms: dict[int, list[set[str]]], least: int = 3) -> dict[tuple[int, int], tuple[int, int | None]]:
    """Follow topics from year to year: (year, topic) to its thread and the terms it shares with the year before.

    ``terms`` has the top terms of each year's topics. Topics of a year and of
    the calendar year before it are linked one to one so that they share as
    many terms as possible, ``least`` or more in each link. A topic without
    link to the year before begins a thread.
    """
    threads: dict[tuple[int, int], tuple[int, int | None]] = {}
    begun = 0
    for year in sorted(terms):
        before = terms.get(year - 1, [])
        shared = [[len(old & new) for new in terms[year]] for old in before]
        linked = {new: old for old, new in best_links(shared, least)}
        for topic in range(len(terms[year])):
            if topic in linked:
                threads[year, topic] = threads[year - 1, linked[topic]][0], shared[linked[topic]][topic]
            else:
                threads[year, topic] = begun, None
                begun += 1
    return threads
