"""Latent Dirichlet allocation by variational Bayes (Hoffman, Blei and Bach, NIPS 2010), as passes over blocks of documents.

Every pass improves each document's mix of topics by a few steps, then the
topics by the mixes. The mixes stay with their documents from pass to pass, so
no pass has to find them from nothing again, which would take a hundred steps
for a long document. Only topics by terms come together in one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STEPS = 2
BLOCK = 64
LEARNING_OFFSET = 10
TOLERANCE = 1e-3
MOST_STEPS = 1000


@dataclass
class TopicModel:
    """``weights`` has a row of Dirichlet parameters over the terms for each topic, ``prior`` one value for each topic."""

    weights: np.ndarray
    prior: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(i, float(p), w.tolist()) for i, (p, w) in enumerate(zip(self.prior, self.weights, strict=True))]
        spark.createDataFrame(rows, "topic int, prior double, weights array<double>").write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopicModel":
        rows = spark.read.parquet(path).orderBy("topic").collect()
        return cls(np.array([r.weights for r in rows]), np.array([r.prior for r in rows]))


@dataclass
class Block:
    """Documents with at least one term, a row for each: its terms, their counts and its topic parameters.

    Rows are filled up with counts of zero to the length of the longest.
    """

    terms: np.ndarray
    counts: np.ndarray
    mixes: np.ndarray

    @classmethod
    def of(cls, documents: list[tuple[np.ndarray, np.ndarray]], prior: np.ndarray) -> "Block":
        terms = np.zeros((len(documents), max(len(terms) for terms, _ in documents)), np.int32)
        counts = np.zeros(terms.shape)
        for i, (own, times) in enumerate(documents):
            terms[i, : len(own)], counts[i, : len(own)] = own, times
        return cls(terms, counts, prior + counts.sum(axis=1)[:, None] / len(prior))


def digamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    f = 1 / (y * y)
    return np.log(y) - 0.5 / y - f * (1 / 12 - f * (1 / 120 - f * (1 / 252 - f / 240))) - sum(1 / (x + i) for i in range(6))


def trigamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    f = 1 / (y * y)
    return 1 / y + f / 2 + f / y * (1 / 6 - f * (1 / 30 - f * (1 / 42 - f / 30))) + sum(1 / (x + i) ** 2 for i in range(6))


def log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 6
    f = 1 / (y * y)
    series = (1 / 12 - f * (1 / 360 - f * (1 / 1260 - f / 1680))) / y
    return (y - 0.5) * np.log(y) - y + math.log(2 * math.pi) / 2 + series - sum(np.log(x + i) for i in range(6))


def expected_logs(parameters: np.ndarray) -> np.ndarray:
    """Expected logarithms of the shares that each row of Dirichlet parameters stands for."""
    return digamma(parameters) - digamma(parameters.sum(axis=1))[:, None]


def _by_term(weights: np.ndarray) -> np.ndarray:
    """A row for each term: its weight in each topic."""
    return np.ascontiguousarray(np.exp(expected_logs(weights)).T)


def positive_terms(vector) -> tuple[np.ndarray, np.ndarray]:
    counts = vector.toArray()
    terms = np.flatnonzero(counts > 0)
    return terms, counts[terms]


def _blocks(rows: Iterable, prior: np.ndarray, part: int, parts: int) -> Iterator[Block]:
    documents = (positive_terms(row[0]) for row in islice(rows, part, None, parts))
    documents = (d for d in documents if len(d[0]))
    while some := list(islice(documents, 16 * BLOCK)):
        some.sort(key=lambda d: len(d[0]))  # so that a block has rows of about one length
        yield from (Block.of(some[i : i + BLOCK], prior) for i in range(0, len(some), BLOCK))


def _likelihoods(by_term: np.ndarray, shares: np.ndarray) -> np.ndarray:
    """Weight of each term of each document, given its topics' weights and the document's shares of them."""
    return np.matmul(by_term, shares[:, :, None])[:, :, 0] + 1e-100


def improved(block: Block, topics: np.ndarray, prior: np.ndarray, steps: int = STEPS, tolerance: float = 0.0) -> Block:
    """The block with its mixes after so many steps; a mix that moves by less than the tolerance stays as it is.

    ``topics`` has a row for each term.
    """
    by_term, counts, mixes = topics.take(block.terms, axis=0), block.counts, block.mixes.copy()
    rows, moving = np.arange(len(mixes)), np.ones(len(mixes), dtype=bool)
    for _ in range(steps):
        shares = np.exp(expected_logs(mixes[rows]))
        found = prior + shares * np.matmul((counts / _likelihoods(by_term, shares))[:, None], by_term)[:, 0]
        moves = np.abs(found - mixes[rows]).mean(axis=1) > tolerance
        mixes[rows[moving]] = found[moving]
        moving &= moves
        if 2 * moving.sum() < len(rows):  # go on with those alone that still move
            rows, by_term, counts, moving = rows[moving], by_term[moving], counts[moving], moving[moving]
        if not len(rows):
            break
    return Block(block.terms, block.counts, mixes)


def _use(blocks: Iterable[Block], topics: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """Of one partition: how often each topic uses each term, the sum of the mixes' expected logarithms, the documents."""
    use, logs, n = np.zeros(topics.shape[::-1]), np.zeros(topics.shape[1]), 0
    for block in blocks:
        expected = expected_logs(block.mixes)
        shares, terms = np.exp(expected), block.terms.ravel().astype(np.intp)
        parts = block.counts / _likelihoods(topics.take(block.terms, axis=0), shares)
        for row, share in zip(use, shares.T, strict=True):
            row += np.bincount(terms, (parts * share[:, None]).ravel(), len(row))
        logs += expected.sum(axis=0)
        n += len(expected)
    yield use * topics.T, logs, n


def _both(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b, strict=True))


def _fitted_prior(prior: np.ndarray, logs: np.ndarray, rate: float) -> np.ndarray:
    """One Newton step of the prior towards mixes with these mean expected logarithms."""
    slope = digamma(prior.sum()) - digamma(prior) + logs
    own, shared = -trigamma(prior), trigamma(prior.sum())
    step = -(slope - (slope / own).sum() / (1 / shared + (1 / own).sum())) / own
    moved = prior + rate * step
    return moved if (moved > 0).all() else prior


def fit(features: DataFrame, k: int, passes: int, seed: int = 0, share: float = 1.0, steps: int = STEPS) -> TopicModel:
    """Fit ``k`` topics to the ``features`` column in passes over a ``share`` of the documents each.

    With a smaller share, passes take turns to read all documents, and the
    topics move towards what each pass finds, less from pass to pass.
    """
    vectors, context = features.select("features").rdd, features.sparkSession.sparkContext
    weights = np.random.default_rng(seed).gamma(100, 0.01, (k, vectors.first()[0].size))
    prior, parts = np.full(k, 1 / k), round(1 / share)
    held = [vectors.mapPartitions(partial(_blocks, prior=prior, part=i, parts=parts)) for i in range(parts)]
    try:
        for turn in range(passes):
            sent = context.broadcast((_by_term(weights), prior))
            before = held[turn % parts]
            blocks = before.map(lambda block, sent=sent: improved(block, *sent.value, steps)).persist(StorageLevel.MEMORY_AND_DISK)
            held[turn % parts] = blocks
            use, logs, n = blocks.mapPartitions(lambda part, sent=sent: _use(part, sent.value[0])).treeReduce(_both)
            before.unpersist()
            sent.unpersist()
            if n:
                rate = 1.0 if parts == 1 else (LEARNING_OFFSET + turn + 1) ** -0.51
                weights = (1 - rate) * weights + rate * (1 / k + use * parts)
                prior = _fitted_prior(prior, logs / n, rate)
    finally:
        for blocks in held:
            blocks.unpersist()
    return TopicModel(weights, prior)


def _settled(model: TopicModel, vectors: pd.DataFrame) -> Iterator[tuple[np.ndarray, Block]]:
    """Blocks of the documents that have terms, by their places, with mixes that moved until they settled."""
    topics = _by_term(model.weights)
    documents = []
    for terms, counts in zip(vectors["indices"], vectors["values"], strict=True):
        terms = np.arange(len(counts)) if terms is None else terms
        documents.append((terms[counts > 0], counts[counts > 0]))
    sizes = np.array([len(terms) for terms, _ in documents], dtype=int)
    places = np.argsort(sizes, kind="stable")[(sizes == 0).sum() :]
    for some in (places[i : i + BLOCK] for i in range(0, len(places), BLOCK)):
        block = Block.of([documents[i] for i in some], model.prior)
        yield some, improved(block, topics, model.prior, MOST_STEPS, TOLERANCE)


def mix(model: TopicModel, features: str = "features") -> Column:
    """Each document's shares of the topics; zeros for a document without terms."""

    def run(vectors: pd.DataFrame) -> pd.Series:
        out = np.zeros((len(vectors), len(model.prior)))
        for places, block in _settled(model, vectors):
            out[places] = block.mixes / block.mixes.sum(axis=1)[:, None]
        return pd.Series(list(out))

    return F.pandas_udf(run, "array<double>")(F.unwrap_udt(features))


def document_bound(model: TopicModel, features: str = "features") -> Column:
    """Lower bound of each document's log-likelihood under the topics."""

    def run(vectors: pd.DataFrame) -> pd.Series:
        out, topics, prior = np.zeros(len(vectors)), _by_term(model.weights), model.prior
        for places, block in _settled(model, vectors):
            mixes, logs = block.mixes, expected_logs(block.mixes)
            out[places] = (block.counts * np.log(_likelihoods(topics[block.terms], np.exp(logs)))).sum(axis=1)
            out[places] += ((prior - mixes) * logs + log_gamma(mixes) - log_gamma(prior)).sum(axis=1)
            out[places] += log_gamma(prior.sum()) - log_gamma(mixes.sum(axis=1))
        return pd.Series(out)

    return F.pandas_udf(run, "double")(F.unwrap_udt(features))


def topic_bound(model: TopicModel) -> float:
    """What the topics themselves add to the bound of the corpus."""
    weights, prior = model.weights, 1 / len(model.prior)
    own = (prior - weights) * expected_logs(weights) + log_gamma(weights) - log_gamma(prior)
    return float(own.sum() + (log_gamma(prior * weights.shape[1]) - log_gamma(weights.sum(axis=1))).sum())
