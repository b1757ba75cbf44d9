"""Topic models find planted topics with both optimisers, and coherence equals a plain count."""

import math
import random
from itertools import combinations

import pytest

from speechlens.operators.topics import TfidfFeaturizer, describe_topics, fit_lda, term_coherence
from speechlens.plans.topics import topic_count_comparison
from speechlens.plans.vectors import corpus_vocabulary
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def planted(spark):
    picked = random.Random(11)
    texts = [" ".join(f"{t}{picked.randrange(10)}" for _ in range(40)) for t in "abc" for _ in range(60)]
    return spark.createDataFrame([(t,) for t in texts] + [(None,)], "speech_processed string").cache()


@pytest.mark.parametrize("optimizer", ["online", "em"])
def test_planted_topics_are_recovered(spark, planted, optimizer):
    featurizer = TfidfFeaturizer.from_vocabulary(corpus_vocabulary(planted))
    features = featurizer.transform(planted.na.drop()).select("features").cache()
    model = fit_lda(features, k=3, max_iter=30, optimizer=optimizer)
    found = {}
    for r in describe_topics(model, featurizer, spark).collect():
        found.setdefault(r.topic, set()).add(r.term)
    assert sorted(map(sorted, found.values())) == [[f"{t}{i}" for i in range(10)] for t in "abc"]


def test_coherence_equals_a_plain_count(spark):
    picked = random.Random(4)
    texts = [" ".join(picked.choices("abcdefg", k=picked.randrange(1, 6))) + " u" for _ in range(50)] + ["v v u", None]
    topics = [(1, t) for t in "abcd"] + [(2, t) for t in "efuv"] + [(3, "a")]
    docs = spark.createDataFrame([(t,) for t in texts], "speech_processed string")
    found = dict(term_coherence(docs, spark.createDataFrame(topics, "topic int, term string"), ["topic"]).collect())
    sets = [set(t.split()) for t in texts if t]
    share = lambda *terms: sum(set(terms) <= s for s in sets) / len(sets)

    def score(a, b):
        together = share(a, b)
        return 2 * together - 1 if together in (0, 1) else math.log(together / share(a) / share(b)) / -math.log(together)

    for topic in (1, 2):
        scores = [score(a, b) for a, b in combinations([t for k, t in topics if k == topic], 2)]
        assert found[topic] == pytest.approx(sum(scores) / len(scores))
    assert found[3] is None


def test_comparison_has_every_model_and_rank(spark):
    rows = topic_count_comparison(spark, data_dir("sf0.01"), counts=(2, 4), iterations=5).collect()
    assert {(r.topics, r.topic, r.rank) for r in rows} == {(k, t, n) for k in (2, 4) for t in range(k) for n in range(1, 11)}
    assert len({(r.topics, r.topic, r.term) for r in rows}) == len(rows) == 60
    assert len({(r.topics, r.topic, r.coherence) for r in rows}) == 6 and all(-1 <= r.coherence <= 1 for r in rows)
