"""The topic model agrees with MLlib's bounds and mixes, and finds them in fewer steps."""

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from speechlens.operators import lda
from speechlens.operators.topics import quality, topic_mixes


@pytest.fixture(scope="module")
def documents(spark):
    picked = random.Random(5)
    rows = [(i, Vectors.sparse(30, {t: picked.uniform(1, 9) for t in picked.sample(range(i % 3 * 10, i % 3 * 10 + 10), 6)})) for i in range(90)]
    return spark.createDataFrame([*rows, (90, Vectors.sparse(30, {}))], ["doc", "features"]).cache()


def test_bounds_and_mixes_equal_those_of_mllib(documents):
    theirs = LDA(k=3, maxIter=5, seed=1).fit(documents)
    ours = lda.TopicModel(theirs.topicsMatrix().toArray().T, theirs.estimatedDocConcentration().toArray())
    assert quality(ours, documents)[0] == pytest.approx(theirs.logLikelihood(documents), rel=1e-4)
    mixed = theirs.transform(documents).select("doc", F.posexplode(vector_to_array("topicDistribution")))
    want = {(r.doc, r.pos): r.col for r in mixed.collect()}
    found = {(r.doc, r.topic): r.weight for r in topic_mixes(ours, documents, ["doc"]).collect()}
    assert found == pytest.approx(want, abs=1e-3)


@pytest.mark.parametrize("share", [1.0, 0.5])
def test_passes_continue_from_the_mixes_of_the_pass_before(documents, share):
    # One step in each pass is enough, since no pass begins anew.
    model = lda.fit(documents, k=3, passes=round(20 / share), share=share, steps=1)
    top = [set(np.argsort(-w)[:10]) for w in model.weights]
    assert sorted(map(min, top)) == [0, 10, 20] and all(max(t) - min(t) == 9 for t in top)


def test_settled_mixes_are_left_alone(monkeypatch):
    # Made-up documents for the test: all but one have words of a single topic; its own words are nearly alike in both.
    model = lda.TopicModel(np.array([[900.0, 1.0, 500.0], [1.0, 900.0, 490.0]]), np.array([0.1, 0.1]))
    terms = [np.array([i % 2]) for i in range(31)] + [np.array([2])]
    worked, logs = [], lda.expected_logs
    monkeypatch.setattr(lda, "expected_logs", lambda p: worked.append(len(p)) or logs(p))
    vectors = pd.DataFrame({"indices": terms, "values": [np.array([40.0])] * 32})
    assert sum(len(places) for places, _ in lda._settled(model, vectors)) == 32
    assert len(worked) > 20 and sum(worked) < 10 * 32
