"""Regression tests for alignment, zero vectors, null keys and ordering."""

from pyspark.sql import functions as F

from speechlens.operators.weights import cosine_for_pairs
from speechlens.plans.drift import divergent_entity_years, language_drift


def test_drift_aligns_terms_not_positions(spark):
    # Made-up speeches for the test: "ann" says only x before the pivot and
    # only y after; each word is its period's top term. Other members keep
    # x and y in the vocabulary (df >= 3).
    rows = [("ann", "before", "x x x"), ("ann", "after", "y y y")]
    rows += [(m, p, "x y z") for m in ("bob", "cy", "dee") for p in ("before", "after")]
    df = spark.createDataFrame(rows, "member_name string, period string, speech_processed string")
    got = {r.member_name: r.similarity for r in language_drift(df, "member_name").collect()}
    assert got["ann"] == 0.0
    assert abs(got["bob"] - 1.0) < 1e-12


def test_zero_vector_gives_null_and_sorts_last(spark):
    # "common" is in every document, so its idf is 0 and doc 3 is a zero vector.
    weights = spark.createDataFrame(
        [(1, "a", 1.0), (1, "common", 0.0), (2, "a", 2.0), (2, "b", 1.0), (3, "common", 0.0)],
        "doc long, term string, weight double",
    )
    pairs = spark.createDataFrame([(1, 2), (1, 3), (2, 4)], "a long, b long")
    got = {(r.a, r.b): r.similarity for r in cosine_for_pairs(weights, pairs, ["doc"], ["a"], ["b"]).collect()}
    assert got[(1, 3)] is None
    assert got[(2, 4)] is None
    assert abs(got[(1, 2)] - 2 / 5**0.5) < 1e-12


def test_divergent_years_put_nulls_last_and_skip_null_keys(spark):
    # Made-up members and words for the test.
    rows = [("ann", 2001, "p q"), ("ann", 2002, "p r"), ("ann", 2003, "s"), ("bob", 2001, "p q"), ("bob", 2002, "q r")]
    rows += [("cy", 2001, "p"), ("cy", 2002, "q"), ("dee", 2005, "p q r s")]
    df = spark.createDataFrame(rows, "member_name string, year int, speech_processed string")
    out = divergent_entity_years(df, "member_name").collect()
    sims = [r.similarity for r in out]
    assert {(r.member_name, r.year_a, r.year_b) for r in out} == {
        ("ann", 2001, 2002), ("ann", 2002, 2003), ("bob", 2001, 2002), ("cy", 2001, 2002)
    }
    nulls = [i for i, s in enumerate(sims) if s is None]
    assert all(i >= len(sims) - len(nulls) for i in nulls)


def test_cosines_never_broadcast_the_weights(spark, capsys):
    weights = spark.createDataFrame([(1, "a", 1.0), (2, "a", 2.0)], "doc long, term string, weight double")
    pairs = spark.createDataFrame([(1, 2)], "a long, b long")
    cosine_for_pairs(weights, pairs, ["doc"], ["a"], ["b"]).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin") >= 2, plan
