"""Similarity joins at thresholds loose enough to return pairs, against DuckDB brute force."""

import pytest

from speechlens.plans import similarity as S
from tests.helpers import assert_same_rows, data_dir, duck_query

LOOSE_JACCARD = 0.5
LOOSE_EUCLIDEAN = 30.0


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize(
    "query,sql",
    [
        (S.similar_members_jaccard, S.jaccard_pairs_sql(LOOSE_JACCARD)),
        (S.similar_members_halves, S.halves_pairs_sql(LOOSE_JACCARD)),
        (S.similar_members_minhash, S.jaccard_pairs_sql(LOOSE_JACCARD)),
    ],
    ids=["jaccard", "halves", "minhash"],
)
def test_jaccard_family(spark, folder, query, sql):
    got = query(spark, data_dir(folder), max_distance=LOOSE_JACCARD).toPandas()
    assert_same_rows(got, duck_query(sql, data_dir(folder)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
@pytest.mark.parametrize("query", [S.similar_members_euclidean, S.similar_members_projection], ids=["exact", "projection"])
def test_euclidean_family(spark, folder, query):
    got = query(spark, data_dir(folder), max_distance=LOOSE_EUCLIDEAN).toPandas()
    want = duck_query(S.euclidean_pairs_sql(LOOSE_EUCLIDEAN), data_dir(folder))
    assert len(want) > 0
    assert_same_rows(got, want)
