"""Physical plans: no Cartesian products or row-at-a-time Python, and results independent of partitioning."""

import importlib

import pytest

from tests.helpers import assert_same_rows, data_dir
from tests.test_reference_sql import CASES

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,function,sql", CASES, ids=[c[1] for c in CASES])
def test_plan_has_no_cartesian_or_python_udf(spark, module, function, sql):
    df = getattr(importlib.import_module(f"speechlens.plans.{module}"), function)(spark, data_dir("sf0.001"))
    plan = _plan(df)
    assert not [f for f in FORBIDDEN if f in plan], plan


@pytest.mark.parametrize(
    "module,function",
    [
        ("vectors", "dense_speech_index"),
        ("keywords", "member_year_keywords_tfidf"),
        ("drift", "divergent_member_years"),
        ("similarity", "member_nearest_neighbours"),
        ("similarity", "similar_members_euclidean"),
        ("phrases", "year_top_phrases"),
    ],
)
def test_results_do_not_depend_on_shuffle_partitions(spark, module, function):
    fn = getattr(importlib.import_module(f"speechlens.plans.{module}"), function)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = fn(spark, data_dir("sf0.01")).toPandas()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = fn(spark, data_dir("sf0.01")).toPandas()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(a, b, rel=1e-9)
