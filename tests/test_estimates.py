"""Sketch-based estimates stay within their stated error against exact counts."""

import duckdb
import pytest

from speechlens.plans import estimates, phrases
from speechlens.plans.common import TOKENS_SQL, YEAR_SQL
from tests.helpers import data_dir


def _duck(sql, folder):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW speeches AS SELECT * FROM read_parquet('{data_dir(folder)}/speeches.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_member_distinct_terms_within_error(spark, folder):
    exact = dict(
        _duck(
            f"""SELECT member_name, count(DISTINCT term) FROM (
                  SELECT member_name, unnest({TOKENS_SQL}) AS term FROM speeches WHERE member_name IS NOT NULL)
                GROUP BY member_name""",
            folder,
        )
    )
    members = {m for (m,) in _duck("SELECT DISTINCT member_name FROM speeches WHERE member_name IS NOT NULL", folder)}
    got = {r.member_name: r.distinct_terms for r in estimates.approx_member_distinct_terms(spark, data_dir(folder)).collect()}
    assert set(got) == members
    close = 0
    for m in members:
        e = exact.get(m, 0)
        if e < 100:
            assert got[m] == e, (m, got[m], e)
        assert abs(got[m] - e) <= 0.05 * e
        close += abs(got[m] - e) <= 0.02 * e
    assert close >= 0.95 * len(members)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_length_quantiles_within_rank_error(spark, folder):
    rows = _duck(
        f"""SELECT year, coalesce(len(list_filter(string_split(speech_processed, ' '), lambda x: x <> '')), 0)
            FROM (SELECT DISTINCT ON (speech_id, loaded_at) *, {YEAR_SQL} AS year FROM speeches) WHERE year IS NOT NULL""",
        folder,
    )
    by_year = {}
    for y, n in rows:
        by_year.setdefault(y, []).append(n)
    got = estimates.approx_speech_length_quantiles(spark, data_dir(folder)).collect()
    assert {r.year for r in got} == set(by_year)
    for r in got:
        xs = sorted(by_year[r.year])
        n = len(xs)
        assert r.rows == n
        assert r.q50 <= r.q90 <= r.q99
        for q, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            ok = [i for i, x in enumerate(xs, start=1) if x == v and abs(i - q * n) <= 0.01 * n + 1]
            assert ok, (r.year, q, v)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_year_phrases_within_error(spark, folder):
    counts = _duck(
        f"""WITH s AS (SELECT {YEAR_SQL} AS year, {TOKENS_SQL} AS t FROM speeches)
            SELECT year, t[i] || ' ' || t[i + 1] || ' ' || t[i + 2] AS phrase, count(*) FROM
              (SELECT year, t, unnest(range(1, len(t) - 1)) AS i FROM s WHERE year IS NOT NULL AND len(t) >= 3)
            GROUP BY ALL""",
        folder,
    )
    exact = {}
    for y, p, c in counts:
        exact.setdefault(y, {})[p] = c
    # A small counter budget forces the summaries to drop phrases.
    got = phrases.approx_year_top_phrases(spark, data_dir(folder), counters=200).collect()
    by_year = {}
    for r in got:
        by_year.setdefault(r.year, []).append(r)
    assert set(by_year) == set(exact)
    for y, rows in by_year.items():
        c = exact[y]
        total = sum(c.values())
        c10 = sorted(c.values(), reverse=True)[min(10, len(c)) - 1]
        assert len(rows) == min(10, len(c))
        assert len({r.phrase for r in rows}) == len(rows)
        for r in rows:
            assert abs(r.estimate - c[r.phrase]) <= 2 * total / 201
            assert c[r.phrase] >= c10 - 4 * total / 201
