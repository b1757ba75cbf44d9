"""Eras, phrases of any length and topic links against exhaustive searches on small inputs."""

import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np

from speechlens.operators.common_phrases import common_phrases
from speechlens.operators.segments import best_stretches
from speechlens.operators.topics import best_links, topic_threads
from speechlens.plans.eras import language_eras
from speechlens.plans.phrases import common_phrases as speech_phrases
from tests.helpers import data_dir


def every_cutting(n):
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            if n == 1 or all(b - a >= 2 for a, b in zip(edges, edges[1:], strict=False)):
                yield [(a, b - 1) for a, b in zip(edges, edges[1:], strict=False)]


def test_stretches_are_the_best_of_all():
    picked = np.random.default_rng(1)
    for n in range(1, 11):
        for turn in range(8):
            vectors = picked.normal(size=(n, 3)) + 4 * (np.arange(n) >= picked.integers(0, n + 1))[:, None] * (turn % 2)
            if turn == 7:
                vectors[:] = 1.0  # every cutting is as good as any other
            spread = lambda i, j, v=vectors: ((v[i : j + 1] - v[i : j + 1].mean(0)) ** 2).sum()
            cost = 1.5 * spread(0, n - 1) / max(1, n - 1)
            found = [(sum(spread(*s) for s in c) + cost * (len(c) - 1), len(c), c) for c in every_cutting(n)]
            least = min(f[0] for f in found)
            want = min((f for f in found if f[0] <= least + 1e-9), key=lambda f: f[1:])[2]
            assert best_stretches(vectors @ vectors.T) == want


def test_eras_find_a_planted_turn(spark, tmp_path):
    picked = random.Random(3)
    words = {k: [f"{k}{i}" for i in range(30)] for k in "abc"}
    rows = []
    for year in range(2000, 2012):
        for member, turn in (("early", 2004), ("late", 2008), ("never", 2099)):
            text = " ".join(picked.choices(words["c" if member == "never" else "a" if year < turn else "b"], k=60))
            rows.append((len(rows), member, f"1/2/{year}", None, text, year))
    rows.append((900, "once", "1/2/2003", None, "a1 b1", 2003))
    schema = "speech_id long, member_name string, sitting_date string, political_party string, speech_processed string, y int"
    df = spark.createDataFrame(rows, schema).selectExpr("*", "make_timestamp(y, 3, 1, 0, 0, 0) AS loaded_at").drop("y")
    df.write.parquet(f"{tmp_path}/speeches.parquet")
    found = {(r.name, r.era): (r.first_year, r.last_year) for r in language_eras(spark, str(tmp_path)).collect()}
    assert found.pop(("once", 1)) == (2003, 2003)
    assert found == {
        ("early", 1): (2000, 2003), ("early", 2): (2004, 2011),
        ("late", 1): (2000, 2007), ("late", 2): (2008, 2011), ("never", 1): (2000, 2011),
    }


def plain_phrases(texts, least, share):
    words = [[w for w in (t or "").lower().split(" ") if w] for t in texts]
    counts, documents = Counter(), Counter()
    for w in words:
        grams = [tuple(w[i:j]) for i in range(len(w)) for j in range(i + 2, len(w) + 1)]
        counts.update(grams)
        documents.update(set(grams))
    enough = max(least, share * sum(map(bool, words)))
    common = {g for g, n in documents.items() if n >= enough}
    inner = {p for g in common for p in (g[1:], g[:-1]) if counts[p] == counts[g]}
    return {(" ".join(g), len(g), counts[g], documents[g]) for g in common - inner}


def test_phrases_equal_a_count_of_all(spark):
    picked = random.Random(7)
    passage = " ".join(picked.choices("klmnopq", k=12))
    texts = [" ".join(picked.choices("aaabcde", k=picked.randrange(0, 30))) for _ in range(40)]
    texts += [None, "", "x", f"a {passage} b", f"{passage}  A", f"b c {passage}", "z z z z z", "z z z z", "z z z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "speech_id long, speech_processed string")
    for least, share in ((3, 0.001), (2, 0.2)):
        found = common_phrases(docs, "speech_id", "speech_processed", least, share).collect()
        assert {tuple(r) for r in found} == plain_phrases(texts, least, share) and len(found) == len({r.phrase for r in found})
    assert common_phrases(docs.limit(0), "speech_id", "speech_processed").count() == 0


def test_every_common_pair_of_the_speeches_is_covered(spark):
    table = spark.read.parquet(f"{data_dir('odd')}/speeches.parquet").select("speech_id", "loaded_at", "speech_processed")
    latest = table.toPandas().sort_values("loaded_at").drop_duplicates("speech_id", keep="last")
    pairs = Counter()
    for text in latest.speech_processed.dropna():
        words = text.lower().split()
        pairs.update(set(zip(words, words[1:], strict=False)))
    found = {r.phrase: r.speeches for r in speech_phrases(spark, data_dir("odd")).collect()}
    common = {" ".join(pair): n for pair, n in pairs.items() if n >= 3}
    assert common and all(found.get(p) == n or any(f" {p} " in f" {longer} " for longer in found) for p, n in common.items())


def test_links_have_the_greatest_sum():
    picked = random.Random(5)
    for _ in range(60):
        shared = [[picked.randrange(8) for _ in range(5)] for _ in range(picked.choice([0, 3, 5]))]
        value = lambda links, s=shared: sum(s[i][j] for i, j in links)
        want = max(sum(v for i, j in enumerate(p) if i < len(shared) and (v := shared[i][j]) >= 3) for p in permutations(range(5)))
        links = best_links(shared, 3)
        assert value(links) == want and len({i for i, _ in links}) == len({j for _, j in links}) == len(links)
        assert all(shared[i][j] >= 3 for i, j in links)


def test_shuffled_topics_are_followed():
    topics = [{f"{t}{i}" for i in range(10)} for t in "abcd"]
    threads = topic_threads({2001: topics[:3], 2002: [topics[2], topics[3], topics[0]], 2003: [topics[3]], 2005: topics[:1]})
    number = {k: v[0] for k, v in threads.items()}
    assert number[2002, 0] == number[2001, 2] and number[2002, 2] == number[2001, 0] and number[2003, 0] == number[2002, 1]
    assert len(set(number.values())) == 5
    assert threads[2002, 0][1] == 10 and threads[2002, 1][1] is None and threads[2005, 0][1] is None
