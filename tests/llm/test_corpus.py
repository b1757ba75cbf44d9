"""Operators that compare documents or hosts with each other, against brute force on small made-up tables."""

import random
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from speechlens.llm import decontamination, lines, simhash, urls
from speechlens.llm.graph import connected_components


def components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def test_components_of_chains_stars_and_loops(spark):
    picked = random.Random(4)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 600)] + [(7, 7), (None, 3)]
    pairs += [(picked.randrange(1000, 1300), picked.randrange(1000, 1300)) for _ in range(120)]
    found = connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()
    want = components([p for p in pairs if None not in p and p[0] != p[1]])
    assert {r.node: r.component for r in found} == want and len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprint_of_shingles():
    text = "The quick\tbrown Fox jumps"
    shingles = ["the quick brown", "quick brown fox", "brown fox jumps"]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    want = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) > 1.5)
    assert simhash.fingerprint(text) == want
    assert simhash.fingerprint("One  two") == xxhash.xxh64_intdigest("one two", 42)
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("crowded", [2, 10_000])
def test_links_reach_every_close_pair(spark, crowded):
    picked = random.Random(crowded)
    prints = set()
    for _ in range(40):
        start = picked.getrandbits(64)
        prints |= {start} | {start ^ (1 << picked.randrange(64)) ^ (1 << picked.randrange(64)) for _ in range(12)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.fingerprint_links(table, crowded=crowded).collect()]
    close = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert components(links) == components(close)


def test_near_duplicate_groups_of_odd_rows(spark):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (5, text), (None, text), (8, None), (9, ""), (11, "something else entirely here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component_id", F.lit("clash"))
    found = simhash.near_duplicate_groups(docs).collect()
    groups = defaultdict(list)
    for r in found:
        groups[r.component_id].append(r.doc_id)
    assert len(found) == len(rows) and sorted(groups) == [3, 8, 11]
    assert sorted(groups[8]) == [8, 9] and sorted(groups[3], key=str) == [3, 5, 5, None]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_several_fingerprints_find_near_copies(spark):
    picked = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    texts = [picked.choices(words, k=picked.randrange(150, 900)) for _ in range(120)]
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    for i, text in enumerate(texts):
        changed = list(text)
        for at in picked.sample(range(len(text)), max(1, len(text) // 100)):
            changed[at] = picked.choice(words)
        rows.append((1000 + i, " ".join(changed)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs, prints=20).collect()}
    assert all(found[i] == i for i in range(120)), "texts that are no copies are kept apart"
    assert all(found[1000 + i] in (i, 1000 + i) for i in range(120))
    assert sum(found[1000 + i] == i for i in range(120)) >= 0.9 * 120
    one = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs).collect()}
    assert all(found[i] == found[c] for i, c in one.items())


def test_repeated_passages_stay_in_their_first_place(spark):
    passage = "first line of it\n  second line\n\nthird line"
    rows = [
        (2, f"own start\n{passage}\nown end"),
        (1, passage),
        (3, f"{passage}\nfourth\n{passage}"),
        (4, "second line\nthird line"),
        (5, None),
        (6, ""),
        (7, "a\nb\nc\nd"),
        (8, "x\nb\nc\nd\ny"),
        (9, "ha\nha\nha\nha\n\nha\nend"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    docs = docs.withColumns({c: F.lit("clash") for c in ("removed_lines", "_id", "_version", "line")})
    found = {r.doc_id: r for r in lines.remove_repeated_lines(docs).collect()}
    assert len(found) == len(rows)
    assert {k: r.text for k, r in found.items()} == {
        1: passage, 2: "own start\nown end", 3: "fourth", 4: "second line\nthird line", 5: None, 6: "",
        7: "a\nb\nc\nd", 8: "x\ny", 9: "ha\nha\nha\nend",
    }
    assert found[8].removed_lines == [1, 2, 3] and found[1].removed_lines == []
    assert lines.remove_repeated_lines(docs.limit(0)).count() == 0


def test_passages_match_whatever_white_space_surrounds_their_lines(spark):
    rows = [(1, "one\ntwo\n\nthree\nown"), (2, "start\r\none\r\ntwo\r\n\r\nthree\r\n"), (3, "\tone\n\ttwo \v\n\f\n\t three\nend")]
    found = lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.removed_lines for r in found} == {1: [], 2: [1, 2, 3, 4], 3: [0, 1, 2, 3]}


def test_reordered_benchmark_items_are_found(spark):
    item = [f"q{i}" for i in range(40)]
    swapped = " ".join(["intro", *item[20:], "between", *item[:20], "outro"])
    rows = [(1, swapped.upper()), (2, " ".join(item[:12])), (3, None), (4, " ".join(reversed(item))), (None, " ".join(item)), (1, swapped)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, "too short"), (9, None)], "item_id long, text string")
    found = decontamination.find_contamination(docs, benchmark).collect()
    assert sorted((str(r.doc_id), r.item_id, r.covered_words) for r in found) == [("1", 7, 40), ("1", 7, 40), ("None", 7, 40)]
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0
    same_names = decontamination.find_contamination(docs, benchmark.withColumnRenamed("item_id", "doc_id"), item_id="doc_id")
    assert same_names.columns[:2] == ["doc_id", "item_doc_id"] and same_names.count() == 3


def test_items_that_share_a_common_phrase_cost_no_tiles(monkeypatch):
    begin = "which of the following statements is"
    items = [(i, f"{begin} " + " ".join(f"w{i}x{j}" for j in range(12))) for i in range(500)]
    index = decontamination.BenchmarkIndex(items)
    laid = []
    tile = decontamination.tile
    monkeypatch.setattr(decontamination, "tile", lambda *args: laid.append(args) or tile(*args))
    assert index.coverage(f"{begin} it {items[3][1]} {begin}", 0.6) == [(3, 18, 18)] and len(laid) == 1
    assert len(index.coverage(begin)) == 500


def test_decisions_meet_only_the_rows_they_were_made_on(spark, tmp_path):
    copied, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    item = " ".join(f"q{i}" for i in range(40))
    rows = [(1, copied), (5, copied), (5, other), (7, item), (7, "clean"), (None, item), (None, "also clean"), (8, "twice"), (8, "twice")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = corpus_pipeline.near_duplicates(spark, docs.where(F.col("text") != item), "")
    want = [(1, copied), (5, other), (7, "clean"), (None, "also clean"), (8, "twice")]
    assert sorted(map(tuple, left.collect()), key=str) == sorted(want, key=str)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    left = corpus_pipeline.decontamination(spark, docs, str(tmp_path))
    assert sorted(map(tuple, left.collect()), key=str) == sorted((r for r in rows if r[1] != item), key=str)


def test_tiles_do_not_overlap():
    index = decontamination.BenchmarkIndex([(1, "a b c d e f g h")])
    # The item's words stand in the text twice, but each of them is covered once.
    assert index.coverage("a b c d e f g h a b c d e f g h") == [(1, 8, 8)]
    assert index.coverage("a b c d e x d e f g h") == [(1, 5, 8)]


def test_url_rules_and_parts(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "com/de/": "block"}
    rows = {
        "https://A.Example.ORG/es/1?x#y": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.com?x=/de/": ("b.com", "", None, "allow"),
        "no url": ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "") for u in rows] + [(None, None)], "url string, html string")
    for r in urls.filter_urls(pages, rules).collect():
        assert (r.host, r.path, r.rule, r.verdict) == rows.get(r.url, ("", "", None, "allow"))


def test_rank_flows_over_links(spark):
    pairs = [("a", "b", 3), ("a", "c", 1), ("b", "c", 1), ("c", "a", 1), ("d", "a", 2)]
    links = spark.createDataFrame(pairs, "a string, b string, n long")
    rank = urls.personalised_rank(spark.createDataFrame([("a", 1.0)], "host string, mass double"), links)
    names = "abcd"
    step = np.zeros((4, 4))
    for a, b, n in pairs:
        step[names.index(b), names.index(a)] = n / sum(x[2] for x in pairs if x[0] == a)
    seed = np.array([1.0, 0, 0, 0]) * (1 - urls.DAMPING)
    want = seed
    for _ in range(urls.STEPS):
        want = seed + urls.DAMPING * step @ want
    found = {r.host: r["rank"] for r in rank.collect()}
    assert np.allclose([found.get(h, 0) for h in names], want)


def test_hosts_that_link_to_blocked_hosts_are_blocked(spark):
    rules = {"bad.net/": "block", "good.net/": "allow"}
    rows = [
        ("http://bad.net/", None),
        ("http://good.net/", '<a href="https://friend.net/x">'),
        ("http://seller.net/", "<a class=x href='http://bad.net/buy'>"),
        ("http://friend.net/", '<a href="/own">'),
    ]
    found = urls.filter_urls(spark.createDataFrame(rows, "url string, html string"), rules).collect()
    assert {r.host: r.verdict for r in found} == {
        "bad.net": "block", "good.net": "allow", "seller.net": "block", "friend.net": "allow",
    }
