"""The document queries over whole tables, against plain computations, on empty tables, and in a chain."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from speechlens.llm import queries
from tests.helpers import data_dir

SPACE = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
FOLDER = data_dir("odd")


@pytest.fixture(scope="module")
def texts(spark):
    rows = spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def rows_of(result):
    rows = {r.doc_id: r for r in result.collect()}
    assert len(rows) == result.count()
    return rows


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def test_fingerprints_and_their_groups(spark, texts):
    prints = {}
    for i, text in texts.items():
        words = SPACE.findall(text.translate(UPPER))
        parts = [" ".join(words[k : k + 3]) for k in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64(p.encode(), seed=42).intdigest() for p in parts]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {f: f for f in prints.values()}

    def top(f):
        while group[f] != f:
            f = group[f]
        return f

    distinct = sorted(group)
    for n, a in enumerate(distinct):
        for b in distinct[:n]:
            if (a ^ b).bit_count() <= 2:
                group[top(a)] = top(b)
    first = {}
    for i in sorted(prints):
        first.setdefault(top(prints[i]), i)
    got = rows_of(queries.simhash_groups(spark, FOLDER))
    assert {i: (r.fingerprint, r.component_id) for i, r in got.items()} == {i: (f"{f:016x}", first[top(f)]) for i, f in prints.items()}


def test_base_secrets(spark, texts):
    kinds = [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    got = rows_of(queries.secret_spans(spark, FOLDER))
    assert set(got) == set(texts) and sum(r.n_assign + r.n_access + r.n_hex for r in got.values()) > 0
    for i, text in texts.items():
        found, counts = [], []
        for order, (kind, pattern, part, least) in enumerate(kinds):
            spans = [m.span() for m in re.finditer(pattern, text) if len(m[part]) >= least]
            counts.append(len(spans))
            found += [(start, order, f"{kind}:{start}:{end}") for start, end in spans]
        digest = hashlib.sha256(",".join(s for *_, s in sorted(found)).encode()).hexdigest()
        r = got[i]
        assert ([r.n_assign, r.n_access, r.n_hex], r.base_sha256) == (counts, digest), i


def test_base_likelihoods(spark, texts):
    words = {i: SPACE.findall(t.translate(UPPER)) for i, t in texts.items()}
    # None stands for the end of a text.
    seen = Counter(w for i, found in words.items() if fold(i, 5) != 1 for w in [*found, None])
    n = seen.total()
    got = rows_of(queries.text_likelihoods(spark, FOLDER))
    assert set(got) == set(texts)
    for i, found in words.items():
        counts = [seen[w] for w in [*found, None]]
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (fold(i, 5) == 1, len(counts), sum(c > 0 for c in counts), n)
        want = math.fsum(math.log10((c + 0.5) / (n + 0.5 * (len(seen) + 1))) for c in counts)
        assert r.base_score == pytest.approx(want, rel=1e-9) and math.isfinite(r.score)


def test_quality_counts_and_languages(spark, texts):
    verdicts = rows_of(queries.quality_verdicts(spark, FOLDER))
    languages = rows_of(queries.document_languages(spark, FOLDER))
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{FOLDER}/documents.parquet").select("doc_id", "lang").collect()}
    right = []
    for i, text in texts.items():
        words = SPACE.findall(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if SPACE.search(line)]
        # A line without a word can equal no line with one, so only these lines matter.
        r = verdicts[i]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words)) and not (r.base_failed and r.kept)
        r = languages[i]
        assert r.held_out == (fold(i, 3) == 1) and (r.lang_pred == "und") == (not any(map(str.isalpha, text))) and 0 <= r.score <= 1
        if r.held_out and truth[i] and len(words) >= 20:
            right.append(r.lang_pred == truth[i])
    assert sum(right) > 0.95 * len(right) > 0


QUERIES = {
    "documents": [
        queries.simhash_groups,
        queries.token_digests,
        queries.quality_verdicts,
        queries.document_languages,
        queries.licence_labels,
        queries.secret_spans,
        queries.line_dedup,
        queries.benchmark_leaks,
        queries.text_likelihoods,
        corpus_pipeline.run,
    ],
    "pages": [queries.url_verdicts],
}


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("empty"))
    for name in ("documents", "benchmark", "pages"):
        spark.read.parquet(f"{FOLDER}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("query", [q for of in QUERIES.values() for q in of], ids=lambda q: q.__name__)
def test_empty_tables_give_empty_results(spark, empty, query):
    assert query(spark, empty).collect() == []


def prose(picked, sentences=12):
    """Made-up sentences, one to a line."""
    words = [a + b + c for a in ("ba", "ko", "ri", "tu", "me") for b in ("la", "so", "ni", "de") for c in ("n", "r", "st", "m", "ck")]
    return "\n".join(" ".join(picked.choices(words, k=picked.randrange(9, 16))).capitalize() + "." for _ in range(sentences))


def test_pipeline_removes_what_is_planted_and_keeps_the_rest(spark, tmp_path):
    picked = random.Random(11)
    clean = {i: prose(picked) for i in range(1, 31)}
    passage, item = prose(picked, 5), prose(picked, 4).replace("\n", " ")
    rows = dict(clean)
    rows[1] = f"{clean[1]}\n{passage}"
    rows[2] = f"{clean[2]}\n{passage}\n{prose(random.Random(12), 1)}"
    rows[101] = clean[3]
    longer = prose(picked, 60)
    rows[40], rows[102] = (t.replace("\n", " ") for t in (longer, longer.replace(longer.split()[300], "changed", 1)))
    # A near copy in short lines loses all that repeats; the line with its own word stays.
    lines = prose(picked, 20).split("\n")
    rows[41], rows[107] = "\n".join(lines), "\n".join([*lines[:10], f"Changed {lines[10]}", *lines[11:]])
    rows[103] = f"{prose(picked, 2)}\n{item}"
    rows[104] = "\n".join(["Home", "About us", "Contact", "Products", "News", "Careers", "Blog", "Help", "Search", "Log in", "Shop", "Terms"])
    rows[105], rows[106] = None, ""
    table = [(i, text, "en", "web", len(text or ""), "kept") for i, text in rows.items()]
    docs = spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, extra string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = rows_of(corpus_pipeline.run(spark, str(tmp_path)))
    assert set(got) == {*clean, 40, 41, 107}
    assert all(got[i].text == rows[i] for i in got if i not in (2, 107))
    assert got[107].text == f"Changed {lines[10]}"
    assert got[2].text == rows[2].replace(f"{passage}\n", "")
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    for r in got.values():
        ids = [int.from_bytes(r.token_ids[k : k + 4], "little") for k in range(0, len(r.token_ids), 4)]
        assert ids == tokenizer.encode(r.text, add_special_tokens=False).ids
        assert (r.n_chars, r.extra) == (len(r.text), "kept")
