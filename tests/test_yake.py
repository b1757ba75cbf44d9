"""YAKE keyphrases against a direct plain-Python computation of the same formulas."""

import math
import re
import statistics

from pyspark.sql import functions as F

from speechlens.operators.yake import keyphrases
from tests.test_text_prep import py_sentences

STOP = {"και", "το", "the", "of"}


def py_yake(text, k=10, threshold=0.5, max_words=3):
    sents = [re.findall(r"[()?!.,]|[^\s()?!.,]+", s) for s in py_sentences(text)]
    occ = {}
    for si, toks in enumerate(sents):
        for i, tok in enumerate(toks):
            if not re.search(r"[^\W\d_]", tok):
                continue
            t = tok.lower()
            letters = re.sub(r"[\W\d_]", "", tok)
            o = occ.setdefault(t, {"tf": 0, "acr": 0, "cap": 0, "sents": [], "left": [], "right": []})
            o["tf"] += 1
            acr = len(letters) > 1 and letters == letters.upper()
            o["acr"] += acr
            o["cap"] += (i > 0 and tok[0].isupper() and not acr)
            o["sents"].append(si)
            if i > 0 and re.search(r"[^\W\d_]", toks[i - 1]):
                o["left"].append(toks[i - 1].lower())
            if i + 1 < len(toks) and re.search(r"[^\W\d_]", toks[i + 1]):
                o["right"].append(toks[i + 1].lower())
    content = [o["tf"] for t, o in occ.items() if t not in STOP]
    mean, std, mx = statistics.mean(content), statistics.pstdev(content), max(content)
    score = {}
    for t, o in occ.items():
        tf = o["tf"]
        case = max(o["acr"], o["cap"]) / (1 + math.log(tf))
        pos = math.log(math.log(3 + statistics.median(o["sents"])))
        freq = tf / (mean + std)
        side = lambda xs: len(set(xs)) / len(xs) if xs else 0.0
        rel = 1 + (side(o["left"]) + side(o["right"])) * tf / mx
        spread = len(set(o["sents"])) / len(sents)
        score[t] = rel * pos / (case + freq / rel + spread / rel)
    phrases = {}
    for toks in sents:
        for i in range(len(toks)):
            for n in range(1, max_words + 1):
                run = toks[i:i + n]
                if len(run) < n or not all(re.search(r"[^\W\d_]", x) for x in run):
                    continue
                words = [x.lower() for x in run]
                if words[0] in STOP or words[-1] in STOP:
                    continue
                phrases.setdefault(" ".join(words), [words, 0])[1] += 1
    out = []
    for p, (words, ptf) in phrases.items():
        ss = [score[w] for w in words if w not in STOP]
        s = math.prod(ss) / (ptf * (1 + sum(ss)))
        if s < threshold:
            out.append((s, p))
    return sorted(out)[:k]


def test_matches_plain_python(spark):
    # Made-up transcripts for the test: mixed case, an acronym, stop words,
    # punctuation and repeated phrases.
    texts = [
        "Η Βουλή ψηφίζει το νομοσχέδιο. Το ΦΠΑ και η Βουλή! Νέο νομοσχέδιο για το ΦΠΑ, και η Βουλή ψηφίζει.",
        "The budget of the state. The State budget grows; budget cuts of the state follow...\nNew budget.",
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "doc long, speech string")
    stop = F.array(*[F.lit(w) for w in sorted(STOP)])
    got = keyphrases(df, ["doc"], stop).orderBy("doc", "rank").collect()
    for doc, text in enumerate(texts):
        want = py_yake(text)
        mine = [(r.score, r.keyphrase) for r in got if r.doc == doc]
        assert [p for _, p in mine] == [p for _, p in want]
        assert all(abs(a - b) < 1e-9 for (a, _), (b, _) in zip(mine, want))


def test_more_text_makes_more_partitions_not_larger_ones(spark):
    from pyspark.sql import functions as F

    from speechlens.plans.yake_keywords import VERSION, _versions

    # Made-up speeches for the test, 400,000 letters each.
    rows = spark.range(200).select(
        F.col("id").alias("speech_id"), F.timestamp_seconds("id").alias("loaded_at"), F.repeat(F.lit("word "), 80_000).alias("speech")
    )
    versions = _versions(rows)
    assert versions.rdd.getNumPartitions() == 40
    assert versions.select(*VERSION).count() == 200
