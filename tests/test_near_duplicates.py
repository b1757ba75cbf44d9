"""Near-duplicate speeches against brute force, with a large group of copies."""

import datetime
import itertools

from speechlens.plans.similarity import near_duplicate_speeches
from speechlens.sources.tables import SPEECH_SCHEMA


def _brute(rows):
    sets = {}
    for sid, text in rows:
        words = set(t for t in (text or "").lower().split(" ") if t)
        if len(words) >= 10:
            sets.setdefault(sid, []).append(words)
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        best = max(len(x & y) / len(x | y) for x in sets[a] for y in sets[b])
        if best >= 0.8:
            out[(a, b)] = best
    return out


def test_near_duplicates_match_brute_force(spark, tmp_path):
    # Made-up speeches for the test: twelve copies of one text under other
    # ids, a revision, near copies with extra words, and unrelated texts.
    base = " ".join(f"w{i}" for i in range(12))
    rows = [(i, base) for i in range(1, 13)]
    rows += [(13, base + " extra"), (14, base + " extra more"), (15, " ".join(f"v{i}" for i in range(15)))]
    rows += [(16, "short text"), (17, None), (1, base + " revised")]
    ts = datetime.datetime(2020, 1, 1)
    full = [
        (sid, "m", "01/01/2020", "p", "s", "t", "party", "g", "r", "member", "male", text or "", text, ts + datetime.timedelta(minutes=n))
        for n, (sid, text) in enumerate(rows)
    ]
    spark.createDataFrame(full, SPEECH_SCHEMA).write.parquet(str(tmp_path / "speeches.parquet"))
    got = {(r.speech_id_a, r.speech_id_b): r.similarity for r in near_duplicate_speeches(spark, str(tmp_path)).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
    assert len(want) > 66
