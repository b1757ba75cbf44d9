"""The filter audit against a plain walk through all orders, on small made-up documents."""

import random
import re
from itertools import permutations

from speechlens.llm import audit

DOCS = "doc_id long, text string, source string, mask int, rows int"
LABELS = "doc_id long, quality int, toxic int"


def plain_audit(docs, labels):
    """One pass for each order over the documents of each part."""
    failing = []
    for i, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((t or "") == text and j is not None and (i is None or j < i) for j, t, _ in docs),
        }
        quality, toxic = labels.get(i, (0, 0))
        failing.append((part or "", {k for k, v in fails.items() if v}, quality == 1, toxic == 1))
    want = {}
    for part in {f[0] for f in failing}:
        rows = [f for f in failing if f[0] == part]
        removals = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = rows
            for step, letter in enumerate(order, 1):
                gone = [f for f in left if letter in f[1]]
                left = [f for f in left if letter not in f[1]]
                removals[letter] += len(gone)
                fails = sum(letter in f[1] for f in rows)
                want[part, "".join(order), step] = [
                    len(left), len(gone), fails - len(gone), sum(f[1] == {letter} for f in rows),
                    sum(f[2] for f in gone), sum(f[3] for f in gone),
                ]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(removals[order[step - 1]])
    return want


def test_audit_equals_a_walk_through_all_orders(spark):
    picked = random.Random(2)
    texts = [None, "", "A", "one two", "x " * 300, "café \x1f   " * 90]
    for _ in range(40):
        words = [str(picked.randrange(picked.choice([60, 5000]))) for _ in range(picked.choice([199, 200, 260]))]
        texts.append(" ".join(words) + picked.choice(["", " #", "A" * 40, "\x0b\x0c\r\n"]))
    docs = [(i, picked.choice(texts), picked.choice(["web", "web", "news", None, ""])) for i in range(1, 200)]
    docs += [docs[0], docs[0], (None, texts[7], "web"), (None, texts[7], "news")]
    labels = [(i, picked.choice([0, 1, None]), picked.choice([0, 1, None])) for i in range(0, 150)]
    found = audit.filter_interactions(
        spark.createDataFrame([(*d, 0, 0) for d in docs], DOCS), spark.createDataFrame(labels, LABELS)
    ).collect()
    want = plain_audit(docs, {i: (q, t) for i, q, t in labels})
    assert {tuple(r)[:3]: list(r)[3:] for r in found} == want and len(found) == 600 * 3


def test_no_documents_and_no_labels(spark):
    none = spark.createDataFrame([], LABELS)
    assert audit.filter_interactions(spark.createDataFrame([], DOCS), none).count() == 0
    found = audit.filter_interactions(spark.createDataFrame([(1, "a", "s", 0, 0)], DOCS), none)
    assert found.where("removed = 1").count() == 120 and found.where("good_lost + toxic_lost > 0").count() == 0


def test_fields_hold_large_counts():
    total = (1 << 62) * audit.packed_outcomes(31) + audit.packed_outcomes(0)
    assert audit.unpacked(total).max() == 1 << 62 and audit.unpacked(total)[0].tolist() == [1, 1 << 62, 0, 0]
