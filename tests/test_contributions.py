"""Merged keyphrases against a plain pass, and shuffled features on made-up speeches."""

import random

from pyspark.sql import functions as F

from speechlens.operators.classify import fit_party_forest, shuffled_accuracy
from speechlens.operators.yake import without_variants


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            previous, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, previous + (x != y))
    return row[-1]


def test_variants_take_one_place(spark):
    picked = random.Random(6)
    stems = ["budget law", "budget", "health board", "new roads", "tax", "taxes on bread"]
    lists = [["budget law", "budget laws", "law"], []]
    lists += [[picked.choice(stems) + picked.choice(["", "s", "x", " y"]) for _ in range(12)] for _ in range(20)]
    rows = [(i, [(float(n), p, n / 7) for n, p in enumerate(phrases)]) for i, phrases in enumerate(lists)]
    docs = spark.createDataFrame(rows, "id int, best array<struct<order:double, phrase:string, score:double>>")
    found = dict(docs.select("id", without_variants(F.col("best"), 4, 0.85)["phrase"]).collect())
    for i, phrases in enumerate(lists):
        kept = []
        for p in phrases:
            if len(kept) < 4 and all(edits(p, q) > 0.15 * max(len(p), len(q)) + 1e-9 for q in kept):
                kept.append(p)
        assert found[i] == kept
    assert found[0] == ["budget law", "law"]


def test_only_the_telling_column_loses_accuracy(spark):
    picked = random.Random(8)
    rows = []
    for i in range(900):
        party = picked.choice("abc")
        region = party if picked.random() < 0.95 else "x"
        rows.append((i, party, region, picked.choice("mf"), " ".join(picked.choices(["bread", "roads", "taxes"], k=4)), picked.random()))
    schema = "speech_id long, political_party string, region string, gender string, speech_processed string, noise double"
    table = spark.createDataFrame(rows, schema)
    train, test = table.where("speech_id % 3 > 0"), table.where("speech_id % 3 = 0")
    model = fit_party_forest(train, ["region", "gender"], ["noise"])
    features = ["region", "gender", "speech_processed", "noise"]
    found = {r.feature: r for r in shuffled_accuracy(model, test, features, "speech_id").collect()}
    assert set(found) == set(features) and {round(r.accuracy, 9) for r in found.values()} == {round(found["noise"].accuracy, 9)}
    assert found["noise"].accuracy > 0.9 and found["region"].loss > 0.4
    assert all(abs(found[c].loss) < 0.05 for c in features if c != "region")
