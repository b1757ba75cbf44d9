"""Reused passages, party positions and the prepared corpus against plain Python."""

import datetime
import random
import re
import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from speechlens.plans.analysis import analysis_corpus, prepare_corpus
from speechlens.plans.positions import first_axis, party_positions
from speechlens.plans.reuse import shared_passages
from speechlens.sources.tables import SPEECH_SCHEMA
from tests.helpers import data_dir


def test_passages_are_traced_to_their_first_source(spark):
    picked = random.Random(3)
    docs = []
    for i in range(60):
        day = datetime.date(2010, 1, 1 + picked.randrange(5))
        words = []
        for _ in range(picked.randrange(5)):
            # Few words, so that runs of three recur, within a document and across.
            words += picked.choices("abcdef", k=4)
        docs.append((i, picked.choice("XYZ"), day, words))
    docs.append((60, "X", day, None))
    table = spark.createDataFrame(docs, "id long, author string, day date, tokens array<string>")
    want = set()
    for i, author, day, words in docs:
        sources = {}
        for at in range(len(words or []) - 2):
            earlier = [
                (d, j, a)
                for j, a, d, w in docs
                if a != author and (d, j) < (day, i) and any(w[k : k + 3] == words[at : at + 3] for k in range(len(w or []) - 2))
            ]
            if earlier:
                sources[at] = min(earlier)
        taken = sorted({at + k for at in sources for k in range(3)})
        for at in taken:
            if at - 1 not in taken:
                end = at
                while end in taken:
                    end += 1
                want.add((i, at, end - at, sources[at][1], sources[at][2]))
    got = shared_passages(table, 3).select("id", "start", "length", "source.id", "source.author").collect()
    assert len(want) > 30
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def speech_table(spark, folder, rows):
    """Made-up speeches, with nulls in the columns that a row does not name."""
    table = [tuple(r.get(c) for c in SPEECH_SCHEMA.names) for r in rows]
    spark.createDataFrame(table, SPEECH_SCHEMA).write.parquet(f"{folder}/speeches.parquet")
    return str(folder)


def speech(i, party, year, words):
    loaded = datetime.datetime(2020, 1, 1)
    return {"speech_id": i, "loaded_at": loaded, "political_party": party, "sitting_date": f"01/02/{year}", "speech_processed": words}


def test_positions_set_words_furthest_apart(spark, tmp_path):
    picked = random.Random(5)
    # Made-up parties: how often each says "left" rather than "right".
    lean = {"A": 0.9, "B": 0.6, "C": 0.1}
    rows = []
    for i in range(240):
        party = picked.choice("ABC")
        words = [("left" if picked.random() < lean[party] else "right") + picked.choice("123") for _ in range(20)]
        rows.append(speech(i, party, picked.choice([2001, 2002]), " ".join([*words, f"once{i}"])))
    found = party_positions(spark, speech_table(spark, tmp_path, rows)).toPandas()
    assert len(found) == 6 and found["tokens"].sum() == 240 * 20
    share, place = found["tokens"] / found["tokens"].sum(), found["position"]
    assert abs((share * place).sum()) < 1e-6 and abs((share * place**2).sum() - 1) < 1e-6
    assert place[place.abs().argmax()] > 0
    mean = found.groupby("political_party")["position"].mean()
    assert abs(mean["C"] - mean["B"]) > abs(mean["B"] - mean["A"]) > 0
    assert (mean["B"] - mean["A"]) * (mean["C"] - mean["B"]) > 0

    table = np.zeros((6, 6))
    names = [(r.political_party, r.year) for r in found.itertuples()]
    for r in rows:
        for word in r["speech_processed"].split()[:-1]:
            table[names.index((r["political_party"], int(r["sitting_date"][-4:]))), 3 * (word[0] == "l") + int(word[-1]) - 1] += 1
    mass, columns = table.sum(1) / table.sum(), table.sum(0) / table.sum()
    residual = (table / table.sum() - np.outer(mass, columns)) / np.sqrt(np.outer(mass, columns))
    spread = (columns * ((table / table.sum(0)).T @ place.to_numpy()) ** 2).sum()
    assert spread == pytest.approx(np.linalg.svd(residual)[1][0] ** 2, rel=1e-6)


def test_positions_of_one_row_and_of_equal_rows(spark, tmp_path):
    one = speech_table(spark, tmp_path / "one", [speech(i, "A", 2001, "x y") for i in range(4)])
    assert party_positions(spark, one).count() == 0
    place = first_axis(np.full((2, 2), 5.0), np.array([10.0, 10.0]))
    assert place.tolist() == pytest.approx([1, -1])


def clean(text, stop=()):
    bare = "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.category(c).startswith("M"))
    return " ".join(w for w in re.findall(r"[^\W\d_]+", bare) if w not in stop)


def test_corpus_does_not_depend_on_how_accents_are_stored(spark):
    day = "3/2/2010"
    texts = ["Ο Πρόεδρος ΤΟΥ ΣΏΜΑΤΟΣ, 한국 é", "και", "another text", None]
    rows = [(i, "Ann  Lee ", day, "P", t) for i, t in enumerate(texts)]
    rows += [(10, "Ann Lee", f" {day}", "P", unicodedata.normalize("NFD", texts[0]))]
    rows += [(11, None, day, "P", "x"), (12, " ", day, "P", "x"), (13, "B", "30/2/2010", "P", "x"), (14, "B", day, "", "x")]
    table = spark.createDataFrame(rows, "speech_id long, member_name string, sitting_date string, political_party string, speech string")
    stop = spark.createDataFrame([("a", "Καί"), ("a", "τού")], "list_name string, word string")
    corpus, quarantined = prepare_corpus(table, stop)
    got = {r.speech_id: r for r in corpus.collect()}
    assert set(got) == {0, 2, 10}
    assert got[0].text == got[10].text == clean(texts[0], {"του"})
    assert [got[i].first_id for i in (0, 2, 10)] == [0, 2, 0]
    assert {r.member for r in got.values()} == {"Ann Lee"} and {r.sitting_day for r in got.values()} == {datetime.date(2010, 2, 3)}
    assert {r.speech_id: r.reason for r in quarantined.collect()} == {
        1: "no words in speech",
        3: "no words in speech",
        11: "missing member",
        12: "missing member",
        13: "no valid sitting_date",
        14: "missing political_party",
    }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_corpus_reads_back_from_csv(spark, folder):
    rows = spark.read.parquet(f"{data_dir(folder)}/speeches.parquet").orderBy(F.desc("loaded_at")).toPandas()
    rows = rows.drop_duplicates("speech_id").set_index("speech_id")
    stop = {clean(w) for (w,) in spark.read.parquet(f"{data_dir(folder)}/stopwords.parquet").select("word").collect()}
    got = analysis_corpus(spark, data_dir(folder)).toPandas()
    assert got["speech_id"].is_unique and 0 < len(got) <= len(rows)
    first = got.groupby("text")["speech_id"].min()
    for r in got.itertuples():
        stored = rows.loc[r.speech_id]
        assert r.text == clean(stored["speech"], stop) and r.first_id == first[r.text]
        assert r.political_party == stored["political_party"]
        assert r.member == " ".join(unicodedata.normalize("NFC", stored["member_name"]).split())
