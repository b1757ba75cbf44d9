"""Sentence splitting, sentence tokens and transcript cleaning against plain-Python versions."""

import re
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F

from speechlens.functions.sentences import sentence_tokens, sentences
from speechlens.functions.text import sitting_day, year_of
from speechlens.plans import text_prep
from tests.helpers import data_dir

MARKS = ".!?;;…"


def py_sentences(text):
    if text is None:
        return []
    pieces, current, i = [], [], 0
    while i < len(text):
        ch = text[i]
        if ch in "\r\n":
            pieces.append("".join(current))
            current = []
            if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        else:
            current.append(ch)
            if ch in MARKS and i + 1 < len(text) and text[i + 1] in " \t\x0b\f\r\n":
                pieces.append("".join(current))
                current = []
        i += 1
    pieces.append("".join(current))
    stripped = [re.sub(r"^[ \t\x0b\f\r\n]+|[ \t\x0b\f\r\n]+$", "", p) for p in pieces]
    return [p for p in stripped if p]


def py_tokens(sentence):
    return re.findall(r"[()?!.,]|[^\s()?!.,]+", sentence, flags=re.ASCII)


def py_fold(s):
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M"))


def py_clean(text, stop):
    if text is None:
        return None
    words = re.findall(r"[^\W\d_]+", py_fold(text.lower()))
    return " ".join(w for w in words if w not in stop)


def _versions(folder):
    path = f"{data_dir(folder)}/speeches.parquet"
    return duckdb.sql(
        f"SELECT DISTINCT ON (speech_id, loaded_at) speech_id, loaded_at, speech FROM read_parquet('{path}')"
    ).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentences_match_plain_python(spark, folder):
    got = {}
    for r in text_prep.speech_sentences(spark, data_dir(folder)).collect():
        got.setdefault((r.speech_id, r.loaded_at), {})[r.sentence_no] = r.sentence
    for speech_id, loaded_at, speech in _versions(folder):
        want = py_sentences(speech)
        mine = got.get((speech_id, loaded_at.replace(tzinfo=None)), {})
        have = [mine[i] for i in sorted(mine)]
        assert have == want, speech_id
        assert "".join(have).translate({32: None, 9: None}) == re.sub(r"\s", "", speech)


def test_sentence_rules_on_made_up_text(spark):
    # Made-up transcript for the test: decimals, a run of marks, a Greek
    # question mark, an ellipsis and a line break.
    text = "Τιμή 3.5 ευρώ. Ναι!? Πώς;  Καλά… τέλος\nνέα γραμμή.Χωρίς κενό"
    df = spark.createDataFrame([(1, text)], "speech_id long, speech string")
    from speechlens.functions.sentences import sentence_tokens, sentences
    from pyspark.sql import functions as F

    row = df.select(sentences(F.col("speech")).alias("s")).first()
    assert row.s == py_sentences(text)
    assert row.s[0] == "Τιμή 3.5 ευρώ."
    toks = df.select(sentence_tokens(F.lit("Ναι (όχι), 3.5!")).alias("t")).first().t
    assert toks == ["Ναι", "(", "όχι", ")", ",", "3", ".", "5", "!"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sentence_tokens_rebuild_sentences(spark, folder):
    toks = text_prep.sentence_tokens(spark, data_dir(folder))
    sents = text_prep.speech_sentences(spark, data_dir(folder))
    from pyspark.sql import functions as F

    joined = toks.groupBy("speech_id", "loaded_at", "sentence_no").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("token_no", "token"))), lambda s: s["token"]), "").alias("t")
    )
    bad = (
        sents.join(joined, ["speech_id", "loaded_at", "sentence_no"], "left")
        .where(F.coalesce(F.col("t"), F.lit("")) != F.regexp_replace("sentence", r"\s", ""))
        .count()
    )
    assert bad == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_preprocess_matches_plain_python(spark, folder):
    path = f"{data_dir(folder)}/stopwords.parquet"
    stop = {py_fold(w.lower()) for (w,) in duckdb.sql(f"SELECT word FROM read_parquet('{path}')").fetchall()}
    got = {(r.speech_id, r.loaded_at): r.processed for r in text_prep.speech_preprocess(spark, data_dir(folder)).collect()}
    versions = _versions(folder)
    assert len(got) == len(versions)
    mismatched = [sid for sid, la, sp in versions if got[(sid, la.replace(tzinfo=None))] != py_clean(sp, stop)]
    assert not mismatched, mismatched[:5]


def test_preprocess_ignores_case_accents_and_form(spark):
    # Made-up words for the test, composed and decomposed.
    composed = "ΚΑΛΗΜΈΡΑ Νόμος, και 12 ψήφοι"
    decomposed = unicodedata.normalize("NFD", composed)
    df = spark.createDataFrame([(1, composed), (2, decomposed), (3, None)], "speech_id long, speech string")
    stop = spark.createDataFrame([("και", "base")], "word string, list_name string")
    rows = {r.speech_id: r.processed for r in text_prep.clean_transcripts(df, stop).collect()}
    assert rows[1] == rows[2] == "καλημερα νομος ψηφοι"
    assert rows[3] is None


def test_unicode_white_space_counts(spark):
    nbsp = " "
    df = spark.createDataFrame([(f"12/03/2008{nbsp}", f"One.{nbsp}Two three.{nbsp}")], "sitting_date string, speech string")
    found = df.select(year_of("sitting_date"), sitting_day("sitting_date").cast("string"), sentences(F.col("speech"))).first()
    assert tuple(found) == (2008, "2008-03-12", ["One.", "Two three."])
    assert df.select(sentence_tokens(F.lit(f"Two{nbsp}three."))).first()[0] == ["Two", "three", "."]
