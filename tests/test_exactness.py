"""Values that must survive exactly: CSV round trips, distances of equal vectors, indices of wide tables."""

from random import Random

from pyspark.sql import functions as F

from speechlens.operators.relational import dense_index
from speechlens.operators.similarity import euclidean_verify, jaccard_join, prefix_candidates, verify_jaccard
from speechlens.plans import topics
from speechlens.sources.ingest import read_csv_export, write_csv_export
from speechlens.sources.tables import SPEECH_COLUMNS, SPEECH_SCHEMA
from tests.helpers import data_dir


def test_csv_export_keeps_spaces_and_reports_bad_records(spark, tmp_path):
    # Made-up rows: white space at both edges of every text column.
    texts = [c for c in SPEECH_COLUMNS if c not in ("speech_id", "loaded_at")]
    source = spark.range(3).select(
        F.col("id").alias("speech_id"),
        *[F.lit(f"  {c}, \"x\"\n y ").alias(c) for c in texts],
        F.timestamp_seconds("id").alias("loaded_at"),
    )
    source = source.select(*SPEECH_COLUMNS)
    write_csv_export(source, str(tmp_path / "export"))
    # Made-up bad record: too few fields.
    (tmp_path / "export" / "part-bad.csv").write_text(",".join(SPEECH_COLUMNS) + '\n"7","too short"\n')
    rows, rejects = read_csv_export(spark, str(tmp_path / "export"))
    assert rows.schema.names == SPEECH_SCHEMA.names
    assert rows.exceptAll(source).isEmpty() and source.exceptAll(rows).isEmpty()
    assert [r.speech_id for r in rejects.collect()] == [7]


def test_equal_vectors_have_distance_zero(spark):
    # Made-up large weights, equal in two documents and shifted in a third.
    weights = spark.createDataFrame(
        [(d, str(i), i * 1234.567 + (d == "c" and i < 4)) for i in range(300) for d in "abc"],
        "doc string, term string, weight double",
    )
    pairs = spark.createDataFrame([("a", "b"), ("a", "c"), ("x", "y")], "doc_a string, doc_b string")
    found = {(r.doc_a, r.doc_b): r.distance for r in euclidean_verify(pairs, weights).collect()}
    assert found["a", "b"] == 0.0 and found["x", "y"] == 0.0
    assert abs(found["a", "c"] - 2.0) < 1e-6


def test_indices_are_dense_beside_other_columns(spark):
    n = 400_000
    table = spark.range(n).select(F.xxhash64("id").alias("k"), "id", F.repeat(F.lit("x"), 20).alias("payload"))
    found = dense_index(table, ["k", "id"], partitions=16)
    row = found.agg(F.count_distinct("row_index"), F.min("row_index"), F.max("row_index")).first()
    assert tuple(row) == (n, 0, n - 1)


def test_jaccard_join_finds_all_pairs_at_a_high_threshold(spark):
    # Made-up sets: copies of one set with a few terms exchanged.
    sets = {d: {f"t{i}" for i in range(40)} - {f"t{d + k}" for k in range(d % 4)} | {f"own{d}"} for d in range(24)}
    table = spark.createDataFrame([(d, t) for d, s in sets.items() for t in s], "doc int, term string")
    found = {(r.doc_a, r.doc_b) for r in jaccard_join(table, 0.9).collect()}
    want = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.9}
    assert found == want and want


def test_corpus_model_is_fitted_once(spark, monkeypatch):
    folder = data_dir("sf0.001")
    first = topics.corpus_topics(spark, folder).orderBy("topic", "rank").collect()
    monkeypatch.setattr(topics, "fit_topics", None)
    assert topics.corpus_topics(spark, folder).orderBy("topic", "rank").collect() == first
    assert topics.lda_quality(spark, folder).first().iterations == 50


def test_documents_are_sent_to_blocks_not_to_each_candidate(spark, capsys):
    # Forty sets, each lacking one of forty words: every two share 38 of 40.
    sets = spark.createDataFrame([(d, f"w{i}") for d in range(40) for i in range(40) if i != d], "doc long, term string")
    pairs = spark.createDataFrame([(a, b) for a in range(40) for b in range(a + 1, 40)], "doc_a long, doc_b long")
    found = verify_jaccard(pairs, sets)
    assert {r.similarity for r in found.collect()} == {38 / 40}
    assert found.count() == 780
    found.explain()
    assert "FlatMapCoGroupsInPandas" in capsys.readouterr().out


def test_distances_of_many_close_vectors_come_from_blocks(spark, capsys):
    # Thirty vectors along one axis, and one without terms.
    weights = spark.createDataFrame([(d, t, float(d if t == "x" else 1)) for d in range(30) for t in "xyz"], "doc long, term string, weight double")
    pairs = spark.createDataFrame([(a, b) for a in range(30) for b in range(a + 1, 31)], "doc_a long, doc_b long")
    found = euclidean_verify(pairs, weights)
    for r in found.collect():
        want = r.doc_b - r.doc_a if r.doc_b < 30 else (r.doc_a**2 + 2) ** 0.5
        assert abs(r.distance - want) < 1e-12
    assert found.count() == 465
    found.explain()
    assert "FlatMapCoGroupsInPandas" in capsys.readouterr().out


def test_unlike_sets_that_share_rare_words_are_no_candidates(spark):
    random = Random(5)
    docs = {d: random.sample(range(300), 30) for d in range(200)}
    docs[200] = [*docs[0][1:], 300]
    sets = spark.createDataFrame([(d, f"w{i}") for d, words in docs.items() for i in words], "doc long, term string")
    assert [tuple(r) for r in prefix_candidates(sets, 0.8).collect()] == [(0, 200)]
