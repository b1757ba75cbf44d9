"""Searching whole texts gives what searching their reduced words gives."""

from speechlens.plans.search import search, speech_search
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import read_table, speeches
from tests.helpers import assert_same_rows, data_dir


def test_whole_texts_rank_like_reduced_ones(spark):
    folder = data_dir("odd")
    columns = ["speech_id", "loaded_at", "speech_processed"]
    docs = latest_versions(speeches(spark, folder, columns), columns)
    whole = search(docs, read_table(spark, folder, "topic_terms"), "speech_id", "topic")
    reduced = speech_search(spark, folder).select(whole.columns)
    assert_same_rows(whole.toPandas(), reduced.toPandas())
