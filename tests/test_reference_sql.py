"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import importlib

import pytest

from tests.helpers import assert_same_rows, data_dir, duck_query

# (module, query function, reference SQL constant)
CASES = [
    ("keywords", "party_year_keywords_tfidf", "PARTY_YEAR_KEYWORDS_TFIDF_SQL"),
    ("keywords", "member_year_keywords_tfidf", "MEMBER_YEAR_KEYWORDS_TFIDF_SQL"),
    ("keywords", "year_keywords_tfidf", "YEAR_KEYWORDS_TFIDF_SQL"),
    ("keywords", "party_year_keywords_floor_idf", "PARTY_YEAR_KEYWORDS_FLOOR_IDF_SQL"),
    ("corpus", "speech_years", "SPEECH_YEARS_SQL"),
    ("corpus", "corpus_counts", "CORPUS_COUNTS_SQL"),
    ("corpus", "member_party_profiles", "MEMBER_PARTY_PROFILES_SQL"),
    ("corpus", "member_year_activity", "MEMBER_YEAR_ACTIVITY_SQL"),
    ("corpus", "members_both_periods", "MEMBERS_BOTH_PERIODS_SQL"),
    ("corpus", "term_trend_by_year", "TERM_TREND_BY_YEAR_SQL"),
    ("corpus", "member_word_counts", "MEMBER_WORD_COUNTS_SQL"),
    ("corpus", "party_word_counts", "PARTY_WORD_COUNTS_SQL"),
    ("corpus", "member_topic_usage_fixed", "MEMBER_TOPIC_USAGE_FIXED_SQL"),
    ("corpus", "party_topic_usage_fixed", "PARTY_TOPIC_USAGE_FIXED_SQL"),
    ("vectors", "dense_speech_index", "DENSE_SPEECH_INDEX_SQL"),
    ("vectors", "postings_build", "POSTINGS_BUILD_SQL"),
    ("vectors", "vocabulary_fit", "VOCABULARY_FIT_SQL"),
    ("vectors", "speech_tfidf_vectors", "SPEECH_TFIDF_VECTORS_SQL"),
    ("vectors", "member_profile_tfidf", "MEMBER_PROFILE_TFIDF_SQL"),
    ("vectors", "category_codes", "CATEGORY_CODES_SQL"),
    ("vectors", "train_test_assignment", "TRAIN_TEST_ASSIGNMENT_SQL"),
    ("ingest", "speech_ingest", "SPEECH_INGEST_SQL"),
    ("ingest", "speech_stream_ingest", "SPEECH_STREAM_INGEST_SQL"),
    ("ingest", "streaming_party_term_counts", "STREAMING_PARTY_TERM_COUNTS_SQL"),
    ("ingest", "streaming_daily_speech_counts", "STREAMING_DAILY_SPEECH_COUNTS_SQL"),
    ("ingest", "streaming_member_first_seen", "STREAMING_MEMBER_FIRST_SEEN_SQL"),
    ("ingest", "streaming_late_arrivals", "STREAMING_LATE_ARRIVALS_SQL"),
    ("drift", "divergent_member_years", "DIVERGENT_MEMBER_YEARS_SQL"),
    ("drift", "divergent_party_years", "DIVERGENT_PARTY_YEARS_SQL"),
    ("drift", "divergent_years_positional", "DIVERGENT_YEARS_POSITIONAL_SQL"),
    ("drift", "member_language_drift", "MEMBER_LANGUAGE_DRIFT_SQL"),
    ("drift", "party_language_drift", "PARTY_LANGUAGE_DRIFT_SQL"),
    ("drift", "member_keyword_evolution_tfidf", "MEMBER_KEYWORD_EVOLUTION_TFIDF_SQL"),
    ("drift", "party_keyword_evolution_tfidf", "PARTY_KEYWORD_EVOLUTION_TFIDF_SQL"),
    ("drift", "member_drift_terms", "MEMBER_DRIFT_TERMS_SQL"),
    ("drift", "party_drift_terms", "PARTY_DRIFT_TERMS_SQL"),
    ("similarity", "similar_members_jaccard", "SIMILAR_MEMBERS_JACCARD_SQL"),
    ("similarity", "similar_members_euclidean", "SIMILAR_MEMBERS_EUCLIDEAN_SQL"),
    ("similarity", "similar_members_halves", "SIMILAR_MEMBERS_HALVES_SQL"),
    ("similarity", "near_duplicate_speeches", "NEAR_DUPLICATE_SPEECHES_SQL"),
    ("similarity", "party_pair_similarity", "PARTY_PAIR_SIMILARITY_SQL"),
    ("similarity", "member_nearest_neighbours", "MEMBER_NEAREST_NEIGHBOURS_SQL"),
    ("phrases", "member_top_phrases", "MEMBER_TOP_PHRASES_SQL"),
    ("phrases", "member_top_phrases_distinct", "MEMBER_TOP_PHRASES_DISTINCT_SQL"),
    ("phrases", "year_top_phrases", "YEAR_TOP_PHRASES_SQL"),
    ("phrases", "speech_trigrams", "SPEECH_TRIGRAMS_SQL"),
    ("contrast", "party_distinctive_phrases", "PARTY_DISTINCTIVE_PHRASES_SQL"),
    ("contrast", "monthly_term_surges", "MONTHLY_TERM_SURGES_SQL"),
    ("search", "speech_search", "SPEECH_SEARCH_SQL"),
    ("members", "member_party_history", "MEMBER_PARTY_HISTORY_SQL"),
    ("reuse", "reused_passages", "REUSED_PASSAGES_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,function,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, folder, module, function, sql):
    mod = importlib.import_module(f"speechlens.plans.{module}")
    got = getattr(mod, function)(spark, data_dir(folder)).toPandas()
    want = duck_query(getattr(mod, sql), data_dir(folder))
    assert_same_rows(got, want)
