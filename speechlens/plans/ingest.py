"""Loading the export: batch ingest and the streaming jobs that keep tables current.

Every job writes below a fresh folder under the session's checkpoint root and
returns the table it produced, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from speechlens.plans.common import TOKENS_SQL, YEAR_SQL
from speechlens.session import new_work_dir
from speechlens.sources.ingest import ingest_speeches, read_clean
from speechlens.sources.tables import speeches
from speechlens.streaming import jobs


def speech_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest version of each speech with its year, bad rows quarantined, written partitioned by year."""
    out = new_work_dir(spark, "speech-ingest")
    ingest_speeches(speeches(spark, data_dir), out)
    return read_clean(spark, out)


def speech_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean latest-version table maintained from the export read as a stream."""
    out = new_work_dir(spark, "speech-stream")
    jobs.stream_ingest(spark, data_dir, out)
    tables = new_work_dir(spark, "speech-stream-tables")
    jobs.publish_ingested(spark, out, tables)
    return read_clean(spark, tables)


def streaming_party_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of each party's words over the latest version of each speech."""
    out = new_work_dir(spark, "party-terms")
    jobs.stream_party_term_counts(spark, data_dir, out)
    return jobs.party_term_counts(spark, out)


def streaming_daily_speech_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Speeches and speakers per sitting day, late rows counted on their own day."""
    out = new_work_dir(spark, "daily-counts")
    jobs.stream_daily_counts(spark, data_dir, out)
    return jobs.daily_counts(spark, out)


def streaming_member_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each member first spoke and first appeared in the export."""
    out = new_work_dir(spark, "first-seen")
    jobs.stream_first_seen(spark, data_dir, out)
    return jobs.member_first_seen(spark, out)


def streaming_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival month: rows received, rows over thirty days late, undated rows, greatest lag."""
    out = new_work_dir(spark, "late-arrivals")
    jobs.stream_late_arrivals(spark, data_dir, out)
    return jobs.late_arrivals(spark, out)


_COLUMNS_SQL = (
    "speech_id, member_name, sitting_date, parliamentary_period, parliamentary_session, parliamentary_sitting, "
    "political_party, government, member_region, roles, member_gender, speech, speech_processed, loaded_at"
)

# DuckDB expression for the sitting day (day/month/four-digit year, else null).
SITTING_DAY_SQL = (
    "CASE WHEN regexp_full_match(trim(sitting_date, ' \\t\\n\\r'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN try_strptime(trim(sitting_date, ' \\t\\n\\r'), '%d/%m/%Y')::DATE END"
)

SPEECH_INGEST_SQL = f"""
WITH latest AS (
  SELECT {_COLUMNS_SQL} FROM speeches
  QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY loaded_at DESC) = 1
)
SELECT *, {YEAR_SQL} AS year FROM latest
WHERE {YEAR_SQL} IS NOT NULL AND speech_processed IS NOT NULL
"""

SPEECH_STREAM_INGEST_SQL = SPEECH_INGEST_SQL

STREAMING_PARTY_TERM_COUNTS_SQL = f"""
WITH latest AS (
  SELECT * FROM speeches QUALIFY row_number() OVER (PARTITION BY speech_id ORDER BY loaded_at DESC) = 1
)
SELECT political_party, term, count(*) AS count
FROM (SELECT political_party, unnest({TOKENS_SQL}) AS term FROM latest WHERE political_party IS NOT NULL)
GROUP BY political_party, term
"""

STREAMING_DAILY_SPEECH_COUNTS_SQL = f"""
SELECT sitting_day, count(DISTINCT speech_id) AS speeches, count(DISTINCT member_name) AS members,
  max(loaded_at) AS last_loaded_at
FROM (SELECT *, {SITTING_DAY_SQL} AS sitting_day FROM speeches)
WHERE sitting_day IS NOT NULL
GROUP BY sitting_day
"""

STREAMING_MEMBER_FIRST_SEEN_SQL = f"""
SELECT member_name, min(sitting_day) AS first_sitting_day, min(loaded_at) AS first_loaded_at,
  count(DISTINCT speech_id) AS speeches
FROM (SELECT *, {SITTING_DAY_SQL} AS sitting_day FROM speeches)
WHERE member_name IS NOT NULL
GROUP BY member_name
"""

STREAMING_LATE_ARRIVALS_SQL = f"""
WITH s AS (
  SELECT date_trunc('month', timezone('UTC', loaded_at))::DATE AS arrival_month, {SITTING_DAY_SQL} AS sitting_day,
    timezone('UTC', loaded_at)::DATE AS load_day
  FROM speeches
)
SELECT arrival_month, count(*) AS rows,
  count(*) FILTER (WHERE date_diff('day', sitting_day, load_day) > 30) AS late_rows,
  count(*) FILTER (WHERE sitting_day IS NULL) AS undated_rows,
  max(date_diff('day', sitting_day, load_day)) AS max_lag_days
FROM s GROUP BY arrival_month
"""
