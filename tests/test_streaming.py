"""Streaming jobs: results do not depend on batch boundaries and survive a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from speechlens.sources.ingest import read_clean, read_quarantine, write_tables
from speechlens.sources.tables import SPEECH_SCHEMA
from speechlens.streaming import jobs
from tests.helpers import assert_same_rows, data_dir, duck_query
from speechlens.plans import ingest


def _split_export(spark, folder, parts):
    """Copy the export into ``parts`` files cut by load time, in load order."""
    src = spark.read.parquet(f"{data_dir(folder)}/speeches.parquet")
    bounds = src.select(F.percentile_approx("loaded_at", [i / parts for i in range(1, parts)], 10000)).first()[0]
    root = tempfile.mkdtemp(prefix="stream-src-")
    pieces = []
    lo = None
    for hi in list(bounds) + [None]:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("loaded_at") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("loaded_at") < F.lit(hi))
        pieces.append(src.where(cond))
        lo = hi
    return root, pieces


def _publish(piece, root, n):
    staging = tempfile.mkdtemp(prefix="stream-stage-")
    piece.coalesce(1).write.mode("overwrite").parquet(staging)
    name = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(f"{root}/speeches.parquet", exist_ok=True)
    os.rename(f"{staging}/{name}", f"{root}/speeches.parquet/part-{n:03d}.parquet")


CASES = [
    ("ingest", lambda s, d, o, k: jobs.stream_ingest(s, d, o, k), lambda s, o: jobs.ingested(s, o)[0], ingest.SPEECH_STREAM_INGEST_SQL),
    ("terms", jobs.stream_party_term_counts, jobs.party_term_counts, ingest.STREAMING_PARTY_TERM_COUNTS_SQL),
    ("days", jobs.stream_daily_counts, jobs.daily_counts, ingest.STREAMING_DAILY_SPEECH_COUNTS_SQL),
    ("members", jobs.stream_first_seen, jobs.member_first_seen, ingest.STREAMING_MEMBER_FIRST_SEEN_SQL),
    ("late", jobs.stream_late_arrivals, jobs.late_arrivals, ingest.STREAMING_LATE_ARRIVALS_SQL),
]


@pytest.mark.parametrize("name,run,result,sql", CASES, ids=[c[0] for c in CASES])
def test_stream_in_batches_with_restart(spark, name, run, result, sql):
    root, pieces = _split_export(spark, "odd", 4)
    out = tempfile.mkdtemp(prefix=f"stream-{name}-")
    # First two files, one per batch; then stop.
    _publish(pieces[0], root, 0)
    _publish(pieces[1], root, 1)
    run(spark, root, out, 1)
    # The rest arrive while the job is down; the restarted job continues.
    _publish(pieces[2], root, 2)
    _publish(pieces[3], root, 3)
    run(spark, root, out, 1)
    # A rerun with nothing new changes nothing.
    run(spark, root, out, 1)
    got = result(spark, out).toPandas()
    want = duck_query(sql, data_dir("odd"))
    assert_same_rows(got[list(want.columns)], want)


@pytest.mark.parametrize("name,run,result,sql", CASES[:3], ids=[c[0] for c in CASES[:3]])
def test_replayed_batch_is_not_applied_twice(spark, name, run, result, sql):
    root, pieces = _split_export(spark, "odd", 3)
    out = tempfile.mkdtemp(prefix=f"replay-{name}-")
    _publish(pieces[0], root, 0)
    _publish(pieces[1], root, 1)
    run(spark, root, out, 1)
    # Forget that the last batch was committed, as if the job died after
    # writing its output: the restarted job runs that batch again.
    for commits in (os.path.join(out, job, "commits") for job in ("_checkpoint", "_totals")):
        if os.path.exists(commits):
            last = max(int(f) for f in os.listdir(commits) if f.isdigit())
            for leftover in (str(last), f".{last}.crc"):
                if os.path.exists(os.path.join(commits, leftover)):
                    os.remove(os.path.join(commits, leftover))
    _publish(pieces[2], root, 2)
    run(spark, root, out, 1)
    got = result(spark, out).toPandas()
    want = duck_query(sql, data_dir("odd"))
    assert_same_rows(got[list(want.columns)], want)


def test_streamed_tables_are_written_with_their_quarantine(spark):
    out, tables = tempfile.mkdtemp(prefix="stream-in-"), tempfile.mkdtemp(prefix="stream-out-")
    jobs.stream_ingest(spark, data_dir("odd"), out)
    jobs.publish_ingested(spark, out, tables)
    bad = read_quarantine(spark, tables).select("speech_id", "reason").collect()
    good = [r.speech_id for r in read_clean(spark, tables).select("speech_id").collect()]
    known = {r.speech_id for r in spark.read.parquet(f"{data_dir('odd')}/speeches.parquet").select("speech_id").collect()}
    assert bad and all(r.reason for r in bad)
    assert sorted([*good, *(r.speech_id for r in bad)]) == sorted(known)


def test_every_batch_gives_full_new_counts(spark):
    root, out = tempfile.mkdtemp(prefix="stream-counts-"), tempfile.mkdtemp(prefix="stream-counts-out-")
    columns = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in SPEECH_SCHEMA)
    row = lambda id, day, party, text: (
        spark.sql(f"SELECT {columns}")
        .withColumns({"speech_id": F.lit(id).cast("long"), "political_party": F.lit(party), "speech_processed": F.lit(text)})
        .withColumn("loaded_at", F.make_timestamp(*map(F.lit, (2010, 1, day, 0, 0, 0))))
    )
    _publish(row(1, 5, "x", "a a b").union(row(3, 5, "x", "d")), root, 0)
    jobs.stream_party_term_counts(spark, root, out, 1)
    # A revision, a new speech, and a version older than the known one.
    _publish(row(1, 6, "y", "a c").union(row(2, 6, "x", "a")).union(row(3, 4, "x", "e")), root, 1)
    jobs.stream_party_term_counts(spark, root, out, 1)
    batches = [
        {(r.political_party, r.term): r["count"] for r in spark.read.parquet(f"{out}/totals/batch={i}").collect()} for i in (0, 1)
    ]
    assert batches[0] == {("x", "a"): 2, ("x", "b"): 1, ("x", "d"): 1}
    assert batches[1] == {("x", "a"): 1, ("x", "b"): 0, ("y", "a"): 1, ("y", "c"): 1}


def test_a_large_year_is_written_by_several_tasks(spark, tmp_path):
    rows = spark.range(4000).selectExpr("id AS speech_id", "IF(id % 8 = 0, 2001, 2002) AS year", "repeat(sha2(string(id), 512), 2) AS speech")
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    files = {}
    try:
        for limit in ("64m", "64k"):
            spark.conf.set(size, limit)
            write_tables(rows, rows.limit(0), f"{tmp_path}/{limit}")
            files[limit] = [len(list((tmp_path / limit / "clean" / f"year={y}").glob("*.parquet"))) for y in (2001, 2002)]
    finally:
        spark.conf.unset(size)
    assert files["64m"] == [1, 1] and files["64k"][1] > 4 > files["64k"][0]
