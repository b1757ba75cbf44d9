"""Structured Streaming jobs over the speech export.

The export is read as a file stream. What a job must remember is kept by key in
Spark's state store: the latest version of each speech, the values that a day
or member was seen with, and running totals. So a batch costs what it carries,
and old speeches are never read again. For many keys, keep the state on disk by
``spark.sql.streaming.stateStore.providerClass`` (the RocksDB provider).

The streaming checkpoint records which batches are done, and a stopped job
continues where it was. A batch that is run again after a failure starts from
the same state and replaces its own output, so nothing counts twice and results
do not depend on how the rows were cut into batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import IntegerType, StructField, StructType

from speechlens.functions.text import sitting_day, tokens
from speechlens.sources.ingest import split_clean, write_tables
from speechlens.sources.tables import SPEECH_COLUMNS, SPEECH_SCHEMA


def speech_stream(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The ``speeches`` table of ``data_dir`` as a file stream (a file or a folder of files)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/speeches.parquet")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(SPEECH_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(path.toString())
    return reader.option("pathGlobFilter", "speeches.parquet").parquet(data_dir)


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Run ``handle(batch, batch_id)`` over everything available, then stop."""
    query = (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _write_batch(df: DataFrame, log_dir: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")


# ------------------------------------------------------- latest versions


def version_changes(stream: DataFrame, remembered: Sequence[str] = ()) -> DataFrame:
    """The changes that a stream of speech versions makes to the table of latest versions.

    A version that is newer than the known one of its speech is passed on with
    ``sign`` 1, and the one it replaces with ``sign`` -1, of which only
    ``speech_id``, ``loaded_at`` and the ``remembered`` columns are filled.
    Older versions and repeated rows change nothing. What is known of each
    speech stands in Spark's state store, by id, so a batch costs what it
    carries, however many speeches there are.
    """
    rows = stream.withColumn("loaded_at", F.unix_micros("loaded_at"))
    state = ["loaded_at", *remembered]
    columns = rows.columns

    def newest(key: tuple, parts: Iterator[pd.DataFrame], known: GroupState) -> Iterator[pd.DataFrame]:
        best = None
        for part in parts:
            row = part.iloc[part["loaded_at"].argmax()]
            if best is None or row["loaded_at"] > best["loaded_at"]:
                best = row
        old = dict(zip(state, known.get, strict=True)) if known.exists else None
        if old and best["loaded_at"] <= old["loaded_at"]:
            return
        known.update(tuple(int(best[c]) if c == "loaded_at" else best[c] for c in state))
        changes = [{**best, "sign": 1}]
        if old:
            changes.append({"speech_id": key[0], **old, "sign": -1})
        yield pd.DataFrame(changes, columns=[*columns, "sign"]).astype({c: object for c in columns if c not in ("speech_id", "loaded_at")})

    changed = rows.groupBy("speech_id").applyInPandasWithState(
        newest,
        StructType([*rows.schema, StructField("sign", IntegerType())]),
        StructType([rows.schema[c] for c in state]),
        "append",
        GroupStateTimeout.NoTimeout,
    )
    return changed.withColumn("loaded_at", F.timestamp_micros("loaded_at"))


def _append(changes: DataFrame, folder: str) -> None:
    """Add everything available to a folder of Parquet files; a batch that is run again adds nothing twice."""
    query = changes.writeStream.format("parquet").option("checkpointLocation", f"{folder}/_checkpoint")
    query.trigger(availableNow=True).start(f"{folder}/changes").awaitTermination()


def stream_ingest(spark: SparkSession, data_dir: str, table_dir: str, files_per_batch: int | None = None) -> None:
    """Upsert the export, batch by batch, into a table of latest versions keyed by ``speech_id``.

    A batch adds its newer versions and marks those that they replace, so the
    table is current after every batch (see :func:`ingested`) and no batch
    rewrites or reads what others wrote.
    """
    _append(version_changes(speech_stream(spark, data_dir, files_per_batch)), table_dir)


def ingested(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)``: the current table of a streaming ingest."""
    return split_clean(_current(spark, table_dir))


def _current(spark: SparkSession, table_dir: str) -> DataFrame:
    changes = spark.read.schema(StructType([*SPEECH_SCHEMA, StructField("sign", IntegerType())])).parquet(f"{table_dir}/changes")
    replaced = changes.where("sign = -1").select("speech_id", "loaded_at")
    return changes.where("sign = 1").join(replaced, ["speech_id", "loaded_at"], "left_anti").select(*SPEECH_COLUMNS)


def publish_ingested(spark: SparkSession, table_dir: str, out_dir: str) -> None:
    """Write the current state of a streaming ingest: the clean table by year, and the quarantine with its reasons."""
    write_tables(*ingested(spark, table_dir), out_dir)


# ------------------------------------------------------- running totals


def _run_totals(totals: DataFrame, out_dir: str) -> None:
    """Write, for each batch, the full new totals of the keys that it changed; Spark's state store keeps them."""
    run_batches(totals, f"{out_dir}/_totals", lambda batch, id: _write_batch(batch, f"{out_dir}/totals", id), "update")


def _latest_totals(spark: SparkSession, out_dir: str, keys: Sequence[str], schema: str) -> DataFrame:
    """The newest total of every key."""
    rows = spark.read.schema(f"{schema}, batch long").parquet(f"{out_dir}/totals")
    values = [c for c in rows.columns if c not in (*keys, "batch")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_total")).select(*keys, "_total.*")


def stream_party_term_counts(spark: SparkSession, data_dir: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Running word counts per party over the latest version of each speech.

    A newer version adds its words and takes back those of the version that it
    replaces, which the state store remembers; no stored text is read again.
    """
    remembered = ["political_party", "speech_processed"]
    stream = speech_stream(spark, data_dir, files_per_batch).select("speech_id", "loaded_at", *remembered)
    changes = version_changes(stream, remembered)
    _append(changes, out_dir)
    words = (
        spark.readStream.schema(changes.schema)
        .parquet(f"{out_dir}/changes")
        .where(F.col("political_party").isNotNull())
        .select("political_party", "sign", F.explode(tokens("speech_processed")).alias("term"))
    )
    _run_totals(words.groupBy("political_party", "term").agg(F.sum("sign").alias("count")), out_dir)


def party_term_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    counts = _latest_totals(spark, out_dir, ["political_party", "term"], "political_party string, term string, count long")
    return counts.where(F.col("count") > 0)


def _distinct_facts(rows: DataFrame, key: str, **facts: Column) -> DataFrame:
    """``(key, fact, value)``: every value that a key was seen with, passed on once over the whole stream."""
    values = [F.struct(F.lit(name).alias("fact"), value.cast("string").alias("value")) for name, value in facts.items()]
    return rows.select(key, F.inline(F.array(*values))).where("value IS NOT NULL").dropDuplicates([key, "fact", "value"])


def _of(fact: str) -> Column:
    return F.when(F.col("fact") == fact, F.col("value"))


def stream_daily_counts(spark: SparkSession, data_dir: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """Speeches, speakers and the last arrival of each sitting day; late rows count for their own day."""
    rows = speech_stream(spark, data_dir, files_per_batch).withColumn("sitting_day", sitting_day("sitting_date"))
    facts = _distinct_facts(
        rows.where(F.col("sitting_day").isNotNull()),
        "sitting_day",
        speech=F.col("speech_id"),
        member=F.col("member_name"),
        loaded=F.unix_micros("loaded_at"),
    )
    totals = facts.groupBy("sitting_day").agg(
        F.count(_of("speech")).alias("speeches"),
        F.count(_of("member")).alias("members"),
        F.timestamp_micros(F.max(_of("loaded").cast("long"))).alias("last_loaded_at"),
    )
    _run_totals(totals, out_dir)


def daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "sitting_day date, speeches long, members long, last_loaded_at timestamp"
    return _latest_totals(spark, out_dir, ["sitting_day"], schema)


def stream_first_seen(spark: SparkSession, data_dir: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """When each member first spoke and first appeared in the export, and the number of the member's speeches."""
    rows = speech_stream(spark, data_dir, files_per_batch).where(F.col("member_name").isNotNull())
    facts = _distinct_facts(
        rows,
        "member_name",
        speech=F.col("speech_id"),
        day=F.unix_date(sitting_day("sitting_date")),
        loaded=F.unix_micros("loaded_at"),
    )
    totals = facts.groupBy("member_name").agg(
        F.date_from_unix_date(F.min(_of("day").cast("int"))).alias("first_sitting_day"),
        F.timestamp_micros(F.min(_of("loaded").cast("long"))).alias("first_loaded_at"),
        F.count(_of("speech")).alias("speeches"),
    )
    _run_totals(totals, out_dir)


def member_first_seen(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "member_name string, first_sitting_day date, first_loaded_at timestamp, speeches long"
    return _latest_totals(spark, out_dir, ["member_name"], schema)


# ------------------------------------------------------------ late rows

LATE_DAYS = 30


def utc_date(ts: str) -> Column:
    """The calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / 86400).cast("int"))


def arrival_stats(rows: DataFrame) -> DataFrame:
    """Per arrival month: rows, rows over 30 days late, undated rows, greatest lag in days."""
    day = sitting_day("sitting_date")
    arrived = utc_date("loaded_at")
    lag = F.datediff(arrived, day)
    return rows.groupBy(F.trunc(arrived, "month").alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > LATE_DAYS, 1)).alias("late_rows"),
        F.count(F.when(day.isNull(), 1)).alias("undated_rows"),
        F.max(lag).cast("long").alias("max_lag_days"),
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str, out_dir: str, files_per_batch: int | None = None) -> None:
    """A streaming aggregate in update mode; each batch writes the months whose counts changed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out_dir}/months", batch_id)

    stats = arrival_stats(speech_stream(spark, data_dir, files_per_batch))
    run_batches(stats, f"{out_dir}/_checkpoint", handle, output_mode="update")


def late_arrivals(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = "arrival_month date, rows long, late_rows long, undated_rows long, max_lag_days long, batch long"
    months = spark.read.schema(schema).parquet(f"{out_dir}/months")
    latest = months.groupBy("arrival_month").agg(F.max_by(F.struct("rows", "late_rows", "undated_rows", "max_lag_days"), "batch").alias("m"))
    return latest.select("arrival_month", "m.*")
