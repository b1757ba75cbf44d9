"""Ingest of the speech export: latest versions, quarantine, merge of later batches, CSV exports.

The export carries exact repeated rows and revisions (the same ``speech_id``
with a later ``loaded_at``). The clean table holds, for each speech, its most
recent version plus the derived ``year``; a speech whose most recent version
has no usable year or no cleaned text is quarantined with the reason, and an
older version never stands in for it.

Tables are written as Parquet: the clean table partitioned by year, the
quarantine beside it. Writes overwrite, so rerunning a load reproduces the
same table rather than appending to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from speechlens.functions.text import year_of
from speechlens.session import materialize
from speechlens.sources.tables import SPEECH_COLUMNS, SPEECH_SCHEMA

CLEAN = "clean"
QUARANTINE = "quarantine"
MERGE_REPORT = "merge-report"
# Stands for a missing value in CSV exports, which tells it from an empty one.
CSV_NULL = "\\N"
# CSV whose values read back as they were written: quotes, line ends and white space at the edges included.
CSV_FORMAT = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "nullValue": CSV_NULL,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def latest_versions(df: DataFrame, columns: list[str] = SPEECH_COLUMNS) -> DataFrame:
    """One row per ``speech_id``: the version with the greatest ``loaded_at``.

    Rows equal in ``(speech_id, loaded_at)`` are copies, so the choice among
    them does not matter. ``max_by`` is a partial aggregate, so each task
    forwards at most one row per speech.
    """
    row = F.struct(*[F.col(c) for c in columns])
    latest = df.groupBy("speech_id").agg(F.max_by(row, F.col("loaded_at")).alias("_row"))
    return latest.select("_row.*")


def with_quality(df: DataFrame) -> DataFrame:
    """Add ``year`` and ``reason`` (null for a good row) to speech rows."""
    y = year_of("sitting_date")
    reason = F.when(F.col("sitting_date").isNull(), F.lit("missing sitting_date")).when(
        y.isNull(), F.lit("sitting_date without a year")
    ).when(F.col("speech_processed").isNull(), F.lit("missing speech_processed"))
    return df.withColumn("year", y).withColumn("reason", reason)


def split_clean(latest: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantined)`` rows of a latest-version table."""
    checked = with_quality(latest)
    clean = checked.where(F.col("reason").isNull()).select(*SPEECH_COLUMNS, "year")
    bad = checked.where(F.col("reason").isNotNull()).select(*SPEECH_COLUMNS, "year", "reason")
    return clean, bad


def write_tables(clean: DataFrame, quarantined: DataFrame, out_dir: str) -> None:
    """Write the clean table (partitioned by year) and the quarantine; a rerun replaces both.

    Rows are brought together by year, and a large year is dealt out to as many
    tasks as its size needs (``spark.sql.adaptive.advisoryPartitionSizeInBytes``
    each), so neither many small files nor a few huge ones arise.
    """
    clean.hint("rebalance", "year").write.mode("overwrite").partitionBy("year").parquet(f"{out_dir}/{CLEAN}")
    quarantined.write.mode("overwrite").parquet(f"{out_dir}/{QUARANTINE}")


def read_clean(spark: SparkSession, out_dir: str) -> DataFrame:
    df = spark.read.parquet(f"{out_dir}/{CLEAN}")
    return df.select(*SPEECH_COLUMNS, F.col("year").cast("int"))


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{QUARANTINE}")


def ingest_speeches(raw: DataFrame, out_dir: str) -> None:
    """Validate the export, keep each speech's latest version, write clean and quarantined tables."""
    clean, bad = split_clean(materialize(latest_versions(raw.select(*SPEECH_COLUMNS))))
    write_tables(clean, bad, out_dir)


def merge_speeches(spark: SparkSession, current_dir: str, batch: DataFrame, out_dir: str) -> dict[str, int]:
    """Merge a later batch of the export into the tables in ``current_dir``, writing ``out_dir``.

    The newest version of each speech wins over both parts; stale rows (older
    than what is stored) and repeats change nothing, so merging the same batch
    twice gives the same tables. Quarantined versions take part, so a bad
    newest version still hides an older good one. Returns, and writes beside
    the tables, how many of the batch's speeches were inserted, updated or left
    unchanged (stale or repeated rows).
    """
    stored = read_clean(spark, current_dir).select(*SPEECH_COLUMNS).unionByName(
        read_quarantine(spark, current_dir).select(*SPEECH_COLUMNS)
    )
    incoming = latest_versions(batch.select(*SPEECH_COLUMNS))
    tagged = stored.withColumn("_side", F.lit(0)).unionByName(incoming.withColumn("_side", F.lit(1)))
    row = F.struct(*[F.col(c) for c in SPEECH_COLUMNS])
    # Ties on loaded_at are copies; prefer the stored side so repeats count as unchanged.
    best = tagged.groupBy("speech_id").agg(
        F.max_by(F.struct(row.alias("r"), F.col("_side").alias("side")), F.struct(F.col("loaded_at"), -F.col("_side"))).alias("_b"),
        F.max(F.when(F.col("_side") == 0, 1).otherwise(0)).alias("_had"),
        F.max(F.when(F.col("_side") == 1, 1).otherwise(0)).alias("_new"),
    )
    outcome = best.select(
        "_b.r.*",
        F.when(F.col("_new") == 0, F.lit("untouched"))
        .when(F.col("_had") == 0, F.lit("inserted"))
        .when(F.col("_b.side") == 1, F.lit("updated"))
        .otherwise(F.lit("unchanged"))
        .alias("_outcome"),
    )
    outcome = materialize(outcome)  # the counts and the write share one computation
    stats = {r["_outcome"]: r["count"] for r in outcome.groupBy("_outcome").count().collect()}
    clean, bad = split_clean(outcome.select(*SPEECH_COLUMNS))
    write_tables(clean, bad, out_dir)
    report = {k: int(stats.get(k, 0)) for k in ("inserted", "updated", "unchanged")}
    spark.createDataFrame(list(report.items()), "outcome string, speeches long").write.mode("overwrite").parquet(f"{out_dir}/{MERGE_REPORT}")
    return report


def write_csv_export(df: DataFrame, path: str) -> None:
    """Write speech rows as headed CSV files into a new folder, quoting every value and trimming none."""
    df.select(*SPEECH_COLUMNS).write.options(**CSV_FORMAT).csv(path)


def read_csv_export(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a headed CSV export with the declared speech schema and no inference.

    Records span lines where quoted values hold newlines. Returns ``(rows,
    rejects)``: the records that fit the schema, and those that do not, with
    the record as it stands in the file in ``record``. A record is rejected if
    it has too few or too many fields, if a value does not parse, or if its id
    or load time is missing, which the export always fills.
    """
    parsed = (
        spark.read.schema(T.StructType([*SPEECH_SCHEMA, T.StructField("record", T.StringType())]))
        .options(**CSV_FORMAT)
        .option("multiLine", True)
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", "record")
        .option("columnPruning", False)
        .csv(path)
    )
    bad = F.col("record").isNotNull() | F.col("speech_id").isNull() | F.col("loaded_at").isNull()
    return parsed.where(~bad).drop("record"), parsed.where(bad)
