"""A training corpus from raw documents: five steps, each on what the one before kept.

Quality rules, removal of repeated passages, removal of near duplicates, removal
of benchmark leaks, token ids. Every step is written as Parquet and read again,
so a later failure never repeats an earlier step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.llm.bpe import encode_documents
from speechlens.llm.common import stored
from speechlens.llm.decontamination import find_contamination
from speechlens.llm.lines import remove_repeated_lines
from speechlens.llm.quality import judge_documents
from speechlens.llm.queries import vocabulary_path
from speechlens.llm.simhash import near_duplicate_groups
from speechlens.sources.tables import read_table


def _with_text(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The documents' columns again, with the length of the changed text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*columns)


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, made of id and text, so that a decision meets only the rows that it was made on.

    Keys with an id sort before those without. Null ids are equal inside a key.
    """
    version = F.xxhash64("text").alias("version")
    return docs.withColumn("_key", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", version))


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the others go on without their failing lines."""
    judged = judge_documents(docs).where("kept")
    return _with_text(judged.withColumn("text", F.col("cleaned_text")), docs.columns)


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take repeated passages out of all documents but the first; a document with no words left is dropped."""
    left = remove_repeated_lines(docs).where(r"text RLIKE '\\S' OR size(removed_lines) = 0")
    return _with_text(left, docs.columns)


# By one fingerprint, most copies with a hundredth of their words changed would stay.
FINGERPRINTS = 20


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id. A row without id stays."""
    keyed = _keyed(docs)
    groups = stored(near_duplicate_groups(keyed, id="_key", prints=FINGERPRINTS), "groups").where("NOT _key.unnamed")
    # Stored, so Spark knows its size and moves the documents' texts only if it is large.
    others = stored(groups.where("_key <> component_id").select("_key").distinct(), "others")
    left = keyed.join(others, "_key", "left_anti")
    # A row that the table has twice is in its own group twice; such rows are few or none.
    twice = stored(groups.groupBy("_key").count().where("count > 1").select("_key"), "twice")
    once = left.join(twice, "_key", "left_anti").select(*docs.columns)
    return once.union(left.join(twice, "_key", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    keyed = _keyed(docs)
    found = find_contamination(keyed, read_table(spark, data_dir, "benchmark"), id="_key")
    leaks = stored(found.select("_key").distinct(), "leaks")
    return keyed.join(leaks, "_key", "left_anti").select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every document."""
    return encode_documents(docs, vocabulary_path())


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all steps to the ``documents`` table of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, step in STAGES:
        docs = stored(step(spark, docs, data_dir), name.replace(" ", "-").lower())
    return docs
