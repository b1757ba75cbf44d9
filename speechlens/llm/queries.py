"""The document operators applied to the tables of a data folder.

Every function takes (spark, data_dir) and returns one row per document or page
with the operator's verdict, digests of its longer outputs and the counts that
a reader needs to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.llm import (
    audit,
    bpe,
    clusters,
    decontamination,
    language,
    licences,
    likelihood,
    lines,
    neighbours,
    quality,
    secrets,
    simhash,
    urls,
)
from speechlens.llm.common import fold_of
from speechlens.sources.tables import read_table

VOCABULARY_FILE = "word_bpe_49k.json"
PIECES_FILE = "byte_bpe_multi_50k.tiktoken"

# Hosts and paths with a settled verdict.
URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def vocabulary_path(name: str = VOCABULARY_FILE) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the smallest document id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the text they decode to."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    encoded = bpe.encode_documents(docs, vocabulary_path()).drop("text")
    return bpe.decode_documents(encoded, vocabulary_path()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the line-first quality rules keep, with the counts behind each verdict."""
    return quality.judge_documents(read_table(spark, data_dir, "documents", ["doc_id", "text"]), with_text=False).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, predicted from its text; a third of the documents is held out from fitting."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    docs = docs.withColumn("held_out", fold_of(F.col("doc_id"), 3) == 1)
    model = language.fit_language_model(docs.where("not held_out"))
    return language.predict_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def licence_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licences.detect_licences(read_table(spark, data_dir, "documents", ["doc_id", "text"])).drop("text")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds credentials, how many look live and how many are widely copied examples.

    A document stands for a repository and its source for the owner.
    """
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents", ["doc_id", "source", "text"]))
    base = [kind for kind, *_ in secrets.BASE_KINDS]
    span = lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
    of_kind = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long")
    base_spans = F.transform(F.filter("secrets", lambda s: s["kind"].isin(base)), span)
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(F.concat_ws(",", base_spans), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform("secrets", span)).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
        F.size(F.filter("secrets", lambda s: ~s["live"])).cast("long").alias("n_shared"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line passages that stand in an earlier document or further up."""
    return lines.remove_repeated_lines(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every page is allowed, by rule or by the links of its host."""
    return urls.filter_urls(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), URL_RULES).drop("url")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the item and the share of it that they hold."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document; a fifth of the documents is held out from fitting."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    docs = docs.withColumn("held_out", fold_of(F.col("doc_id"), 5) == 1)
    return likelihood.score_texts(docs, vocabulary_path(PIECES_FILE))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each quality filter removes from each source, at every place in every order of the filters."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "source"])
    return audit.filter_interactions(docs, read_table(spark, data_dir, "labels"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all others."""
    vectors = read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"])
    return neighbours.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with a digest of the cluster's centre."""
    found = clusters.cluster_vectors(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
    return found.withColumn("centroid_sha256", F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256)).drop("centroid")
