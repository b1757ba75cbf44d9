"""Postings, vocabulary and TF-IDF weights.

The central representation is a long table of postings, ``(document keys...,
term, tf)``; weights, vocabularies and similarities are joins and aggregates
over it. Nothing builds a per-document text blob: grouping tokens by a key and
summing counts gives the same bag of words without ever holding one huge
string for a large speaker or party.

Smoothed IDF is ``ln((N + 1) / (df + 1))`` with natural logarithm, N being the
number of documents at the grain being weighted (empty documents included).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechlens.functions.text import tokens
from speechlens.session import materialize

VOCABULARY_SIZE = 5000
MIN_DF = 3


def row_postings(df: DataFrame, row_keys: Sequence[str], text: str = "speech_processed") -> DataFrame:
    """``(row_keys..., term, tf)``: occurrences of each term in each row.

    ``row_keys`` must identify a row. The aggregation key contains the row key,
    so a hot speaker or party spreads over many reducers.
    """
    return (
        df.select(*row_keys, F.explode(tokens(text)).alias("term"))
        .groupBy(*row_keys, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def slice_term_stats(
    df: DataFrame, keys: Sequence[str], text: str = "speech_processed", count_documents: bool = False
) -> DataFrame:
    """``(keys..., term, tf, df)`` where each row of ``df`` is one document of its slice.

    tf sums the term's occurrences over the slice; df counts the slice's rows
    containing the term (repeated rows count each time). One explode emits each
    token once for tf and each distinct token of a row once for df, so the
    aggregation needs no row id and its map-side partial sums collapse a hot
    slice before the shuffle. With ``count_documents`` every row also emits
    one entry with a null term, whose df is the slice's number of documents,
    so the same scan and shuffle give N.
    """
    t = tokens(text)
    parts = [
        F.transform(t, lambda x: F.struct(x.alias("term"), F.lit(1).alias("o"), F.lit(0).alias("d"))),
        F.transform(F.array_distinct(t), lambda x: F.struct(x.alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))),
    ]
    if count_documents:
        parts.append(F.array(F.struct(F.lit(None).cast("string").alias("term"), F.lit(0).alias("o"), F.lit(1).alias("d"))))
    marked = F.concat(*parts)
    return (
        df.select(*keys, F.inline(marked))
        .groupBy(*keys, "term")
        .agg(F.sum("o").cast("long").alias("tf"), F.sum("d").cast("long").alias("df"))
    )


def document_postings(df: DataFrame, doc_keys: Sequence[str], text: str = "speech_processed") -> DataFrame:
    """``(doc_keys..., term, tf)`` where a document is all rows sharing ``doc_keys``."""
    return (
        df.select(*doc_keys, F.explode(tokens(text)).alias("term"))
        .groupBy(*doc_keys, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def document_frequencies(postings: DataFrame) -> DataFrame:
    """``(term, tf, df)`` over a postings table: total occurrences and documents holding the term."""
    return postings.groupBy("term").agg(
        F.sum("tf").cast("long").alias("tf"), F.count(F.lit(1)).alias("df")
    )


def fit_vocabulary(
    term_stats: DataFrame,
    n_docs: Column,
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DF,
) -> DataFrame:
    """``(term_index, term, tf, df, idf)``: terms in at least ``min_df`` documents,
    the first ``size`` by total count descending, ties by term in binary order.

    ``n_docs`` is a scalar column (a scalar subquery over the documents). The
    result has at most ``size`` rows, which is what makes broadcasting it safe.
    """
    top = term_stats.where(F.col("df") >= min_df).orderBy(F.desc("tf"), F.asc("term")).limit(size)
    return top.select(
        (F.row_number().over(Window.orderBy(F.desc("tf"), F.asc("term"))) - 1).cast("int").alias("term_index"),
        "term",
        F.col("tf").cast("long").alias("tf"),
        F.col("df").cast("long").alias("df"),
        smoothed_idf(n_docs, F.col("df")).alias("idf"),
    )


def smoothed_idf(n_docs: Column, df: Column, floor_ratio: bool = False) -> Column:
    """``ln((N + 1) / (df + 1))``; with ``floor_ratio`` the ratio is rounded down first."""
    ratio = (n_docs + F.lit(1)).cast("double") / (df + F.lit(1)).cast("double")
    if floor_ratio:
        ratio = F.floor(ratio).cast("double")
    return F.ln(ratio)


def document_tfidf(
    df: DataFrame,
    doc_keys: Sequence[str],
    text: str = "speech_processed",
    size: int = VOCABULARY_SIZE,
    min_df: int = MIN_DF,
) -> tuple[DataFrame, DataFrame]:
    """TF-IDF of documents formed by grouping rows on ``doc_keys``.

    Returns ``(weights, vocabulary)`` where weights is ``(doc_keys..., term, tf,
    weight)`` over vocabulary terms only, ``weight = tf * idf``, unnormalised.
    N counts every document, including those without tokens. The postings
    are materialised, so the callers' several uses of the weights (norms,
    both sides of a pair, vocabulary lookups) read stored postings instead
    of rescanning the speeches; the vocabulary is a cheap aggregate of them.
    """
    postings = materialize(document_postings(df, doc_keys, text))
    n_docs = df.select(*doc_keys).distinct().select(F.count(F.lit(1))).scalar()
    vocab = fit_vocabulary(document_frequencies(postings), n_docs, size, min_df)
    weights = postings.join(F.broadcast(vocab.select("term", "idf")), "term").select(
        *doc_keys, "term", F.col("tf").cast("long").alias("tf"), (F.col("tf") * F.col("idf")).alias("weight")
    )
    return weights, vocab


def cosine_for_pairs(
    weights: DataFrame,
    pairs: DataFrame,
    doc_keys: Sequence[str],
    keys_a: Sequence[str],
    keys_b: Sequence[str],
) -> DataFrame:
    """Add ``similarity`` (cosine of the two weight vectors) to each row of ``pairs``.

    ``pairs`` names document A by ``keys_a`` and document B by ``keys_b``, in
    the same order as ``doc_keys`` in ``weights``. Vectors align by term; no
    shared term gives 0, a zero or missing vector gives null. Work is linear in
    the postings of the documents that take part, since each pair joins only
    its own two documents' terms.
    """
    norms = weights.groupBy(*doc_keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))

    def renamed(frame: DataFrame, targets: Sequence[str], extra: dict[str, str]) -> DataFrame:
        cols = [F.col(s).alias(t) for s, t in zip(doc_keys, targets)]
        cols += [F.col(s).alias(t) for s, t in extra.items()]
        return frame.select(*cols)

    # Weights have many rows for each document, which their estimated size does not show. The hint keeps them from
    # being broadcast.
    wa = renamed(weights, keys_a, {"term": "term", "weight": "_wa"}).hint("merge")
    wb = renamed(weights, keys_b, {"term": "term", "weight": "_wb"}).hint("merge")
    pair_keys = list(dict.fromkeys(list(keys_a) + list(keys_b)))
    dots = (
        pairs.select(*pair_keys)
        .join(wa, list(keys_a))
        .join(wb, list(keys_b) + ["term"])
        .groupBy(*pair_keys)
        .agg(F.sum(F.col("_wa") * F.col("_wb")).alias("_dot"))
    )
    na = renamed(norms, keys_a, {"norm": "_na"})
    nb = renamed(norms, keys_b, {"norm": "_nb"})
    joined = (
        pairs.join(na, list(keys_a), "left")
        .join(nb, list(keys_b), "left")
        .join(dots, pair_keys, "left")
    )
    similarity = F.when(
        (F.col("_na") > 0) & (F.col("_nb") > 0),
        F.coalesce(F.col("_dot"), F.lit(0.0)) / (F.col("_na") * F.col("_nb")),
    )
    return joined.withColumn("similarity", similarity).drop("_na", "_nb", "_dot")
