"""Keyword extraction by TF-IDF within slices of the corpus.

A slice is a group of speeches (a party in a year, a member in a year, a year).
Each speech of the slice is a document, so N and df are local to the slice,
and a term's score is ``sum over documents of tf * idf``. Because idf is fixed
for a term within a slice, that sum equals ``(total tf) * idf``: the job needs
only per-slice term totals and document counts, which aggregate map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.operators.relational import top_k_per_group
from speechlens.operators.weights import slice_term_stats, smoothed_idf


def slice_tfidf_keywords(
    docs: DataFrame,
    keys: Sequence[str],
    k: int = 10,
    text: str = "speech_processed",
    floor_ratio: bool = False,
) -> DataFrame:
    """Top ``k`` terms per slice by summed TF-IDF, ``(keys..., rank, term, score)``.

    ``docs`` holds one row per document; rows with null text are not
    documents. Terms rank by score rounded to 9 decimals, descending, then term.
    ``floor_ratio`` rounds ``(N + 1) / (df + 1)`` down before the logarithm.
    """
    docs = docs.where(F.col(text).isNotNull())
    stats = slice_term_stats(docs, keys, text, count_documents=True)
    # The document-count entries are the only ones with tf 0. Filtering on an
    # aggregate output keeps the filter above the aggregation, so both
    # branches share one scan and one shuffle.
    n_docs = stats.where(F.col("tf") == 0).select(*keys, F.col("df").alias("_n"))
    scored = stats.where(F.col("tf") > 0).join(n_docs, list(keys)).select(
        *keys,
        "term",
        (F.col("tf") * smoothed_idf(F.col("_n"), F.col("df"), floor_ratio)).alias("score"),
    )
    ranked = top_k_per_group(scored, keys, [F.round("score", 9).desc(), F.col("term").asc()], k)
    return ranked.select(*keys, F.col("rank").cast("int"), "term", "score")
