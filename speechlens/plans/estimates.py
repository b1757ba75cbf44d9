"""Approximate corpus statistics from mergeable sketches.

For full-history reports where exact distinct counts or quantiles would need
a shuffle of every value: vocabulary size per member from HLL sketches, and
speech-length quantiles per year from Spark's approximate percentile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.text import token_count, tokens
from speechlens.operators.sketches import approx_distinct, approx_quantiles
from speechlens.plans.common import speeches_with_year
from speechlens.sources.tables import distinct_versions, speeches


def approx_member_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct words each member used; 0 for members without words."""
    rows = speeches(spark, data_dir, ["member_name", "speech_processed"]).where(F.col("member_name").isNotNull())
    terms = rows.select("member_name", F.explode(tokens("speech_processed")).alias("term"))
    estimates = approx_distinct(terms, "member_name", "term")
    members = rows.select("member_name").distinct()
    return members.join(estimates, "member_name", "left").select(
        "member_name", F.coalesce(F.col("distinct"), F.lit(0)).cast("long").alias("distinct_terms")
    )


def approx_speech_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of speech length in words, per year."""
    rows = speeches_with_year(spark, data_dir, ["speech_id", "loaded_at", "speech_processed"])
    # Texts become lengths before repeated rows are removed, so no text is shuffled.
    lengths = distinct_versions(
        rows.where(F.col("year").isNotNull()).select(
            "year", "speech_id", "loaded_at", token_count("speech_processed").alias("length")
        )
    )
    q = approx_quantiles(lengths, "year", "length", [0.5, 0.9, 0.99])
    return q.select(
        "year", F.col("rows").cast("long"), *[F.col(c).cast("long").alias(c) for c in ("q50", "q90", "q99")]
    )
