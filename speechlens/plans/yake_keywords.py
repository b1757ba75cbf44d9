"""YAKE keyphrases: per speech, per member or party and year, and keyword evolution.

Each speech's ten best keyphrases (one to three words, score under 0.5) are
computed from its raw transcript. A slice (member or party in a year) sums
its speeches' keyphrase scores, and its ten lowest sums are its keyphrases;
lower is better, so summing penalises a phrase that recurs across many
speeches (``min`` and ``avg`` are offered too). Keyword evolution puts TF-IDF and YAKE keywords of
the most divergent members or parties side by side, year by year.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.operators.keywords import slice_tfidf_keywords
from speechlens.operators.relational import spread_by_size, top_k_per_group
from speechlens.operators.yake import keyphrases
from speechlens.plans.common import speeches_with_year
from speechlens.plans.drift import _entity_rows, divergent_entity_years
from speechlens.plans.text_prep import stop_word_array
from speechlens.session import materialize
from speechlens.sources.tables import distinct_versions, read_table, speeches

VERSION = ["speech_id", "loaded_at"]


def _versions(rows: DataFrame) -> DataFrame:
    """Each speech version once, in partitions small enough for the words and phrases of their texts."""
    return distinct_versions(spread_by_size(rows.select(*VERSION, "speech"), VERSION, "speech"))


def _speech_keyphrases(spark: SparkSession, data_dir: str, versions: DataFrame) -> DataFrame:
    stop = stop_word_array(read_table(spark, data_dir, "stopwords"), fold=False)
    return keyphrases(versions, VERSION, stop)


def speech_yake_keyphrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each speech version's ten best YAKE keyphrases with score under 0.5."""
    versions = _versions(speeches(spark, data_dir))
    return _speech_keyphrases(spark, data_dir, versions)


def merged_speech_keyphrases(spark: SparkSession, data_dir: str, likeness: float = 0.85) -> DataFrame:
    """Each speech version's ten best YAKE keyphrases, near-equal variants merged into the better one.

    So "budget law" and "budget laws" take one place. Two phrases are variants
    if at most 15 % of the longer one's letters must change to get the other.
    """
    versions = _versions(speeches(spark, data_dir))
    stop = stop_word_array(read_table(spark, data_dir, "stopwords"), fold=False)
    return keyphrases(versions, VERSION, stop, likeness=likeness)


COMBINE = {"sum": F.sum, "min": F.min, "avg": F.avg}


def slice_yake_keywords(
    spark: SparkSession, data_dir: str, rows: DataFrame, keys: list[str], k: int = 10, combine: str = "sum"
) -> DataFrame:
    """``(keys..., rank, keyphrase, score)``: lowest combined speech keyphrase scores per slice.

    Keyphrases are computed once per distinct speech version and joined back
    to the slice's rows, so repeated rows count each time. ``combine`` is
    ``'sum'`` (the default, which penalises phrases recurring across many
    speeches since lower is better), ``'min'`` or ``'avg'``.
    """
    versions = _versions(rows)
    per_speech = _speech_keyphrases(spark, data_dir, versions)
    summed = (
        rows.select(*VERSION, *keys)
        .join(per_speech, VERSION)
        .groupBy(*keys, "keyphrase")
        .agg(COMBINE[combine]("score").alias("score"))
    )
    ranked = top_k_per_group(summed, keys, [F.asc("score"), F.asc("keyphrase")], k)
    return ranked.select(*keys, F.col("rank").cast("int"), "keyphrase", "score")


def _slice_rows(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    df = speeches_with_year(spark, data_dir, VERSION + [entity, "speech", "speech_processed"])
    return df.where(F.col(entity).isNotNull() & F.col("year").isNotNull())


def member_year_keywords_yake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten YAKE keyphrases of each member in each year."""
    return slice_yake_keywords(spark, data_dir, _slice_rows(spark, data_dir, "member_name"), ["member_name", "year"])


def party_year_keywords_yake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten YAKE keyphrases of each party in each year."""
    return slice_yake_keywords(spark, data_dir, _slice_rows(spark, data_dir, "political_party"), ["political_party", "year"])


def year_keywords_yake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten YAKE keyphrases of each year over all its speeches."""
    rows = speeches_with_year(spark, data_dir, VERSION + ["speech"]).where(F.col("year").isNotNull())
    return slice_yake_keywords(spark, data_dir, rows, ["year"])


def keyword_evolution(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """TF-IDF and YAKE keywords, year by year, of the entities with the most divergent years.

    Cells are every entity in the 50 most divergent successive-year pairs
    crossed with every year those pairs name; both key lists are bounded by
    the 50 pairs and are broadcast into semi joins.
    """
    rows = _entity_rows(spark, data_dir, entity)
    divergent = materialize(divergent_entity_years(rows, entity))
    entities = divergent.select(entity).distinct()
    years = divergent.select(F.col("year_a").alias("year")).union(divergent.select(F.col("year_b").alias("year"))).distinct()
    cells = _slice_rows(spark, data_dir, entity).join(F.broadcast(entities), entity, "left_semi").join(
        F.broadcast(years), "year", "left_semi"
    )
    keys = [entity, "year"]
    tfidf = slice_tfidf_keywords(cells, keys).select(
        *keys, F.lit("tfidf").alias("method"), "rank", F.col("term").alias("keyword"), "score"
    )
    yake = slice_yake_keywords(spark, data_dir, cells, keys).select(
        *keys, F.lit("yake").alias("method"), "rank", F.col("keyphrase").alias("keyword"), "score"
    )
    return tfidf.unionByName(yake)


def member_keyword_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF and YAKE keywords of the members with the most divergent years, in each of those years."""
    return keyword_evolution(spark, data_dir, "member_name")


def party_keyword_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """TF-IDF and YAKE keywords of the parties with the most divergent years, in each of those years."""
    return keyword_evolution(spark, data_dir, "political_party")
