"""Common phrases of any length, found level by level.

A phrase can only be common if both its parts, without the first and without
the last word, are common. So each level looks only at the places where two
common phrases of the level before overlap, and there are fewer of them each
time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from speechlens.functions.text import tokens
from speechlens.session import rewrite


def common_phrases(docs: DataFrame, id: str, text: str, least: int = 3, share: float = 0.001) -> DataFrame:
    """``(phrase, length, count, documents)`` of all phrases that are in enough documents.

    A phrase has two words or more and lies within one document. It is common
    if at least ``least`` documents and at least ``share`` of those with a word
    contain it. A phrase is left out if it only occurs as part of one that is
    a word longer, that is if both occur equally often. ``id`` must name the
    rows of ``docs``, one for each.

    There are as many levels as the longest common phrase has words. The common
    phrases of a level number at most the average document's words divided by
    ``share``, however many documents there are, so they are broadcast.
    """
    words = docs.select(F.col(id).alias("doc"), F.posexplode(tokens(text)).alias("at", "word"))
    n_docs = docs.where(F.size(tokens(text)) > 0).count()
    enough = F.col("documents") >= max(least, n_docs * share)
    # The keys of a level's phrases: the numbers of both overlapping parts, or a single word.
    places, key, found, shorter = words, ["word"], None, None
    length = 1
    while True:
        counted = places.groupBy("doc", *key).count().groupBy(*key).agg(F.sum("count").alias("count"), F.count("*").alias("documents"))
        common = counted.where(enough).withColumn("number", F.row_number().over(Window.orderBy(*key)))
        if shorter is None:
            common = common.select("*", F.col("word").alias("phrase"), F.col("word").alias("last"))
        else:
            first = shorter.select(F.col("number").alias("left"), F.col("phrase").alias("begin"))
            second = shorter.select(F.col("number").alias("right"), F.col("last"))
            common = common.join(F.broadcast(first), "left").join(F.broadcast(second), "right")
            common = common.withColumn("phrase", F.concat_ws(" ", "begin", "last")).drop("begin")
        common = rewrite(common, "common-phrases")
        if shorter is not None and length > 2:
            # Both parts of a longer phrase that occur no more often than it does.
            parts = common.select(F.explode(F.array("left", "right")).alias("number"), "count").distinct()
            closed = shorter.join(parts, ["number", "count"], "left_anti").select("phrase", F.lit(length - 1).alias("length"), "count", "documents")
            found = closed if found is None else found.union(closed)
        if common.isEmpty():
            break
        places = places.join(F.broadcast(common.select(*key, "number")), key).select("doc", "at", "number")
        following = Window.partitionBy("doc").orderBy("at")
        places = places.select(
            "doc", "at", F.col("number").alias("left"),
            F.when(F.lead("at").over(following) == F.col("at") + 1, F.lead("number").over(following)).alias("right"),
        ).where(F.col("right").isNotNull())
        places, key, shorter = rewrite(places, "phrase-places"), ["left", "right"], common
        length += 1
    if found is None:
        return docs.sparkSession.createDataFrame([], "phrase string, length int, count long, documents long")
    return found
