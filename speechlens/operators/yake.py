"""YAKE keyphrase extraction written as a Spark job.

YAKE (Campos et al., Information Sciences 509, 2020) scores the words of one
document from five local statistics and combines them into scores of short
phrases; lower is better. Here every step is a DataFrame operation: sentences
and tokens come from regular expressions, neighbours from shifted copies of a
sentence's token array, and word statistics from a grouped aggregate per
(document, word). That aggregate also keeps the phrases each word is part of,
so phrase scores need no join. Groups never span more than one document, so a
long speech costs no more than its own length.

Per document and lower-cased word w (stop words and punctuation excluded from
the statistics that average over words):

* case   = max(acronym count, capitalised non-initial count) / (1 + ln tf)
* pos    = ln(ln(3 + median index of the sentences holding w))
* freq   = tf / (mean tf + standard deviation of tf)
* rel    = 1 + (left + right) * tf / max tf, each side being distinct
           neighbours over neighbour occurrences (window of one word)
* spread = sentences holding w / sentences
* S(w)   = rel * pos / (case + freq / rel + spread / rel)

A candidate is a run of one to ``max_words`` consecutive words inside one
sentence that neither starts nor ends with a stop word; its score is
``prod S(w) / (tf(phrase) * (1 + sum S(w)))`` over its non-stop words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechlens.functions.sentences import sentence_tokens, sentences
from speechlens.operators.relational import top_k_per_group

MAX_WORDS = 3
TOP_K = 10
THRESHOLD = 0.5


_TOKEN = "struct<token:string, term:string, word:boolean, stop_word:boolean>"


def sentence_words(docs: DataFrame, keys: Sequence[str], text: str, stop: Column) -> DataFrame:
    """One row per sentence: ``(keys..., n_sentences, s, tokens)``, each token described in place."""
    split = docs.select(*keys, stop.alias("_stop"), sentences(F.col(text)).alias("_all"))
    each = split.select(*keys, "_stop", F.size("_all").alias("n_sentences"), F.posexplode("_all").alias("s", "sentence"))

    def describe(token: Column) -> Column:
        term = F.lower(token)
        return F.struct(
            token.alias("token"),
            term.alias("term"),
            token.rlike(r"\p{L}").alias("word"),
            F.array_contains(F.col("_stop"), term).alias("stop_word"),
        )

    return each.select(*keys, "n_sentences", "s", F.transform(sentence_tokens(F.col("sentence")), describe).alias("tokens"))


def content_words(sents: DataFrame, keys: Sequence[str], max_words: int = MAX_WORDS) -> DataFrame:
    """One row per occurrence of a word that is no stop word, with its neighbours and the phrases it is part of.

    ``left``/``right`` are the neighbouring words (null next to punctuation or
    a sentence edge). ``phrases`` lists the runs of up to ``max_words`` words
    around the place that neither start nor end with a stop word; ``first``
    tells whether the run starts here. Neighbours come from shifted copies of
    the sentence's token array.
    """
    reach = max(1, max_words - 1)
    edge = F.array_repeat(F.lit(None).cast(_TOKEN), reach)
    padded = sents.select(*keys, "n_sentences", "s", F.size("tokens").alias("n"), F.concat(edge, "tokens", edge).alias("padded"))
    shifted = [F.slice("padded", F.lit(k + 1), F.col("n")).alias(f"t{k}") for k in range(2 * reach + 1)]
    places = padded.select(*keys, "n_sentences", "s", F.explode(F.arrays_zip(*shifted)).alias("p"))

    def at(k: int) -> Column:
        return F.col("p").getField(f"t{reach + k}")

    runs = []
    for n in range(1, max_words + 1):
        for before in range(n):
            run = [at(k) for k in range(-before, n - before)]
            fits = reduce(and_, [t["word"] for t in run]) & ~run[0]["stop_word"] & ~run[-1]["stop_word"]
            phrase = F.concat_ws(" ", *[t["term"] for t in run])
            runs.append(F.when(fits, F.struct(phrase.alias("phrase"), F.lit(before == 0).alias("first"))))
    token = at(0)["token"]
    letters = F.regexp_replace(token, r"[^\p{L}]", "")
    return places.where(at(0)["word"] & ~at(0)["stop_word"]).select(
        *keys,
        "n_sentences",
        "s",
        at(0)["term"].alias("term"),
        # The first word of a sentence is capitalised anyway.
        (at(-1).isNotNull() & token.rlike(r"^\p{Lu}")).alias("capital"),
        ((F.length(letters) > 1) & (letters == F.upper(letters))).alias("acronym"),
        F.when(at(-1)["word"], at(-1)["term"]).alias("left"),
        F.when(at(1)["word"], at(1)["term"]).alias("right"),
        F.array_compact(F.array(*runs)).alias("phrases"),
    )


def _ratio(distinct: str, total: str) -> Column:
    """Distinct neighbours over neighbour occurrences, 0 without neighbours."""
    return F.when(F.col(total) > 0, F.col(distinct) / F.col(total)).otherwise(F.lit(0.0))


def word_scores(words: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``(keys..., term, S, phrases)``: YAKE score of each content word of each document, with its phrases."""
    stats = words.groupBy(*keys, "term").agg(
        F.first("n_sentences").alias("n_sentences"),
        F.count(F.lit(1)).alias("tf"),
        F.count(F.when(F.col("acronym"), 1)).alias("tf_acronym"),
        F.count(F.when(F.col("capital") & ~F.col("acronym"), 1)).alias("tf_capital"),
        F.percentile(F.col("s").cast("double"), 0.5).alias("median_sentence"),
        F.size(F.collect_set("s")).alias("sentences_with"),
        F.size(F.collect_set("left")).alias("left_distinct"),
        F.count("left").alias("left_count"),
        F.size(F.collect_set("right")).alias("right_distinct"),
        F.count("right").alias("right_count"),
        F.flatten(F.collect_list("phrases")).alias("phrases"),
    )
    document = Window.partitionBy(*keys)
    stats = stats.select(
        "*",
        F.avg("tf").over(document).alias("mean_tf"),
        F.stddev_pop("tf").over(document).alias("std_tf"),
        F.max("tf").over(document).alias("max_tf"),
    )
    tf = F.col("tf").cast("double")
    case = F.greatest("tf_acronym", "tf_capital") / (1 + F.ln(tf))
    pos = F.ln(F.ln(3 + F.col("median_sentence")))
    freq = tf / (F.col("mean_tf") + F.col("std_tf"))
    rel = 1 + (_ratio("left_distinct", "left_count") + _ratio("right_distinct", "right_count")) * tf / F.col("max_tf")
    spread = F.col("sentences_with") / F.col("n_sentences")
    score = rel * pos / (case + freq / rel + spread / rel)
    return stats.select(*keys, "term", score.alias("S"), "phrases")


def without_variants(best: Column, k: int, likeness: float) -> Column:
    """The first ``k`` structs (``order``, ``phrase``, ``score``) of a sorted array that are no variants of earlier ones."""

    def variant(a: Column, b: Column) -> Column:
        longer = F.greatest(F.length(a["phrase"]), F.length(b["phrase"]))
        return F.levenshtein(a["phrase"], b["phrase"]) <= (1 - likeness) * longer

    none = F.array().cast("array<struct<order:double, phrase:string, score:double>>")
    return F.aggregate(
        best,
        none,
        lambda kept, new: F.when(
            (F.size(kept) < k) & ~F.exists(kept, lambda old: variant(old, new)), F.array_append(kept, new)
        ).otherwise(kept),
    )


def keyphrases(
    docs: DataFrame,
    keys: Sequence[str],
    stop: Column,
    text: str = "speech",
    k: int = TOP_K,
    threshold: float = THRESHOLD,
    max_words: int = MAX_WORDS,
    likeness: float | None = None,
) -> DataFrame:
    """``(keys..., rank, keyphrase, score)``: each document's best ``k`` phrases scoring under ``threshold``.

    With a ``likeness``, phrases of which a better one is at least so like (by
    the share of letters that need no edit) are variants of it and left out.

    ``keys`` must identify a row. Phrases rank by score rounded to 9 decimals,
    then by phrase. All groups lie within one document, so if ``docs`` comes
    partitioned by ``keys`` (as after dropping duplicates on them), nothing is
    shuffled.
    """
    scores = word_scores(content_words(sentence_words(docs, keys, text, stop), keys, max_words), keys)
    # Every occurrence of a phrase brings the score of each of its words, so sums over occurrences are that many
    # times those of the phrase.
    parts = scores.select(*keys, "S", F.inline("phrases"))
    summed = parts.groupBy(*keys, "phrase").agg(
        F.count(F.when(F.col("first"), 1)).alias("ptf"), F.sum(F.ln("S")).alias("logs"), F.sum("S").alias("total")
    )
    n = F.col("ptf")
    scored = summed.select(*keys, "phrase", (F.exp(F.col("logs") / n) / (n * (1 + F.col("total") / n))).alias("score"))
    order = [F.round("score", 9).asc(), F.asc("phrase")]
    scored = scored.where(F.col("score") < threshold)
    if likeness is not None:
        best = F.array_sort(F.collect_list(F.struct(F.round("score", 9).alias("order"), "phrase", "score")))
        scored = scored.groupBy(*keys).agg(best.alias("best")).select(*keys, F.inline(without_variants(F.col("best"), k, likeness)))
    ranked = top_k_per_group(scored, keys, order, k)
    return ranked.select(*keys, F.col("rank").cast("int"), F.col("phrase").alias("keyphrase"), "score")
