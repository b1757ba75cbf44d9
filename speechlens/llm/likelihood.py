"""Log probability of texts under a unigram language model over subword lattices.

The pieces come from an existing vocabulary, whose frequency order gives their
first scores; one pass of expectation over the training words turns them into
probabilities of this corpus. A word's probability is the sum over all ways to
build it from pieces, by forward recursion in log space, and a text's is the
product over its words and its end. That is the score.

A second score knows whole words as well: those of the training texts get the
share of the probability that Good and Turing's estimate leaves for words seen
before. As a text repeats its own words far more than chance would have it, its
words are then drawn from an urn that holds ``URN`` words in the corpus' proportions and
gets every drawn word back twice. The probability of a whole text under the urn
needs only how often each word occurs in it, not their order.

Word counts are as large as the corpus is varied, so they stay in a table. Only
words above a fixed share of all tokens, whose number that share bounds, are
sent to the workers; for all others, documents and counts meet in a join.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import map_rows, stored
from speechlens.llm.lattice import Lattice, read_pieces

# A word is sent to the workers if it is more than one in so many tokens, so there are fewer such words than this.
FREQUENT = 1_000_000
# Texts whose words are counted together before they are handed on.
COUNTED_TOGETHER = 4096
# Words in the urn at the start. The more there are, the less a text's own words count.
URN = 1000.0


def text_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, as UTF-8."""
    return (text or "").encode().lower().split()


def count_words(docs: DataFrame, text: str, held_out: str) -> DataFrame:
    """(``word``, ``n``): every word of the corpus and how often the texts that are not held out have it."""

    def start():
        def count(rows):
            seen, other = Counter(), set()
            for t, held in zip(rows[text].to_pylist(), rows[held_out].to_pylist(), strict=True):
                (other if held else seen).update(text_words(t))
            other.difference_update(seen)
            return {"word": [*seen, *other], "n": [*seen.values(), *repeat(0, len(other))]}

        return count

    return map_rows(docs.select(text, held_out), "word binary, n bigint", start, COUNTED_TOGETHER).groupBy("word").agg(F.sum("n").alias("n"))


def log_gamma(x, on=np):
    """Natural log of the gamma function for numbers from 1 on: arrays or, ``on`` Spark's functions, columns."""
    z = x + 6.0
    stirling = (z - 0.5) * on.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
    return stirling - on.log(x) - on.log((x + 1.0) * (x + 2.0) * (x + 3.0) * (x + 4.0) * (x + 5.0))


def log_draws(log_held, times, on=np):
    """Natural log of h (h + 1) (h + 2) ..., ``times`` factors (at least one), where log h is ``log_held``.

    That is the weight of drawing a word so often that the urn holds h times.
    """
    held = on.exp(log_held)
    return log_held + log_gamma(held + times, on) - log_gamma(held + 1.0, on)


def fit_pieces(words: DataFrame, vocabulary: str) -> tuple[list[bytes], np.ndarray]:
    """The vocabulary's pieces and the log probability of each, fitted on a table of words and their counts."""
    pieces = read_pieces(vocabulary)
    by_rank = 1 / np.arange(2.0, len(pieces) + 2)
    by_rank = np.concatenate([[by_rank.sum() / 4], by_rank])
    known = words.sparkSession.sparkContext.broadcast((pieces, np.log(by_rank / by_rank.sum())))

    def start():
        lattice = Lattice(*known.value)

        def expect(rows):
            counts = lattice.expected_counts(rows["word"].to_pylist(), rows["n"].to_numpy().astype(float))
            used = np.flatnonzero(counts)
            return {"piece": used.astype(np.int32), "n": counts[used]}

        return expect

    counted = map_rows(words.where("n > 0"), "piece int, n double", start, rows_at_once=20_000)
    counted = counted.groupBy("piece").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(len(by_rank), 1e-3)
    counts[counted["piece"]] += counted["n"]
    return pieces, np.log(counts / counts.sum())


def score_texts(
    docs: DataFrame,
    vocabulary_file: str,
    id: str = "doc_id",
    text: str = "text",
    held_out: str = "held_out",
    urn: float = URN,
) -> DataFrame:
    """Log10 probability of every row's whole text; the model learns from rows that are not ``held_out``.

    Returns (id, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``,
    ``base_score``, ``score``, ``repeat_score``) for every row. ``score`` sums
    over all ways to build the text from pieces; ``repeat_score`` also knows
    whole words and expects a text to repeat its own. Tokens are the words and one end
    for each text; ``n_known`` counts those seen in training. ``base_score``
    is that of a plain word model with 0.5 added to every count, for
    comparison. Null counts as empty text, which is one end. Repeated rows are
    each scored. Without training rows the pieces keep their first scores.
    """
    with open(vocabulary_file, encoding="ascii") as f:
        vocabulary = f.read()
    words = stored(count_words(docs, text, held_out), "words")
    n_docs = docs.where(~F.col(held_out)).count()
    seen, distinct, once = words.where("n > 0").agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)
    ).first()
    n_tokens = seen + n_docs
    total = n_tokens + 0.5 * (distinct + (n_docs > 0) + 1)
    unseen = (once + 1) / (seen + 2) if seen else 1.0
    end = (n_docs + 0.5) / (n_tokens + 1)
    context = docs.sparkSession.sparkContext
    pieces = context.broadcast(fit_pieces(words, vocabulary))

    def start_words():
        lattice = Lattice(*pieces.value)

        def score(rows):
            times = rows["n"].to_numpy()
            built = lattice.log_probabilities(rows["word"].to_pylist())
            with np.errstate(divide="ignore"):
                remembered = np.log((1 - unseen) * times / max(1, seen))
            held = math.log(urn) + np.logaddexp(remembered, built + math.log(unseen))
            return {"word": rows["word"], "n": rows["n"], "log_held": held, "built": built}

        return score

    scored = stored(map_rows(words, "word binary, n bigint, log_held double, built double", start_words, rows_at_once=20_000), "word-scores")
    frequent = scored.where(F.col("n") * FREQUENT > n_tokens).toPandas()
    table = context.broadcast(
        (dict(zip(frequent["word"], range(len(frequent)), strict=True)), *(frequent[c].to_numpy(float) for c in ("n", "log_held", "built")))
    )

    def start_texts():
        places, times, log_held, built = table.value
        base = np.log10((times + 0.5) / total)

        def score(rows):
            out = {"n_tokens": [], "known": [], "base": [], "score": [], "repeat": [], "rest": []}
            for t in rows[text].to_pylist():
                found = text_words(t)
                at = np.fromiter(map(places.get, found, repeat(-1)), np.int64, len(found))
                rare = Counter([found[i] for i in np.flatnonzero(at < 0).tolist()])
                at = at[at >= 0]
                out["n_tokens"].append(len(found) + 1)
                out["known"].append(len(at) + (n_docs > 0))
                out["base"].append(float(base[at].sum()) + math.log10((n_docs + 0.5) / total))
                drawn, often = np.unique(at, return_counts=True)
                # The text goes on after each word, and the urn grows by a word at each draw.
                going_on = len(found) * math.log(1 - end) + math.log(end)
                drawing = going_on - (log_draws(math.log(urn), len(found)) if found else 0.0)
                out["score"].append((float(built[at].sum()) + going_on) / math.log(10))
                out["repeat"].append((log_draws(log_held[drawn], often).sum() + drawing) / math.log(10))
                out["rest"].append([{"word": w, "times": n} for w, n in rare.items()])
            return {id: rows[id], held_out: rows[held_out]} | out

        return score

    kind = docs.schema[id].dataType.simpleString()
    schema = (
        f"`{id}` {kind}, `{held_out}` boolean, n_tokens bigint, known bigint, base double, score double, repeat double, "
        "rest array<struct<word:binary,times:bigint>>"
    )
    partly = map_rows(docs.select(id, held_out, text), schema, start_texts)
    partly = stored(partly.withColumn("_row", F.monotonically_increasing_id()), "text-scores")
    rest = (
        partly.select("_row", F.explode("rest").alias("r"))
        .select("_row", "r.word", "r.times")
        .join(scored, "word")
        .groupBy("_row")
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times"))).alias("rest_known"),
            F.sum(F.col("times") * F.log10((F.col("n") + 0.5) / F.lit(float(total)))).alias("rest_base"),
            (F.sum(F.col("times") * F.col("built")) / math.log(10)).alias("rest_score"),
            (F.sum(log_draws(F.col("log_held"), F.col("times"), F)) / math.log(10)).alias("rest_repeat"),
        )
    )
    added = lambda own, more: F.col(own) + F.coalesce(F.col(more), F.lit(0))
    return partly.drop("rest").join(rest, "_row", "left").select(
        id,
        held_out,
        "n_tokens",
        added("known", "rest_known").alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        added("base", "rest_base").alias("base_score"),
        added("score", "rest_score").alias("score"),
        added("repeat", "rest_repeat").alias("repeat_score"),
    )
