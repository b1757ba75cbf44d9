"""How the order of quality filters decides which documents each of them removes.

A document's failures are a mask of five bits. Every mask has one long integer
whose fields hold what becomes of such a document at each step of all 120
orders: 600 steps, 64 bits a field. A part of the corpus is then one sum of
these integers, from which all its counters are unpacked; no field can reach
its neighbour, since no count of rows needs 64 bits.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import map_rows

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKS = b"#$%&*|"

_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_ORDERS = ["".join(p) for p in permutations(FILTERS)]
_STEPS = len(_ORDERS) * len(FILTERS)
# What a step does to a document: it stays, goes, would have gone but went before, or goes and fails nothing else.
_OUTCOMES = ("kept", "removed", "redundant", "unique_fails")
_FIELD = 64


def text_failures(text: str | None) -> int:
    """The filters A to D that a text fails, as bits from the lowest: short, repetitive, shouting, marked up."""
    data = (text or "").encode()
    words = data.split()
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return (
        (len(words) < MIN_WORDS)
        | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
        | (100 * capitals > MAX_CAPITALS_PERCENT * len(text or "")) << 2
        | (len(data.translate(None, MARKS)) < len(data)) << 3
    )


def packed_outcomes(mask: int) -> int:
    """One document's outcomes at all steps of all orders; field ``step * 4 + outcome`` is 1 where it applies."""
    packed = 0
    for number, order in enumerate(_ORDERS):
        gone = False
        for place, letter in enumerate(order):
            fails = bool(mask >> FILTERS.index(letter) & 1)
            found = {
                "kept": not gone and not fails,
                "removed": not gone and fails,
                "redundant": gone and fails,
                "unique_fails": mask == 1 << FILTERS.index(letter),
            }
            field = (number * len(FILTERS) + place) * len(_OUTCOMES)
            packed |= sum(found[name] << (field + i) * _FIELD for i, name in enumerate(_OUTCOMES))
            gone |= fails
    return packed


def unpacked(total: int) -> np.ndarray:
    """The counters of a sum of packed integers, one row a step and one column an outcome."""
    data = total.to_bytes(_STEPS * len(_OUTCOMES) * _FIELD // 8, "little")
    return np.frombuffer(data, "<i8").reshape(_STEPS, len(_OUTCOMES))


def _masks(docs: DataFrame, labels: DataFrame, id: str, text: str, part: str) -> DataFrame:
    """Documents, good and toxic ones by part and mask (``part``, ``mask``, ``n``, ``good``, ``toxic``)."""

    def start():
        return lambda rows: {
            "id": rows["id"], "part": rows["part"], "hash": rows["hash"],
            "mask": [text_failures(t) for t in rows["text"].to_pylist()],
        }

    kind = docs.schema[id].dataType.simpleString()
    whole = F.coalesce(F.col(text), F.lit(""))
    judged = map_rows(
        docs.select(
            F.col(id).alias("id"),
            F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
            F.unhex(F.sha2(whole, 256)).alias("hash"),
            whole.alias("text"),
        ),
        f"id {kind}, part string, hash binary, mask int",
        start,
    )
    marked = labels.groupBy(F.col(id).alias("id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"),
    )
    kinds = ["part", "mask", "good", "toxic"]
    # A row that the table repeats is no copy of a smaller id, so rows are counted for each id first.
    place = F.struct(F.col("id").isNull().alias("unnamed"), "id")
    rows = judged.join(marked, "id", "left").na.fill(0, ["good", "toxic"])
    rows = rows.groupBy("id", "hash", *kinds).agg(F.count("*").alias("rows")).withColumn("place", place)
    # Per text only the rows of its smallest id pass the last filter. Texts are never brought together row by row.
    groups = rows.groupBy("hash", *kinds).agg(
        F.sum("rows").alias("rows"), F.min(F.struct("place", "rows")).alias("first")
    )
    smallest = groups.groupBy("hash").agg(F.min("first.place").alias("smallest"))
    firsts = F.when(F.col("first.place") == F.col("smallest"), F.col("first.rows")).otherwise(0)
    split = groups.join(smallest, "hash").select(
        *kinds,
        F.explode(
            F.array(
                F.struct(F.lit(0).alias("bit"), firsts.alias("n")),
                F.struct(F.lit(1 << FILTERS.index("E")).alias("bit"), (F.col("rows") - firsts).alias("n")),
            )
        ).alias("copy"),
    )
    n = F.col("copy.n")
    return split.groupBy("part", (F.col("mask") + F.col("copy.bit")).alias("mask")).agg(
        F.sum(n).alias("n"), F.sum(n * F.col("good")).alias("good"), F.sum(n * F.col("toxic")).alias("toxic")
    )


def _audit(rows: pd.DataFrame) -> pd.DataFrame:
    """All steps of one part, from its few masks."""
    rows = rows[rows["n"] > 0]
    packed = [packed_outcomes(m) for m in rows["mask"].tolist()]
    total, good, toxic = (
        unpacked(sum(p * n for p, n in zip(packed, rows[c].tolist(), strict=True))) for c in ("n", "good", "toxic")
    )
    out = pd.DataFrame(dict(zip(_OUTCOMES, total.T, strict=True)))
    out["good_lost"] = good[:, _OUTCOMES.index("removed")]
    out["toxic_lost"] = toxic[:, _OUTCOMES.index("removed")]
    out["part"] = rows["part"].iloc[0]
    out["filter_order"] = np.repeat(_ORDERS, len(FILTERS))
    out["step"] = np.tile(np.arange(1, len(FILTERS) + 1), len(_ORDERS))
    letters = np.array(list("".join(_ORDERS)))
    out["shapley"] = out["removed"].groupby(letters).transform("sum")
    return out


AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
    "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint"
)


def filter_interactions(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", part: str = "source"
) -> DataFrame:
    """What each of five filters removes from each part of the documents, at every place in every order.

    A removes texts of fewer than 200 words, B those with under half as many
    distinct words as words, C those with more than 2 % capitals A-Z, D those
    with any of ``#$%&*|``, and E copies: texts that a row with a smaller id
    has, in whatever part. Words end at ASCII white space.

    Returns 600 rows a part, zeros included: ``filter_order``, ``step``, the
    documents ``kept`` after the step and ``removed`` by it, ``redundant``
    (failing its filter, but gone before), ``unique_fails`` (failing no other
    filter), ``good_lost`` and ``toxic_lost`` (removed, by ``labels``) and
    ``shapley``, the removals of the step's filter summed over all orders.

    A null text is an empty one and a null part the part "". An id that is null
    comes after all others, and rows that share the smallest id are no copies.
    Documents without label are neither good nor toxic; of several labels of
    one id, any that says so counts. Other columns are not read. Without
    documents there are no rows.
    """
    counted = _masks(docs, labels, id, text, part)
    return counted.groupBy("part").applyInPandas(_audit, AUDIT_SCHEMA).select(*[c.split()[0] for c in AUDIT_SCHEMA.split(", ")])
