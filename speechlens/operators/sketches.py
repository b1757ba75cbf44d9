"""Bounded-memory summaries: heavy hitters, distinct counts and quantiles.

* Heavy hitters use Misra-Gries summaries, which are mergeable: each task
  summarises its rows per group in at most ``k`` counters, the summaries are
  added per (group, item) and reduced to ``k`` counters again. Every estimate
  undercounts the true count by at most T / (k + 1), T being the group's total.
* Distinct counts use the HLL sketch aggregate, merged across partitions.
* Quantiles use Spark's approximate percentile with a fixed accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _reduce(counts: pd.DataFrame, group: str, item: str, k: int) -> pd.DataFrame:
    """Keep each group's ``k`` largest counters, each lowered by the (k+1)-th largest count."""
    out = []
    for _, part in counts.groupby(group, sort=False):
        part = part.sort_values(["count", item], ascending=[False, True])
        if len(part) > k:
            cut = int(part["count"].iloc[k])
            part = part.iloc[:k].assign(count=lambda p: (p["count"] - cut).clip(lower=0))
        out.append(part)
    if not out:
        return counts.iloc[0:0]
    return pd.concat(out, ignore_index=True)


def _summarise(group: str, item: str, k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        for batch in batches:
            local = batch.groupby([group, item], sort=False).size().rename("count").reset_index()
            if summary is not None:
                local = pd.concat([summary, local]).groupby([group, item], sort=False)["count"].sum().reset_index()
            summary = _reduce(local, group, item, k)
        if summary is not None and len(summary):
            yield summary.astype({"count": "int64"})

    return run


def heavy_hitters(df: DataFrame, group: str, item: str, k: int = 4000) -> DataFrame:
    """``(group, item, estimate)``: Misra-Gries estimates of the frequent items of each group.

    Map tasks summarise their rows in at most ``k`` counters per group; the
    summaries are summed per (group, item) and every reducer partition cuts
    its share back to ``k`` counters per group. Each step undercounts by at
    most T / (k + 1), T being the group's total, so an estimate is within
    2T / (k + 1) of the true count, and no task ever holds more than a bounded
    number of counters per group. Groups with at most ``k`` distinct items are
    counted exactly.
    """
    schema = T.StructType(
        [df.schema[group], T.StructField(item, df.schema[item].dataType), T.StructField("count", T.LongType())]
    )
    partial = df.select(group, item).mapInPandas(_summarise(group, item, k), schema)
    merged = partial.groupBy(group, item).agg(F.sum("count").cast("long").alias("count"))
    # Sorting fixes the row order after the shuffle, so a retried task
    # produces the same summary as the first attempt.
    ordered = merged.sortWithinPartitions(group, F.desc("count"), item)
    reduced = ordered.mapInPandas(_summarise_counts(group, item, k), schema)
    return reduced.select(group, item, F.col("count").alias("estimate"))


def _summarise_counts(group: str, item: str, k: int):
    """Like :func:`_summarise`, for rows that already carry a count."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = None
        for batch in batches:
            local = batch if summary is None else pd.concat([summary, batch])
            local = local.groupby([group, item], sort=False)["count"].sum().reset_index()
            summary = _reduce(local, group, item, k)
        if summary is not None and len(summary):
            yield summary.astype({"count": "int64"})

    return run


def approx_distinct(df: DataFrame, group: str, item: str, lg_k: int = 14) -> DataFrame:
    """``(group, distinct)``: HLL estimate of distinct items per group (relative error about 0.8%)."""
    return df.groupBy(group).agg(F.hll_sketch_estimate(F.hll_sketch_agg(item, lg_k)).alias("distinct"))


def approx_quantiles(df: DataFrame, group: str, value: str, qs: list[float], accuracy: int = 10000) -> DataFrame:
    """``(group, rows, q...)``: approximate quantiles per group; rank error at most rows / accuracy."""
    agg = F.percentile_approx(value, qs, accuracy).alias("_q")
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("rows"), agg)
    return out.select(group, "rows", *[F.col("_q")[i].alias(f"q{int(round(q * 100))}") for i, q in enumerate(qs)])
