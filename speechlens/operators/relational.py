"""Relational building blocks: top-k per group, global top-k, dense row index, halves.

None of them moves a whole table or group through one task. Top-k per group
is a ranked window whose limit Spark pushes below the shuffle, so each map
task keeps only k rows per group; the dense index range-partitions the table
and adds per-partition offsets from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from speechlens.session import materialize


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int = 10,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``k`` rows of each group in the given total order, numbered from 1."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows of a total order: a bounded, map-side top-k, not a full sort."""
    return df.orderBy(*order).limit(k)


def dense_index(
    df: DataFrame,
    order: Sequence[str],
    index_col: str = "row_index",
    partitions: int | None = None,
) -> DataFrame:
    """Number the rows 0..n-1 in the order of ``order``, which must be a total order.

    The table is range-partitioned on the order columns; each range is
    numbered by a window local to it, and each range's offset is the running
    total of the row counts of the ranges before it. Only the per-range counts
    (one row per partition) are combined in one place. The numbers do not
    depend on the input's partitioning or file order.
    """
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds come from a sample of the rows, so two shuffles of the same
    # table can cut it differently. The ranges are stored once, and both the
    # numbers within them and their sizes are read from that copy.
    ranged = materialize(df.repartitionByRange(n_parts, *order).withColumn("_range", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order)) - 1
    )
    counts = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_range", "_offset")
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_range", "_local", "_offset")
    )


def spread_by_size(df: DataFrame, keys: Sequence[str], text: str, chars: int = 2_000_000) -> DataFrame:
    """Partition by ``keys`` into parts of about ``chars`` characters of ``text`` each.

    For steps that turn a text into many wide rows: with a fixed number of
    partitions these rows outgrow a task's memory as the table grows. Later
    groupings by the same keys need no further shuffle.
    """
    return df.repartition(parts_by_size(df, text, chars), *keys)


def parts_by_size(df: DataFrame, text: str, chars: int = 2_000_000) -> int:
    """The number of parts of about ``chars`` characters of ``text`` each, at least one for each core."""
    total = df.agg(F.sum(F.length(text))).first()[0] or 0
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-total // chars))


def half_split(indexed: DataFrame, index_col: str = "row_index") -> DataFrame:
    """Tag rows of a densely indexed table ``'A'`` (index < n div 2) or ``'B'`` (the rest)."""
    n = indexed.select(F.count(F.lit(1))).scalar()
    return indexed.withColumn(
        "half", F.when(F.col(index_col) < F.floor(n / 2), F.lit("A")).otherwise(F.lit("B"))
    )


def distinct_counts(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """``(keys..., alias)``: number of distinct non-null ``value`` per group, in two levels.

    The distinct (keys, value) pairs are shuffled on both columns, then
    counted per group with a map-side partial count, so a group holding a
    large share of the rows is spread over many tasks instead of sending all
    its distinct values to one.
    """
    pairs = df.where(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))
