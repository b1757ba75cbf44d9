"""Parties on one scale by their choice of words.

The scale is the first axis of a correspondence analysis (Benzécri, L'analyse
des données, 1973) of the words that each party used in each year: of all
scales with mean 0 and variance 1, the one that sets the words furthest apart.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.text import year_of
from speechlens.operators.weights import fit_vocabulary, slice_term_stats
from speechlens.session import materialize
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import speeches

# Into how many groups the terms are dealt; each holds its share of the vocabulary for all parties and years.
TERM_GROUPS = 64


def _products(cells: pd.DataFrame) -> pd.DataFrame:
    """What a group of terms adds to the product of each two rows, once for each pair."""
    rows, at = np.unique(cells["row"], return_inverse=True)
    terms, of = np.unique(cells["term"], return_inverse=True)
    counts = np.zeros((len(rows), len(terms)))
    counts[at, of] = cells["tf"]
    products = (counts / counts.sum(0)) @ counts.T
    a, b = np.nonzero(np.triu(products))
    return pd.DataFrame({"a": rows[a], "b": rows[b], "product": products[a, b]})


def first_axis(products: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The position of each row, from the rows' products over all terms and their numbers of tokens.

    The position furthest from 0 is positive; of equally far ones, the first.
    """
    share = np.sqrt(sizes / sizes.sum())
    # The trivial axis, on which all rows stand at one place, gets the lowest value.
    spread = products / np.sqrt(np.outer(sizes, sizes)) - 2 * np.outer(share, share)
    position = np.linalg.eigh(spread)[1][:, -1] / share
    return position * np.sign(position[np.argmax(np.abs(position).round(9))])


def party_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every party in every year on the scale that best tells their words apart.

    Words are counted and multiplied in Spark. Only one number for each two
    rows of the result, which has one row for each party and year, reaches the
    driver.
    """
    columns = ["speech_id", "loaded_at", "political_party", "sitting_date", "speech_processed"]
    rows = latest_versions(speeches(spark, data_dir, columns), columns).withColumn("year", year_of("sitting_date"))
    rows = rows.where("political_party IS NOT NULL AND year IS NOT NULL")
    counts = materialize(slice_term_stats(rows, ["political_party", "year"]))
    totals = counts.groupBy("term").agg(F.sum("tf").alias("tf"), F.sum("df").alias("df"))
    terms = fit_vocabulary(totals, F.lit(0)).select("term")
    counts = materialize(counts.join(F.broadcast(terms), "term"))
    found = counts.groupBy("political_party", "year").agg(F.sum("tf").alias("tokens")).toPandas()
    found = found.sort_values(["political_party", "year"], ignore_index=True)
    schema = "political_party string, year int, tokens long, position double"
    if len(found) < 2:
        return spark.createDataFrame([], schema)
    numbers = spark.createDataFrame(found.assign(row=found.index), "political_party string, year int, tokens long, row int")
    products = (
        counts.join(numbers, ["political_party", "year"])
        .groupBy(F.pmod(F.xxhash64("term"), F.lit(TERM_GROUPS)))
        .applyInPandas(_products, "a int, b int, product double")
        .groupBy("a", "b")
        .agg(F.sum("product").alias("product"))
        .toPandas()
    )
    matrix = np.zeros((len(found), len(found)))
    matrix[products["a"], products["b"]] = matrix[products["b"], products["a"]] = products["product"]
    found["position"] = first_axis(matrix, found["tokens"].to_numpy(float))
    return spark.createDataFrame(found, schema)
