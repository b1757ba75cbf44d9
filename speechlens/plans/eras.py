"""When the language of members and parties turned, from the speeches themselves instead of a fixed year."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from speechlens.functions.text import year_of
from speechlens.operators.segments import best_stretches
from speechlens.operators.weights import document_tfidf
from speechlens.session import materialize
from speechlens.sources.ingest import latest_versions
from speechlens.sources.tables import speeches

NAMES = {"member": "member_name", "party": "political_party"}
_ERAS = "kind string, name string, era int, first_year int, last_year int"


def _eras(rows: pd.DataFrame) -> pd.DataFrame:
    """The eras of one name, from the weights of its terms in each year: at most a vocabulary for each year."""
    years, at = np.unique(rows["year"], return_inverse=True)
    terms, of = np.unique(rows["term"], return_inverse=True)
    vectors = np.zeros((len(years), len(terms)))
    vectors[at, of] = rows["weight"]
    length = np.sqrt((vectors**2).sum(1))
    years, vectors = years[length > 0], vectors[length > 0] / length[length > 0, None]
    found = best_stretches(vectors @ vectors.T)
    return pd.DataFrame(
        {
            "kind": rows["kind"].iloc[0],
            "name": rows["name"].iloc[0],
            "era": range(1, len(found) + 1),
            "first_year": [years[i] for i, _ in found],
            "last_year": [years[j] for _, j in found],
        }
    )


def language_eras(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eras of every member and party: stretches of years with similar use of words.

    A year is the TF-IDF vector of all that was said in it, scaled to length
    1. Years are cut where that lowers their distances from the mean of their
    era by more than the cut costs; an era has two years or more, unless the
    name has only one. Years without weighted words are passed over.
    """
    columns = ["speech_id", "loaded_at", "sitting_date", "speech_processed", *NAMES.values()]
    rows = latest_versions(speeches(spark, data_dir, columns), columns).withColumn("year", year_of("sitting_date"))
    rows = materialize(rows.where(F.col("year").isNotNull()).select("year", "speech_processed", *NAMES.values()))
    weights = None
    for kind, column in NAMES.items():
        named = rows.where(F.col(column).isNotNull()).withColumn("name", F.col(column))
        found, _ = document_tfidf(named, ["name", "year"])
        found = found.select(F.lit(kind).alias("kind"), "name", "year", "term", "weight")
        weights = found if weights is None else weights.union(found)
    return weights.groupBy("kind", "name").applyInPandas(_eras, _ERAS)
