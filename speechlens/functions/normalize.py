"""Accent folding and transcript cleaning as built-in Spark expressions.

Accents are removed the way Unicode decomposition does it: a precomposed
letter becomes its base letter (its canonical decomposition with the
combining marks dropped), and free-standing combining marks are deleted. The
folding table is derived from the Unicode database at import time, one entry
per precomposed code point whose decomposition is a single base character
plus marks, and is applied with ``translate`` so no Python runs per row.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@lru_cache(maxsize=1)
def accent_folding_table() -> tuple[str, str]:
    """``(sources, targets)``: each precomposed character and the base letter it folds to."""
    sources, targets = [], []
    for code in range(0x00C0, 0xFB50):
        ch = chr(code)
        decomposed = unicodedata.normalize("NFD", ch)
        if decomposed == ch:
            continue
        base = "".join(c for c in decomposed if not unicodedata.category(c).startswith("M"))
        if len(base) == 1 and base != ch:
            sources.append(ch)
            targets.append(base)
    return "".join(sources), "".join(targets)


@F.pandas_udf(StringType())
def decomposed(text: pd.Series) -> pd.Series:
    """Text in decomposed Unicode form, letters that fall into several letters included (null stays null)."""
    return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def fold_accents(text: Column) -> Column:
    """Text with accents removed: precomposed letters folded, combining marks deleted."""
    sources, targets = accent_folding_table()
    return F.regexp_replace(F.translate(text, sources, targets), r"\p{M}", "")


def clean_words(text: Column) -> Column:
    """Lower-cased (full Unicode mapping, final sigma included), accent-free runs of letters."""
    return F.regexp_extract_all(fold_accents(F.lower(text)), F.lit(r"\p{L}+"), 0)
