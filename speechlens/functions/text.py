"""Column expressions shared by every job: dates, tokens and trigrams.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Year of the 2009 financial crisis, the pivot of the before/after analyses.
PIVOT_YEAR = 2009


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(sitting_date: Column | str) -> Column:
    """Year of a sitting: the third ``/``-separated field as an integer.

    White space around the field, of whatever Unicode kind, is ignored. Null when the date is null, has
    fewer than three fields, or the field is not a whole number, so
    ``'12/03/2008'``, ``' 12/03/2008'`` and ``'2/3/2008'`` give 2008 while
    ``'2008'`` and ``'2008-03-12'`` give null.
    """
    field = F.get(F.split(_col(sitting_date), "/"), 2)
    return F.when(
        field.rlike(r"(?U)^\s*[+-]?[0-9]+\s*$"),
        F.regexp_replace(field, r"(?U)\s", "").try_cast("int"),
    ).cast("int")


def period_of(year: Column | str, pivot: int = PIVOT_YEAR) -> Column:
    """``'before'`` for years under the pivot, ``'after'`` from it on, null for no year."""
    y = _col(year)
    return F.when(y < pivot, F.lit("before")).when(y >= pivot, F.lit("after"))


def sitting_day(sitting_date: Column | str) -> Column:
    """The sitting date as a DATE, read as day/month/year.

    Day and month take one or two digits, the year four; white space around the
    value is ignored. Any other form, or an impossible date, gives null.
    """
    trimmed = F.regexp_replace(_col(sitting_date), r"(?U)^\s+|\s+$", "")
    return F.when(
        trimmed.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
        F.try_to_date(trimmed, "d/M/yyyy"),
    )


def tokens(text: Column | str) -> Column:
    """Tokens of cleaned text: lower-cased, split on the space character, empty pieces dropped.

    Null text gives a null array, which ``explode`` turns into no rows.
    """
    return F.array_remove(F.split(F.lower(_col(text)), " "), "")


def raw_tokens(text: Column | str) -> Column:
    """Pieces of text split on the space character, empty pieces dropped, case kept."""
    return F.array_remove(F.split(_col(text), " "), "")


def token_count(text: Column | str) -> Column:
    """Number of tokens of a text, 0 for null."""
    return F.coalesce(F.size(raw_tokens(text)), F.lit(0)).cast("long")


def ngrams(token_array: Column | str, n: int = 3) -> Column:
    """Sliding word n-grams of a token array, joined by single spaces.

    The array is zipped with its shifted copies, so each n-gram is built from
    one element of the zipped array and the tokens are computed once per row.
    An array of fewer than ``n`` tokens gives an empty array; null gives null.
    """
    t = _col(token_array)
    count = F.size(t) - (n - 1)
    shifted = [F.slice(t, k + 1, F.greatest(count, F.lit(1))) for k in range(n)]
    zipped = F.arrays_zip(*[s.alias(f"_{k}") for k, s in enumerate(shifted)])
    grams = F.transform(zipped, lambda z: F.concat_ws(" ", *[z[f"_{k}"] for k in range(n)]))
    return F.when(t.isNull(), F.lit(None)).when(count <= 0, F.array().cast("array<string>")).otherwise(grams)
