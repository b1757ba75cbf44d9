"""Sentence and token splitting of raw transcripts, as regular-expression column expressions.

A sentence ends after a run of closing marks (``. ! ? ;``, the Greek question
mark U+037E, or the ellipsis U+2026) that is followed by white space or the end
of the text, and at every line break. A mark followed directly by another
character, as in ``3.5``, does not end a sentence.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks that can close a sentence: full stop, exclamation, question mark,
# semicolon, Greek question mark, ellipsis.
CLOSING_MARKS = ".!?;;…"
# Characters that are tokens by themselves inside a sentence.
SPLIT_OFF = "()?!.,"

_MARKS = "[" + "".join("\\" + c if c in ".?" else c for c in CLOSING_MARKS) + "]"
# (?U): all Unicode white space, such as the no-break space, counts.
SENTENCE_BREAK = f"(?U)(?<={_MARKS})(?=\\s)|\\r\\n|\\n|\\r"
_SPLIT = "[" + "".join("\\" + c for c in SPLIT_OFF) + "]"
TOKEN_PATTERN = f"(?U){_SPLIT}|[^\\s{''.join(chr(92) + c for c in SPLIT_OFF)}]+"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def sentences(text: Column) -> Column:
    """Array of the text's sentences in order, trimmed, empty pieces dropped."""
    pieces = F.split(text, SENTENCE_BREAK)
    return F.filter(F.transform(pieces, _strip), lambda s: s != "")


def sentence_tokens(sentence: Column) -> Column:
    """Case-preserving tokens of a sentence with ``( ) ? ! . ,`` split off as tokens of their own."""
    return F.regexp_extract_all(sentence, F.lit(TOKEN_PATTERN), 0)
