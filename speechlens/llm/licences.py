"""Licence detection with a positional index of rare words.

Licence phrases and notices are indexed by word and position. Which of their
words are rare is decided by the corpus itself: a word's inverse document
frequency over all files. A file is looked up by the rarest licence words that
it has itself, by so many of each notice that none can be missed. Where one of
them stands, enough of the notice's other words must stand in their places, and
its mandatory phrases must stand there, too.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import add_columns, map_rows

# Phrases that name a licence wherever they stand, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Standard notices: label, text, phrases without which it is another licence.
NOTICES = [
    ("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files the software to deal in the software without restriction",
     ["free of charge", "without restriction"]),
    ("apache-2.0", "licensed under the apache license version 2 0", ["apache license", "version 2"]),
    ("gpl-2.0", "licensed under the gnu general public license version 2", ["general public license version 2"]),
    ("gpl-3.0", "licensed under the gnu general public license version 3", ["general public license version 3"]),
    ("gpl-later", "the gnu general public license as published by the free software foundation either version 3 of the "
     "license or at your option any later version", ["gnu general public license as published", "any later version"]),
    ("lgpl-later", "the gnu lesser general public license as published by the free software foundation either version 3 "
     "of the license or at your option any later version",
     ["gnu lesser general public license as published", "any later version"]),
    ("agpl-later", "the gnu affero general public license as published by the free software foundation either version 3 "
     "of the license or at your option any later version",
     ["gnu affero general public license as published", "any later version"]),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted provided that the above copyright notice and this permission notice appear in all copies",
     ["with or without fee is hereby granted"]),
    ("unlicense", "this is free and unencumbered software released into the public domain",
     ["unencumbered software", "public domain"]),
    ("cc-zero", "to the extent possible under law the author has waived all copyright and related or neighboring rights to "
     "this work", ["waived all copyright"]),
    ("epl-2.0", "made available under the terms of the eclipse public license 2 0", ["eclipse public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided "
     "that the following conditions are met", ["source and binary forms", "following conditions are met"]),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ["mozilla public license"]),
    ("cc-by-nc", "licensed under cc by nc 4 0", ["cc by nc"]),
    ("cc-by-sa", "licensed under cc by sa 4 0", ["cc by sa"]),
]

# Tags and links that name a licence by its identifier. A word tells where they can be.
TAGS = [
    (b"spdx", re.compile(r"SPDX-License-Identifier:\s*\(?([A-Za-z0-9.+-]+)", re.I), ""),
    (b"creativecommons", re.compile(r"creativecommons\.org/licenses/([a-z-]+)", re.I), "cc-"),
    (b"creativecommons", re.compile(r"creativecommons\.org/publicdomain/(zero)\b", re.I), "cc-"),
]

# Share of a notice's words that must stand in their places.
MIN_ALIGNED = 0.6

# Words are ASCII letters and digits and everything outside ASCII; A-Z are lower-cased.
_TO_WORDS = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def licence_words(text: str | None) -> list[bytes]:
    """The words of a text, as UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


def _split(phrase: str) -> list[bytes]:
    return phrase.encode().split()


_VOCABULARY = frozenset(word for word, *_ in TAGS) | frozenset(w for text in [*PHRASES, *(n[1] for n in NOTICES)] for w in _split(text))


class LicenceIndex:
    """Postings of every phrase's rarest word and of every word of every notice."""

    def __init__(self, idf: dict[bytes, float]):
        rarest = lambda words: sorted(range(len(words)), key=lambda i: (-idf.get(words[i], math.inf), i))
        self.phrases: dict[bytes, list[tuple[int, list[bytes], str]]] = {}
        for phrase, label in PHRASES.items():
            words = _split(phrase)
            at = rarest(words)[0]
            self.phrases.setdefault(words[at], []).append((at, words, label))
        self.notices = [(label, _split(text), [_split(k) for k in keys]) for label, text, keys in NOTICES]
        # Of each notice: its places, rarest word first; the words of its mandatory phrases; how many words must be in place.
        self.places = [
            (rarest(words), {w for k in keys for w in k}, next(n for n in range(len(words) + 1) if n / len(words) >= MIN_ALIGNED))
            for _, words, keys in self.notices
        ]

    def lookups(self, own: set[bytes]) -> dict[bytes, list[tuple[int, int]]]:
        """The rarest of a file's own licence words, with the notices and the places in them where each stands."""
        found: dict[bytes, list[tuple[int, int]]] = {}
        for notice, ((_, words, _), (places, mandatory, needed)) in enumerate(zip(self.notices, self.places, strict=True)):
            if not mandatory <= own:
                continue
            there = [at for at in places if words[at] in own]
            # All but ``needed`` of these words may be out of place, so one more than that finds the notice.
            for at in there[: max(0, len(there) - needed + 1)]:
                found.setdefault(words[at], []).append((notice, at))
        return found

    def scan(self, text: str | None) -> tuple[int, int, int | None, int | None, str, str, float]:
        """Word count, phrase count, first and last phrase position, phrase labels, all labels, score."""
        words = licence_words(text)
        own = set(_VOCABULARY.intersection(words))
        postings = self.lookups(own)
        rare = postings.keys() | (self.phrases.keys() & own)
        tagged = {start + m[1].lower() for word, tag, start in TAGS if word in own for m in tag.finditer(text)}
        if not rare and not tagged:
            return len(words), 0, None, None, "", "", 0.0
        places, named, labels = [], set(), set()
        begins: set[tuple[int, int]] = set()
        for position, word in enumerate(words):
            if word not in rare:
                continue
            for at, phrase, label in self.phrases.get(word, ()):
                start = position - at
                if start >= 0 and words[start : start + len(phrase)] == phrase:
                    places.append(start)
                    named.add(label)
            begins.update((notice, position - at) for notice, at in postings.get(word, ()))
        labels |= tagged
        score = 1.0 if tagged else 0.0
        for notice, start in begins:
            label, wanted, keys = self.notices[notice]
            there = words[max(0, start) : max(0, start + len(wanted))]
            shifted = wanted[max(0, -start) :]
            aligned = sum(a == b for a, b in zip(there, shifted, strict=False)) / len(wanted)
            line = b" " + b" ".join(there) + b" "
            if aligned >= MIN_ALIGNED and all(b" " + b" ".join(k) + b" " in line for k in keys):
                labels.add(label)
                score = max(score, aligned)
        if named:
            score = max(score, 0.5)
        return (
            len(words), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(named)), ",".join(sorted(named | labels)), score,
        )


def licence_word_idf(docs: DataFrame, text: str = "text") -> dict[bytes, float]:
    """Inverse document frequency of every word of the indexed licences over all texts.

    The result has one entry for each such word, so its size does not depend on the corpus.
    """

    def start():
        def count(rows):
            found = Counter(w for t in rows[text].to_pylist() for w in _VOCABULARY.intersection(licence_words(t)))
            found[b""] = rows.num_rows
            return {"word": list(found), "n": list(found.values())}

        return count

    counted = map_rows(docs.select(text), "word binary, n bigint", start).groupBy("word").agg(F.sum("n").alias("n"))
    counts = {bytes(r["word"]): r["n"] for r in counted.collect()}
    n_docs = counts.pop(b"", 0)
    return {w: math.log((n_docs + 1) / (n + 1)) for w, n in counts.items()}


def detect_licences(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the licences that every row's whole text names or quotes.

    New columns: ``n_words``; ``n_base``, how often a naming phrase stands in
    the text; ``first_word`` and ``last_word``, where the first and last of
    them begin (words from 0, else null); ``base_labels`` and ``labels``,
    distinct, sorted and joined by commas, without and with those of quoted
    notices, tags and links; ``score``, the best share of a notice's words
    found in place, 1 for a tag or link, at least 0.5 where a phrase names a
    licence, else 0. Null counts as empty
    text. All rows are kept, repeated ones included, and columns named like a
    new one are replaced.
    """
    index = docs.sparkSession.sparkContext.broadcast(LicenceIndex(licence_word_idf(docs, text)))
    names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")

    def start():
        def scan(rows):
            found = list(zip(*map(index.value.scan, rows[text].to_pylist()), strict=True)) or [[]] * len(names)
            return dict(zip(names, found, strict=True))

        return scan

    return add_columns(
        docs,
        "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
        "score double",
        start,
    )
