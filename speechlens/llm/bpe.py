"""BPE encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has one result for every prefix of a word, and that result
extends the result of a shorter prefix by a single token. So it is enough to
store, for every prefix, its last token:

1. an automaton over the vocabulary reports every token that ends at a position;
2. such a token is the last one of the prefix if the merges would not have
   joined it with the last token of the prefix before it;
3. the stored tokens, followed backwards from the end, are the encoding.

The work grows in proportion to a word's length, where merging pair by pair
grows faster. The text is normalised and cut into words as the vocabulary file
says.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from typing import Any

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from speechlens.llm.common import add_columns

# Encoded chunks that a worker remembers before it starts afresh.
REMEMBERED = 250_000
# Marks the end of a word inside the automaton; the byte alphabet of the vocabulary does not contain it.
WORD_END = "\n"


class BpeModel:
    """A BPE vocabulary with word ends, read from the JSON text of a ``tokenizers`` file."""

    def __init__(self, definition: str):
        data = json.loads(definition)
        model = data["model"]
        suffix = model["end_of_word_suffix"]
        self.vocabulary: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        library = Tokenizer.from_str(definition)
        self._normalise = library.normalizer.normalize_str
        self._cut = library.pre_tokenizer.pre_tokenize_str
        self._word = regex.compile(data["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # The byte alphabet: printable Latin-1 stands for itself, other bytes for the characters from 256 on.
        own = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        self._byte_letters = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in own)}

        self.merges: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._made: dict[int, int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = self.vocabulary[left], self.vocabulary[right]
            token = self.vocabulary[left + right]
            self.merges[pair] = rank
            if token not in self._parts:
                self._parts[token], self._made[token] = pair, rank
        self._fits: dict[tuple[int, int], bool] = {}
        self._words: dict[str, bytes] = {}
        self._left: dict[int, list[tuple[int, int]]] = {}
        self._right: dict[int, list[tuple[int, int]]] = {}

        self._automaton = ahocorasick.Automaton()
        for token, i in self.vocabulary.items():
            ends = token.endswith(suffix) and token != suffix
            text = token[: -len(suffix)] + WORD_END if ends else token
            if i not in self._parts or self.compatible(*self._parts[i], self._made[i]):
                self._automaton.add_word(text, (len(text), i))
        self._automaton.make_automaton()
        self._chunks: dict[bytes, bytes] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stood at the left (0) or right (1) edge of ``token`` while it was merged, each with
        the rank of the merge that used it up."""
        known = (self._left, self._right)[side]
        if token not in known:
            edge, until = [], len(self.merges)
            part = token
            while True:
                edge.append((part, until))
                if part not in self._parts:
                    break
                until = self._made[part]
                part = self._parts[part][side]
            known[token] = edge
        return known[token]

    def compatible(self, first: int, second: int, below: int | None = None) -> bool:
        """Whether two neighbouring tokens stay apart: no merge across their border comes before the merges
        that built them. ``below`` only looks at merges of a lower rank."""
        limit = len(self.merges) if below is None else below
        merges = self.merges
        for x, x_until in self._edge(first, 1):
            for y, y_until in self._edge(second, 0):
                rank = merges.get((x, y))
                # Of equal merges the leftmost comes first: the one inside `first` before, the one inside `second` after.
                if rank is not None and rank < limit and rank < x_until and rank <= y_until:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word, given in the vocabulary's byte alphabet."""
        size = len(word) + 1
        last = [-1] * (size + 1)
        begin = [0] * (size + 1)
        fits = self._fits
        for end, (length, token) in self._automaton.iter(word + WORD_END):
            end += 1
            if last[end] >= 0:
                continue
            start = end - length
            if start:
                before = last[start]
                if before < 0:
                    continue
                pair = (before, token)
                apart = fits.get(pair)
                if apart is None:
                    apart = fits[pair] = self.compatible(before, token)
                if not apart:
                    continue
            last[end], begin[end] = token, start
        ids = []
        at = size
        while at:
            if last[at] < 0:
                raise ValueError(f"the vocabulary has no encoding for {word[:40]!r}")
            ids.append(last[at])
            at = begin[at]
        return ids[::-1]

    def _cut_words(self, text: str) -> list[str]:
        """Normalised words in the byte alphabet."""
        if text.isprintable() and max(text) < "\u0250":  # composed Latin letters: normalising only lowers the case
            words = self._word.findall(text.lower())
            return words if text.isascii() else [
                w.encode().decode("latin-1").translate(self._byte_letters) for w in words
            ]
        return [w for w, _ in self._cut(self._normalise(text))]

    def _encode_chunk(self, chunk: str) -> bytes:
        ids = []
        for part in self._special_split.split(chunk) if any(s in chunk for s in self.special) else [chunk]:
            if part in self.special:
                ids.append(self.special[part].to_bytes(4, "little"))
            elif part:
                for word in self._cut_words(part):
                    known = self._words.get(word)
                    if known is None:
                        known = self._words[word] = np.array(self.encode_word(word), "<u4").tobytes()
                    ids.append(known)
        return b"".join(ids)

    def encode(self, text: str | None) -> bytes:
        """Token ids of a whole text as little-endian 32-bit integers; null counts as empty.

        No word reaches over white space, so the text is encoded chunk by
        chunk and equal chunks are encoded once.
        """
        for known in (self._chunks, self._words, self._fits):
            if len(known) >= REMEMBERED:
                known.clear()
        known = self._chunks
        chunks = (text or "").encode().split()
        ids = list(map(known.get, chunks))
        if None in ids:
            for at, chunk in enumerate(chunks):
                if ids[at] is None:
                    if chunk not in known:
                        known[chunk] = self._encode_chunk(chunk.decode())
                    ids[at] = known[chunk]
        return b"".join(ids)


def token_texts(definition: str) -> list[str]:
    """The text of every token id in a vocabulary file's JSON text, special tokens included."""
    data = json.loads(definition)
    ids = data["model"]["vocab"] | {t["content"]: t["id"] for t in data["added_tokens"]}
    texts = [""] * (1 + max(ids.values()))
    for token, i in ids.items():
        texts[i] = token
    return texts


_KEPT: dict[tuple, Any] = {}


def _kept(make: Callable[[str], Any], definition: str) -> Any:
    """What ``make`` builds from a vocabulary, built once in a worker process and kept for its later tasks."""
    key = make.__name__, hash(definition)
    if key not in _KEPT:
        _KEPT[key] = make(definition)
    return _KEPT[key]


def encode_documents(docs: DataFrame, vocabulary_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add the token ids of each row's whole text, packed as little-endian unsigned 32-bit integers.

    The packed form is what training jobs read; ``numpy.frombuffer(ids, "<u4")``
    gives the numbers. Every row is kept with its other columns; an existing
    column named like ``ids`` is replaced. A null or empty text has no tokens
    (empty bytes). The vocabulary file, a few MB, is read here and sent to the
    workers.
    """

    def encode(definition: str, texts: pa.Array) -> list[bytes]:
        model = _kept(BpeModel, definition)
        return [model.encode(t) for t in texts.to_pylist()]

    return _with_column(docs, text, ids, "binary", vocabulary_file, encode)


def decode_documents(docs: DataFrame, vocabulary_file: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add the text of each row's packed token ids. The vocabulary names no decoder, so the tokens' texts are
    joined by spaces, word ends and special tokens included. Null ids give an empty text."""

    def decode(definition: str, rows: pa.Array) -> list[str]:
        token = _kept(token_texts, definition).__getitem__
        return [" ".join(map(token, np.frombuffer(row or b"", "<u4").tolist())) for row in rows.to_pylist()]

    return _with_column(docs, ids, text, "string", vocabulary_file, decode)


def _with_column(
    docs: DataFrame,
    source: str,
    target: str,
    kind: str,
    vocabulary_file: str,
    convert: Callable[[str, pa.Array], list],
) -> DataFrame:
    with open(vocabulary_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def start():
        return lambda rows: {target: convert(definition.value, rows[source])}

    return add_columns(docs, f"`{target}` {kind}", start)
