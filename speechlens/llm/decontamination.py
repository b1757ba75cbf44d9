"""Benchmark decontamination by greedy string tiling.

A text that holds most of a benchmark item is found even if the item's parts
stand in another order. Runs of five shared words are the seeds: a rolling hash
over the text meets those of the benchmark. Around the seeds, the longest common
run of words is marked as a tile in both texts, then the longest among what is
left, until no run of five words remains. The share of the item under tiles
decides.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import map_rows
from speechlens.llm.licences import licence_words as plain_words

# Shortest tile, in words.
MIN_TILE = 5
# Share of an item's words under tiles from which a text counts as contaminated.
MIN_COVERAGE = 0.6
# Characters of benchmark text that are sent to the workers at a time.
BLOCK_CHARS = 32 << 20

_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _rolling(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hash of every run of ``width`` words."""
    n = max(0, len(ids) - width + 1)
    mixed = np.zeros(n, np.uint64)
    for i in range(width):
        mixed = mixed * _FACTOR + ids[i : i + n].astype(np.uint64)
    return mixed


def tile(pairs: list[tuple[int, int]], width: int) -> int:
    """Words covered by greedy tiles, given all (text position, item position) at which ``width`` words agree."""
    diagonals: dict[int, list[int]] = defaultdict(list)
    for i, j in pairs:
        diagonals[i - j].append(j)
    runs: list[tuple[int, int, int]] = []  # negative length, text position, item position
    for shift, starts in diagonals.items():
        starts.sort()
        first = previous = starts[0]
        for j in [*starts[1:], -1]:
            if j != previous + 1:
                runs.append((first - previous - width, first + shift, first))
                first = j
            previous = j
    heapq.heapify(runs)
    in_text: set[int] = set()
    in_item: set[int] = set()
    while runs:
        length, i, j = heapq.heappop(runs)
        free = [k for k in range(-length) if i + k not in in_text and j + k not in in_item]
        if len(free) == -length:
            in_text.update(range(i, i - length))
            in_item.update(range(j, j - length))
            continue
        # Part of the run is under a longer tile; what is left of it competes again.
        at = 0
        while at < len(free):
            end = at
            while end + 1 < len(free) and free[end + 1] == free[end] + 1:
                end += 1
            if end - at + 1 >= width:
                heapq.heappush(runs, (at - end - 1, i + free[at], j + free[at]))
            at = end + 1
    return len(in_item)


class BenchmarkIndex:
    """Where every run of ``width`` words stands in the benchmark's items."""

    def __init__(self, items: list[tuple[int, str | None]], width: int = MIN_TILE):
        self.width = width
        self.vocabulary: dict[bytes, int] = {}
        self.sizes: list[tuple[int, int]] = []
        runs, owners, places = [], [], []
        for item, text in items:
            words = plain_words(text)
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int64)
            hashes = _rolling(ids, width)
            runs.append(hashes)
            owners.append(np.full(len(hashes), len(self.sizes)))
            places.append(np.arange(len(hashes)))
            self.sizes.append((item, len(words)))
        hashes = np.concatenate([np.zeros(0, np.uint64), *runs])
        order = np.argsort(hashes, kind="stable")
        self.hashes = hashes[order]
        self.owners = np.concatenate([np.zeros(0, np.int64), *owners])[order]
        self.places = np.concatenate([np.zeros(0, np.int64), *places])[order]
        self.lengths = np.array([size for _, size in self.sizes], np.int64)

    def coverage(self, text: str | None, least: float = 0.0) -> list[tuple[int, int, int]]:
        """(item id, covered words, words) of every item that shares runs of words with the text.

        Items whose shared runs could not cover the share ``least`` of them,
        even if they stood apart, are left out before any tile is laid.
        """
        words = plain_words(text)
        ids = np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words))
        hashes = _rolling(ids, self.width)
        if not len(hashes) or not len(self.hashes):
            return []
        foreign = np.concatenate([[0], np.cumsum(ids == 0)])
        known = np.flatnonzero(foreign[self.width :] == foreign[: -self.width])
        low = np.searchsorted(self.hashes, hashes[known], "left")
        high = np.searchsorted(self.hashes, hashes[known], "right")
        hit = high > low
        if not hit.any():
            return []
        known, low, high = known[hit], low[hit], high[hit]
        # Each run that the text has, once.
        begins, at = np.unique(low, return_index=True)
        entries = np.concatenate([np.arange(a, b) for a, b in zip(begins.tolist(), high[at].tolist(), strict=True)])
        runs = np.bincount(self.owners[entries], minlength=len(self.sizes))
        entries = entries[(runs * self.width >= least * self.lengths)[self.owners[entries]]]
        if not len(entries):
            return []
        low, high = np.searchsorted(entries, low), np.searchsorted(entries, high)
        seeds: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for at, a, b in zip(known.tolist(), low.tolist(), high.tolist(), strict=True):
            for k in entries[a:b].tolist():
                seeds[int(self.owners[k])].append((at, int(self.places[k])))
        return [(*self.sizes[o][:1], tile(pairs, self.width), self.sizes[o][1]) for o, pairs in seeds.items()]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """(id, item id, ``covered_words``, ``item_words``, ``coverage``) of every text that holds most of an item.

    If both id columns have the same name, that of the items comes out with "item_" before it.

    The benchmark is sent to the workers in blocks of bounded size, and each
    block is held against all texts, so either table may grow. Case and
    punctuation do not count. Items of fewer than five words are too short to
    prove anything and are never found; null and empty texts neither hold
    items nor are held. Repeated rows are each reported, null ids are kept.
    """
    items = benchmark.select(F.col(item_id).alias("item"), F.col(item_text).alias("text")).where("text IS NOT NULL")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    n_blocks = 1 + chars // BLOCK_CHARS
    kinds = docs.schema[id].dataType.simpleString(), benchmark.schema[item_id].dataType.simpleString()
    item_name = item_id if item_id.lower() != id.lower() else f"item_{item_id}"
    schema = f"`{id}` {kinds[0]}, `{item_name}` {kinds[1]}, covered_words bigint, item_words bigint, coverage double"
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(n_blocks)) == block).collect()
        index = docs.sparkSession.sparkContext.broadcast(BenchmarkIndex([tuple(r) for r in rows]))

        def start(index=index):
            def search(rows):
                hits = [
                    (doc, item, covered, size, covered / size)
                    for doc, text_ in zip(rows[id].to_pylist(), rows[text].to_pylist(), strict=True)
                    for item, covered, size in index.value.coverage(text_, min_coverage)
                    if covered >= min_coverage * size
                ]
                names = (id, item_name, "covered_words", "item_words", "coverage")
                return dict(zip(names, list(zip(*hits, strict=True)) or [[]] * 5, strict=True))

            return search

        part = map_rows(docs.select(id, text), schema, start)
        found = part if found is None else found.union(part)
    return found
