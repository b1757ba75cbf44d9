"""Nearest vectors by inner product, over an inverted multi-index.

Both halves of a vector are quantised by codebooks of their own, so a few
centroids make many cells. A query visits pairs of centroids by their summed
distance until it has seen its share of all entries, and the entries of the
visited cells are ranked by their true inner product.

How large that share must be is measured, not guessed: vectors without clear
groups need a large one for the same recall, clustered ones a small one.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from speechlens.llm.common import add_columns, map_rows, stored

CODEBOOK = 32
# About so many vectors are read to fit the codebooks and to measure the share of entries to visit.
SAMPLE = 20_000
SAMPLE_QUERIES = 256
RECALL = 0.95
# Queries that are held against all entries at a time.
BLOCK_QUERIES = 1 << 15
# Inner products that a task has in memory at a time.
PRODUCTS = 1 << 22


def _codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """Centroids of some half vectors, by Lloyd's rounds from evenly spaced rows."""
    centroids = points[np.linspace(0, len(points) - 1, min(size, len(points))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _nearest(points, centroids)
        for c in np.unique(nearest):
            centroids[c] = points[nearest == c].mean(0)
    return centroids


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * points @ centroids.T).argmin(1)


class MultiIndex:
    """Cells of vectors, made of one centroid for each half, and the order in which a query visits them."""

    def __init__(self, sample: np.ndarray, codebook: int = CODEBOOK):
        self.half = sample.shape[1] // 2
        self.codebooks = [_codebook(sample[:, : self.half], codebook), _codebook(sample[:, self.half :], codebook)]
        self.n_cells = len(self.codebooks[0]) * len(self.codebooks[1])

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = self.codebooks
        return _nearest(vectors[:, : self.half], first) * len(second) + _nearest(vectors[:, self.half :], second)

    def visited(self, query: np.ndarray, entries: np.ndarray, wanted: float) -> Iterator[int]:
        """Cells by falling inner product with their pair of centroids, until they hold ``wanted`` entries.

        A heap holds the next pairs: from each visited pair, one step in the
        order of either half.
        """
        first, second = -(self.codebooks[0] @ query[: self.half]), -(self.codebooks[1] @ query[self.half :])
        order = first.argsort(kind="stable").tolist(), second.argsort(kind="stable").tolist()
        first, second = first.tolist(), second.tolist()
        heap = [(first[order[0][0]] + second[order[1][0]], 0, 0)]
        seen = 0
        while heap and seen < wanted:
            _, i, j = heapq.heappop(heap)
            cell = order[0][i] * len(second) + order[1][j]
            seen += entries[cell]
            yield cell
            if j + 1 < len(second):
                heapq.heappush(heap, (first[order[0][i]] + second[order[1][j + 1]], i, j + 1))
            if j == 0 and i + 1 < len(first):
                heapq.heappush(heap, (first[order[0][i + 1]] + second[order[1][0]], i + 1, 0))

    def share_for(self, sample: np.ndarray, k: int, recall: float) -> float:
        """The share of entries to visit so that this share of the ``k`` nearest of some sample rows is found."""
        cells = self.cells(sample)
        entries = np.bincount(cells, minlength=self.n_cells)
        needed = []
        for at in np.linspace(0, len(sample) - 1, min(SAMPLE_QUERIES, len(sample))).astype(int):
            products = sample @ sample[at]
            products[at] = -np.inf
            nearest = np.argpartition(-products, min(k, len(sample) - 1) - 1)[:k]
            visited = list(self.visited(sample[at], entries, np.inf))
            seen = np.zeros(self.n_cells)
            seen[visited] = np.cumsum(entries[visited])
            needed.append(seen[cells[nearest]])
        return float(np.quantile(np.concatenate(needed), recall)) / len(sample)


class _Best:
    """The ``k`` best entries of every query so far, by falling score and then by id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.id, self.score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, id: np.ndarray, score: np.ndarray) -> None:
        query, id, score = (np.concatenate(x) for x in ((self.query, query), (self.id, id), (self.score, score)))
        order = np.lexsort((id, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = order[rank < self.k]
        self.query, self.id, self.score = query[rank < self.k], id[kept], score[kept]
        last = rank == self.k - 1
        self.least[query[last]] = score[order[last]]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _search(block: dict[str, np.ndarray], cells: np.ndarray, ids: np.ndarray, entries: np.ndarray, best: _Best) -> None:
    """Rank the entries of one batch for the queries of one block that visit their cells."""
    order = np.argsort(cells, kind="stable")
    bounds = np.flatnonzero(np.diff(cells[order], prepend=-1, append=-1))
    # Products of a matrix are off by a rounding error; those that may count are computed again.
    slack = 1e-12 * np.sqrt((entries**2).sum(1).max()) * block["norm"]
    for begin, end in zip(bounds, bounds[1:], strict=False):
        who = np.flatnonzero(block["visits"][:, cells[order[begin]]])
        if not len(who):
            continue
        step = max(1, PRODUCTS // len(who))
        for at in range(begin, end, step):
            rows = order[at : min(end, at + step)]
            products = block["vector"][who] @ entries[rows].T
            q, e = np.nonzero(products >= (best.least[who] - slack[who])[:, None])
            q, e = who[q], rows[e]
            other = block["id"][q] != ids[e]
            q, e = q[other], e[other]
            score = (block["vector"][q] * entries[e]).sum(1)
            good = score >= best.least[q]
            if good.any():
                best.add(q[good], ids[e[good]], score[good])


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query vector, other rows with its id left out.

    Both tables have a whole-number id and a vector. Returns (``query_id``,
    ``rank`` from 1, id, ``score``), nearest first and equally near ones by
    id; the score is the inner product in double precision. Almost all of the
    true neighbours are found: the index is fitted on about 20,000 vectors,
    chosen by a hash of their id, so that ``recall`` of theirs are. Every
    vector is indexed. A query has fewer rows only if there are fewer vectors.

    Vectors take no part if they are null, zero or without id, have a null or
    non-finite component, or another length than most. Copies are found like
    any other vector and repeated queries are answered once for each row. An
    empty table on either side gives no rows. Other columns are not read.
    """
    spark = vectors.sparkSession
    real = lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))
    sound = F.forall(vector, real) & F.exists(vector, lambda x: x != 0) & F.col(id).isNotNull()
    entries = vectors.where(sound).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))
    lengths = entries.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), "size").first()
    empty = spark.createDataFrame([], f"query_id bigint, rank int, `{id}` bigint, score double")
    if common is None:
        return empty
    size, n = common
    entries = entries.where(F.size("vector") == size)
    asked = queries.where(sound & (F.size(vector) == size)).select(F.col(id).cast("long").alias("id"), F.col(vector).alias("vector"))

    share = min(1.0, SAMPLE / n)
    chosen = entries.where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) <= share * (1 << 20)).orderBy("id", "vector")
    sample = np.array([r["vector"] for r in chosen.select("vector").collect()], np.float64).reshape(-1, size)
    if not len(sample):
        return empty
    index = MultiIndex(sample)
    to_visit = index.share_for(sample, k, recall) if len(sample) > 1 else 1.0
    shared = spark.sparkContext.broadcast(index)

    def place():
        return lambda rows: {"cell": shared.value.cells(_matrix(rows["vector"], size))}

    # By cell, so that a task meets few of them; by id as well, so that a crowded cell is spread over tasks.
    lists = stored(add_columns(entries, "cell int", place).repartitionByRange("cell", "id"), "inverted-lists")
    held = np.zeros(index.n_cells, np.int64)
    for cell, entries_there in lists.groupBy("cell").count().collect():
        held[cell] = entries_there
    # The entries with its own id do not help a query, so it must see more than k.
    most = entries.groupBy("id").count().agg(F.max("count")).first()[0]
    wanted = max(to_visit * n, k + most)

    def plan():
        def visit(rows):
            visits = np.zeros((rows.num_rows, index.n_cells), bool)
            for row, query in zip(visits, _matrix(rows["vector"], size), strict=True):
                row[list(shared.value.visited(query, held, wanted))] = True
            return {"visits": [v.tobytes() for v in np.packbits(visits, axis=1)]}

        return visit

    planned = stored(add_columns(asked, "visits binary", plan).withColumn("row", F.monotonically_increasing_id()), "queries")
    blocks = 1 + planned.count() // BLOCK_QUERIES
    found = None
    for number in range(blocks):
        rows = planned.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == number).toArrow().combine_chunks()
        matrix = np.array(rows["vector"].to_pylist(), np.float64).reshape(-1, size)
        masks = np.frombuffer(b"".join(rows["visits"].to_pylist()), np.uint8).reshape(-1, -(-index.n_cells // 8))
        block = spark.sparkContext.broadcast(
            {"id": rows["id"].to_numpy(), "row": rows["row"].to_numpy(), "vector": matrix, "norm": np.sqrt((matrix**2).sum(1)), "masks": masks}
        )
        part = _ranked_in_tasks(lists, block, k, size, index.n_cells)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id), "score")


def _ranked_in_tasks(lists: DataFrame, block, k: int, size: int, n_cells: int) -> DataFrame:
    """The best entries that each task has for each query of a block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = dict(block.value)
        queries["visits"] = np.unpackbits(queries["masks"], axis=1, count=n_cells).astype(bool)
        best = _Best(len(queries["id"]), k)
        for batch in batches:
            if batch.num_rows:
                _search(queries, batch["cell"].to_numpy(), batch["id"].to_numpy(), _matrix(batch["vector"], size), best)
        columns = [queries["row"][best.query], queries["id"][best.query], best.id, best.score]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "query_id", "id", "score"])

    return lists.mapInArrow(run, "row bigint, query_id bigint, id bigint, score double")
