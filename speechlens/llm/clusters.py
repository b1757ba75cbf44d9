"""Clustering of vectors around centroids, in exact integers.

Every round, the centroids are arranged in a vantage-point tree that is sent to
the workers. A vector goes through the tree best part first and leaves out the
parts that cannot hold its nearest centroid. Each task returns one sum a
cluster, so no round moves a vector.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from speechlens.llm.common import map_rows, stored

SCALE = 1024
# Scaled components above this could give squared distances that no long holds.
MAX_COMPONENT = 1 << 27
# Centroids in one leaf of the tree.
LEAF = 2


@dataclass
class _Node:
    members: list[int]  # the centroids of a leaf, or the vantage point alone
    # For each child: its number and the least and greatest distance of its centroids from the vantage point.
    children: list[tuple[int, float, float]] = field(default_factory=list)


class VantagePointTree:
    """Centroids by their distance from vantage points among them; finds the nearest one of each vector."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = np.asarray(centroids, np.int64)
        self.nodes: list[_Node] = []
        if len(self.centroids):
            self._grow(list(range(len(self.centroids))))

    def _grow(self, members: list[int]) -> int:
        number = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append(_Node(members))
            return number
        vantage, rest = members[0], np.array(members[1:])
        node = _Node([vantage])
        self.nodes.append(node)
        away = np.sqrt(squared_distances(self.centroids[rest], self.centroids[vantage]).astype(float))
        order = np.argsort(away, kind="stable")
        for half in np.array_split(order, 2):
            node.children.append((self._grow(rest[half].tolist()), float(away[half].min()), float(away[half].max())))
        return number

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroid of every vector and its squared distance; of equally near ones, the first.

        Every vector keeps a queue of its own: the least distance that each
        open part of the tree can have. It opens the part with the smallest one
        until that exceeds the distance found. A part at exactly this distance
        is opened as well, as it may hold a centroid with a smaller number.
        """
        n = len(vectors)
        best = np.full(n, np.iinfo(np.int64).max)
        cluster = np.full(n, len(self.centroids))
        queue = np.full((n, len(self.nodes)), np.inf)
        queue[:, 0] = 0
        active = np.arange(n)
        while len(active):
            part = queue[active].argmin(1)
            least = queue[active, part]
            # Roots are rounded, so the radius gets a little more than their error.
            near = least <= np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6
            active, part = active[near & (least < np.inf)], part[near & (least < np.inf)]
            queue[active, part] = np.inf
            for number in np.unique(part):
                who, node = active[part == number], self.nodes[number]
                for member in node.members:
                    away = squared_distances(vectors[who], self.centroids[member])
                    closer = (away < best[who]) | ((away == best[who]) & (member < cluster[who]))
                    best[who[closer]], cluster[who[closer]] = away[closer], member
                if node.children:  # only inner nodes have them, and their one member is the vantage point
                    root = np.sqrt(away.astype(float))
                    for child, low, high in node.children:
                        queue[who, child] = np.maximum(0, np.maximum(low - root, root - high))
        return cluster, best


def squared_distances(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Exact squared distance of every vector from a point, both of 64-bit integers."""
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def _matrix(column, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _new_centroids(points: DataFrame, tree, size: int) -> dict[int, list[int]]:
    """The mean of every cluster that has vectors, each component rounded down."""

    def start():
        def add(rows):
            vectors = _matrix(rows["point"], size)
            cluster, _ = tree.value.nearest(vectors)
            used = np.unique(cluster)
            return {
                "cluster": used,
                "n": [int((cluster == c).sum()) for c in used],
                "total": [vectors[cluster == c].sum(0) for c in used],
            }

        return add

    sums = map_rows(points.select("point"), "cluster int, n bigint, total array<bigint>", start, rows_at_once=1 << 14)
    sums = sums.select("cluster", F.posexplode(F.array_append("total", F.col("n"))).alias("at", "value"))
    totals = sums.groupBy("cluster", "at").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect()
    by_place = {(r["cluster"], r["at"]): int(r["value"]) for r in totals}
    return {c: [by_place[c, i] // by_place[c, size] for i in range(size)] for c, at in by_place if at == size}


def cluster_vectors(
    vectors: DataFrame,
    clusters: int = 8,
    rounds: int = 10,
    size: int = 64,
    seed: int = 3,
    id: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Assign every vector of ``size`` components to one of a few clusters.

    Components are multiplied by 1024 and rounded down; all further arithmetic
    is exact, so results do not depend on how the table is stored. The first
    centroids are the vectors whose id has the smallest SHA-256 (of
    ``seed:id``). Every round gives each vector to its nearest centroid, the
    first of equally near ones, and moves centroids to the mean, rounded down.
    A centroid without vectors stays where it is.

    Returns the id, ``cluster``, ``distance`` (squared, in scaled units), the
    sum of distances over its cluster (``cluster_inertia``) and over all
    vectors (``inertia``), and ``centroid``, the cluster's final centre.

    Left out are vectors that are null, of another length, with a null or
    non-finite component, or with one beyond 131,072, where squared distances
    outgrow a long. A null id counts as an empty one; repeated rows are each
    assigned. Fewer vectors than clusters make fewer clusters, and without
    vectors there are no rows. Other columns are not read.
    """
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double") * SCALE) < float(MAX_COMPONENT), F.lit(False)))
    points = vectors.where((F.size(vector) == size) & finite).select(F.col(id).alias("id"), whole.cast("array<int>").alias("point"))
    points = stored(points, "points")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    centroids = [r["point"] for r in points.orderBy(digest, "point").limit(clusters).collect()]
    context = vectors.sparkSession.sparkContext
    for _ in range(rounds if centroids else 0):
        moved = _new_centroids(points, context.broadcast(VantagePointTree(np.array(centroids))), size)
        if all(centroids[c] == p for c, p in moved.items()):
            break  # further rounds would change nothing
        centroids = [moved.get(c, p) for c, p in enumerate(centroids)]
    tree = context.broadcast(VantagePointTree(np.array(centroids).reshape(-1, size)))

    def start():
        def assign(rows):
            cluster, distance = tree.value.nearest(_matrix(rows["point"], size))
            return {"id": rows["id"], "cluster": cluster, "distance": distance}

        return assign

    kind = vectors.schema[id].dataType.simpleString()
    assigned = stored(map_rows(points, f"id {kind}, cluster int, distance bigint", start, rows_at_once=1 << 14), "assigned")
    by_cluster = {r["cluster"]: int(r["d"]) for r in assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("d")).collect()}
    about = vectors.sparkSession.createDataFrame(
        [(c, d, sum(by_cluster.values()), centroids[c]) for c, d in by_cluster.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid array<bigint>",
    )
    return assigned.join(F.broadcast(about), "cluster").select(
        F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid"
    )
