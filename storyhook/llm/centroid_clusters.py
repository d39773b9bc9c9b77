"""Clusters of vectors around moving centroids, in whole numbers.

Each round, the driver builds a vantage-point tree over the centroids and every
task gets a copy. A node of the tree holds one centroid and splits the others
by their distance to it, into a near and a far part; small parts stay together
as a leaf. A vector looks at the most promising part first and leaves out those
that, by the triangle inequality, hold nothing as near as the best centroid
found so far. Parts exactly as near are searched too, so that of equally near
centroids the one with the smallest number wins.

Vectors are searched in batches: at each step every vector picks its own next
node, and those that picked the same one are compared with it together.
Distances are exact whole numbers; only bounds are rounded, always downwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storyhook.llm.stored import stored
from storyhook.session import run_dir

# Components are cut to this size, so that squared distances fit 64 bits for
# vectors of up to 2048 components.
LARGEST = 1 << 25
LEAF = 8
_ROWS = 4096
# Sums of squares below this are exact in floating point, which is faster.
_EXACT = 1 << 52


def usable(vector: Column, size: int) -> Column:
    """Vectors of ``size`` finite components."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down to whole numbers."""
    limit = lambda x: F.greatest(F.lit(-float(LARGEST)), F.least(F.lit(float(LARGEST)), x))
    return F.transform(vector, lambda x: F.floor(limit(x.cast("double") * scale)).cast("int"))


def squared_distances(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every row to every centroid (both int64)."""
    peak = max(int(np.abs(rows).max(initial=0)), int(np.abs(centroids).max(initial=0)))
    if 4 * peak * peak * rows.shape[1] < _EXACT:
        a, b = rows.astype(np.float64), centroids.astype(np.float64)
        return ((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)).astype(np.int64)
    return np.stack([((rows - c) ** 2).sum(1) for c in centroids], 1)


def build_tree(centroids: np.ndarray) -> list[dict]:
    """Nodes of a vantage-point tree, the root first. A node has the
    ``members`` to compare with (numbers of centroids) and ``parts``: child
    nodes with the least and greatest distance to its first member."""
    nodes: list[dict] = []
    waiting = [(np.arange(len(centroids)), None)]
    while waiting:
        members, parent = waiting.pop()
        if parent is not None:
            parent[0] = len(nodes)
        if len(members) <= LEAF:
            nodes.append({"members": members, "parts": []})
            continue
        away = np.sqrt(squared_distances(centroids[members], centroids[members[:1]])[:, 0])
        order = 1 + np.argsort(away[1:], kind="stable")
        parts = []
        for part in np.array_split(order, 2):
            parts.append([-1, away[part].min(), away[part].max()])
            waiting.append((members[part], parts[-1]))
        nodes.append({"members": members[:1], "parts": parts})
    return nodes


def nearest(rows: np.ndarray, centroids: np.ndarray, tree: list[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every row, and its squared distance."""
    count = len(rows)
    best, number = np.full(count, np.iinfo(np.int64).max), np.full(count, len(centroids))
    # Parts each row may still look into: the least distance possible, and the
    # node. A node taken from the list makes room for one of its parts.
    bound, node = np.full((count, 2), np.inf), np.zeros((count, 2), np.int32)
    bound[:, 0] = 0
    left = np.arange(count)
    step = 0
    while len(left):
        step += 1
        if step == bound.shape[1]:
            bound = np.hstack([bound, np.full(bound.shape, np.inf)])
            node = np.hstack([node, np.zeros(node.shape, np.int32)])
        slot = bound[left, :step].argmin(1)
        least = bound[left, slot]
        # Roots are off by a tiny share at most; never leave out a part for it.
        promising = least * (1 - 1e-12) <= np.sqrt(best[left].astype(np.float64)) * (1 + 1e-12)
        left, slot, least = left[promising], slot[promising], least[promising]
        picked = node[left, slot]
        order = np.argsort(picked, kind="stable")
        for same in np.split(order, np.flatnonzero(np.diff(picked[order])) + 1):
            if not len(same):
                continue
            at, here = left[same], tree[picked[same[0]]]
            distance = squared_distances(rows[at], centroids[here["members"]])
            closest = distance.min(1)
            # Members are in ascending order only by chance: take the smallest.
            which = np.where(distance == closest[:, None], here["members"], len(centroids)).min(1)
            better = (closest < best[at]) | ((closest == best[at]) & (which < number[at]))
            best[at[better]], number[at[better]] = closest[better], which[better]
            bound[at, slot[same]] = np.inf
            away = np.sqrt(distance[:, 0].astype(np.float64))
            for (child, low, high), column in zip(here["parts"], (slot[same], np.full(len(same), step))):
                bound[at, column] = np.maximum(least[same], np.maximum(low - away, away - high) - 1e-9 * (away + high))
                node[at, column] = child
    return number, best


def _assigned(vectors: DataFrame, centroids: np.ndarray, summed: bool) -> DataFrame:
    """The nearest centroid of every vector, or per task the sums and number
    of the vectors of each centroid."""
    # As large as the centroids, whose number is a parameter.
    shared = vectors.sparkSession.sparkContext.broadcast((centroids, build_tree(centroids)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points, tree = shared.value
        totals, counts = np.zeros_like(points), np.zeros(len(points), np.int64)
        for whole in batches:
            for start in range(0, len(whole), _ROWS):
                batch = whole.slice(start, _ROWS)
                rows = batch.column("vector").flatten().to_numpy().astype(np.int64).reshape(len(batch), -1)
                number, distance = nearest(rows, points, tree)
                if summed:
                    order = np.argsort(number, kind="stable")
                    found, first = np.unique(number[order], return_index=True)
                    totals[found] += np.add.reduceat(rows[order], first)
                    counts += np.bincount(number, minlength=len(points))
                else:
                    columns = [batch.column("vec_id"), pa.array(number.astype(np.int32)), pa.array(distance)]
                    yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])
        if summed:
            used = np.flatnonzero(counts)
            ends = pa.array(np.arange(len(used) + 1) * points.shape[1], pa.int32())
            sums = pa.ListArray.from_arrays(ends, pa.array(totals[used].ravel()))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used]), sums], ["cluster", "n", "sums"])

    return vectors.mapInArrow(run, "cluster int, n long, sums array<long>" if summed else "vec_id long, cluster int, distance long")


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids at the mean of their vectors, rounded down; those without
    vectors stay."""
    parts = _assigned(vectors, centroids, summed=True)
    sums = [F.sum(F.get("sums", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    found = parts.groupBy("cluster").agg(F.sum("n").alias("n"), *sums).toArrow()
    out = centroids.copy()
    cluster, n = found.column("cluster").to_numpy(), found.column("n").to_numpy()
    for i in range(centroids.shape[1]):
        out[cluster, i] = found.column(f"s{i}").to_numpy() // n
    return out


def cluster(vectors: DataFrame, size: int, k: int, rounds: int, seed: str = "", scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Group ``vectors`` (``vec_id, embedding``) around ``k`` centroids.

    Vectors without exactly ``size`` finite components are left out. The rest
    are scaled to whole numbers; the centroids start as the ``k`` of them whose
    id has the smallest SHA-256 together with ``seed`` (equal ids: the smaller
    vector first) and move ``rounds`` times. Returns ``vec_id, cluster,
    distance`` (squared) of every vector, rows that repeat included, and the
    final centroids. With fewer than ``k`` vectors each is a centroid; without
    any there are no rows. Other columns are ignored.
    """
    path = run_dir(vectors.sparkSession, "clusters")
    kept = vectors.where(usable(F.col("embedding"), size)).select(F.col("vec_id").cast("long"), scaled(F.col("embedding"), scale).alias("vector"))
    kept = stored(kept, f"{path}/vectors")
    named = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.select(named.alias("name"), "vector").orderBy("name", "vector").limit(k).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(len(first), size)
    if not len(first):
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids
    for _ in range(rounds):
        centroids = _moved(kept, centroids)
    return _assigned(kept, centroids, summed=False), centroids


def with_inertia(assigned: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add ``cluster_inertia`` and ``inertia``, the distances summed over each
    cluster and over all, and ``centroid``, the final centroid's components."""
    spark = assigned.sparkSession
    assigned = stored(assigned, f"{run_dir(spark, 'clusters')}/assigned")
    sums = {r["cluster"]: r["d"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("d")).collect()}
    rows = [(i, d, sum(sums.values()), centroids[i].tolist()) for i, d in sums.items()]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(about), "cluster")  # one row per centroid
