"""Approximate nearest neighbours by learned partitions.

A sample's neighbour graph is cut into equal partitions so that few edges cross, and a small
classifier learns to tell from a vector which partitions hold its neighbours. Every vector
is filed under its most probable partition, and a query is compared with the vectors of its
several most probable ones. How many is measured on the sample, for a target recall.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from replenish.sources.scratch import stage

SAMPLE = 8_192
NEIGHBOURS = 20
#: Vectors and queries of a partition that one task compares at once.
BLOCK = 8_192
QUERY_BLOCK = 4_096


@dataclass(frozen=True)
class Router:
    """A linear classifier over partitions, and how many of them a query visits."""

    weights: np.ndarray
    bias: np.ndarray
    visits: int

    def ranked(self, vectors: np.ndarray, most: int) -> np.ndarray:
        """Each vector's ``most`` most probable partitions, best first."""
        return np.argsort(-(vectors @ self.weights + self.bias), axis=1, kind="stable")[:, :most]


def neighbour_graph(vectors: np.ndarray, k: int) -> np.ndarray:
    """The ``k`` others with the largest inner product, for each vector."""
    found = []
    for at in range(0, len(vectors), 256):
        scores = vectors[at : at + 256] @ vectors.T
        scores[np.arange(len(scores)), np.arange(at, at + len(scores))] = -np.inf
        found.append(np.argpartition(-scores, k - 1, axis=1)[:, :k].copy())  # a view would keep all of it
    return np.concatenate(found)


def balanced_partition(vectors: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 15, slack: float = 1.1) -> np.ndarray:
    """Start from equal halves along principal directions; then move vectors to where most of
    their neighbours are, while there is room."""
    label = np.zeros(len(vectors), np.int64)
    pending = [(np.arange(len(vectors)), 0, parts)]
    while pending:
        rows, first, count = pending.pop()
        if count == 1:
            label[rows] = first
            continue
        centred = vectors[rows] - vectors[rows].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        order = rows[np.argsort(centred @ direction, kind="stable")]
        low = count // 2
        cut = len(rows) * low // count
        pending += [(order[:cut], first, low), (order[cut:], first + low, count - low)]
    room = int(np.ceil(slack * len(vectors) / parts))
    sizes = np.bincount(label, minlength=parts)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts), np.int32)
        for column in graph.T:
            votes[np.arange(len(vectors)), label[column]] += 1
        gain = votes.max(axis=1) - votes[np.arange(len(vectors)), label]
        moved = 0
        for row in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]:
            target = int(votes[row].argmax())
            if sizes[target] < room:
                sizes[label[row]] -= 1
                sizes[target] += 1
                label[row] = target
                moved += 1
        if not moved:
            break
    return label


def train_router(vectors: np.ndarray, parts: int, recall: float = 0.94, k: int = NEIGHBOURS, steps: int = 300) -> Router:
    """Fit the classifier to the partitions of each sample vector and its neighbours, and find
    the fewest visits that reach ``recall`` on the sample."""
    parts = max(1, min(parts, len(vectors) // (2 * k)))
    dimension = vectors.shape[1]
    if parts == 1:
        return Router(np.zeros((dimension, 1)), np.zeros(1), 1)
    graph = neighbour_graph(vectors, k)
    label = balanced_partition(vectors, graph, parts)
    wanted = np.zeros((len(vectors), parts))
    for column in [np.arange(len(vectors)), *graph.T]:
        wanted[np.arange(len(vectors)), label[column]] += 1 / (k + 1)
    scale = 1 / max(vectors.std(), 1e-12)
    inputs = np.column_stack([vectors * scale, np.ones(len(vectors))])
    weights, mean, spread = (np.zeros((dimension + 1, parts)) for _ in range(3))
    for step in range(1, steps + 1):  # Adam
        scores = inputs @ weights
        shares = np.exp(scores - scores.max(axis=1, keepdims=True))
        slope = inputs.T @ (shares / shares.sum(axis=1, keepdims=True) - wanted) / len(inputs) + 1e-5 * weights
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    router = Router(weights[:-1] * scale, weights[-1], parts)
    order = router.ranked(vectors, parts)
    home = order[:, 0]
    place = np.argsort(order, axis=1)  # at which visit each partition comes
    visit = place[np.arange(len(vectors))[:, None], home[graph]]
    reached = np.cumsum(np.bincount(visit.ravel(), minlength=parts)) / visit.size
    return Router(router.weights, router.bias, int(np.searchsorted(reached, recall) + 1))


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, not all of them zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)


def _partitions(vector: Column | str, router: Router, most: int) -> Column:
    def rank(vectors: pa.Array) -> pa.Array:
        ranked = router.ranked(_matrix(vectors), most) if len(vectors) else np.empty((0, most), np.int64)
        return pa.array(list(ranked.astype(np.int32)), pa.list_(pa.int32()))

    rank.__annotations__ = {"vectors": pa.Array, "return": pa.Array}
    return F.arrow_udf(rank, "array<int>")(vector)


def nearest(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query ids, ids and scores of each query's ``k`` best; ties go to the smaller id.

    A fast product finds all that may be among them, ties included; their scores are then
    computed one by one, so that equal vectors score the same everywhere."""
    ids, at = np.unique(ids, return_index=True)
    vectors = vectors[at]
    found = []
    for start in range(0, len(queries), 512):
        scores = queries[start : start + 512] @ vectors.T
        least = np.partition(scores, -k - 1, axis=1)[:, -k - 1] if len(ids) > k + 1 else np.full(len(scores), -np.inf)
        for row, (own, limit) in enumerate(zip(scores, least), start):
            near = np.flatnonzero(own >= limit - 1e-9 * max(1.0, abs(limit)) if np.isfinite(limit) else np.ones(len(own), bool))
            near = near[ids[near] != query_ids[row]]
            exact = (vectors[near] * queries[row]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:k]
            found.append((np.full(len(best), query_ids[row]), ids[near][best], exact[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def search(
    vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = NEIGHBOURS, rows_per_part: int = BLOCK, most_parts: int = 64
) -> DataFrame:
    """For each query its ``k`` nearest others by inner product: ``query_id``, ``rank`` from 1,
    ``key`` and ``score``.

    Rows with a null key, or a vector that is null, zero, of another length than most or
    has a component that is null or not finite, take no part. A repeated key counts once.
    The router is fitted on at most ``SAMPLE`` vectors, chosen by a hash of their key; all
    vectors are filed. A partition has about ``rows_per_part`` vectors: as every visit returns
    ``k`` rows, more partitions than blocks would only add rows to merge. Fewer than ``k`` others give fewer rows, and no queries give none."""
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & usable(F.col("vector")))
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").limit(1).collect()
    length, total = (lengths[0]["length"], lengths[0]["count"]) if lengths else (1, 0)
    rows = rows.where(F.size("vector") == length)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"]
    matrix = _matrix(sample) if len(sample) else np.zeros((0, length))
    router = train_router(matrix, min(most_parts, max(1, total // rows_per_part)), k=k)

    filed = stage(rows.withColumn("parts", _partitions("vector", router, router.visits)), "vectors-filed")
    sizes = filed.groupBy(F.col("parts")[0].alias("part")).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks"))
    asked = filed.where("asks").select(F.explode("parts").alias("part")).groupBy("part").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).alias("query_blocks"))
    plan = F.broadcast(sizes.join(asked, "part"))  # a row for each partition, of which there are at most most_parts
    spread = lambda blocks: F.pmod(F.xxhash64("id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(blocks) - 1))
    stored = filed.withColumn("part", F.col("parts")[0]).join(plan, "part")
    stored = stored.select("part", spread("blocks").alias("block"), every("query_blocks").alias("query_block"), "id", "vector")
    asking = filed.where("asks").select(F.explode("parts").alias("part"), "id", "vector").join(plan, "part")
    own = [F.col("id").alias("query_id"), F.col("vector").alias("query")]
    asking = asking.select("part", every("blocks").alias("block"), spread("query_blocks").alias("query_block"), *own)

    def compare(queries: pa.Table, others: pa.Table) -> pa.Table:
        names = ["query_id", "id", "score"]
        if not queries.num_rows or not others.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        found = nearest(_matrix(queries["query"]), queries["query_id"].to_numpy(), _matrix(others["vector"]), others["id"].to_numpy(), k)
        return pa.table([pa.array(column) for column in found], names)

    block = ("part", "block", "query_block")
    near = asking.groupBy(*block).cogroup(stored.groupBy(*block)).applyInArrow(compare, "query_id bigint, id bigint, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    once = near.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
