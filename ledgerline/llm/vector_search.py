"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted to a bounded sample and every vector is filed under a leaf.  A query
walks the tree best bin first: a priority queue holds the branches not yet taken, by
distance to their centres.  How many leaves to visit is calibrated: sampled queries are
answered exactly, and visits widen until enough of their true neighbours are covered.
The nearest leaf goes first: only rows that beat its k-th distance leave the others.
Leaves are split into blocks of bounded size, so a crowded one is searched by many tasks."""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import map_slices
from ledgerline.llm.stages import saved

SAMPLE = 20_000
BRANCHES = 8
LEAF_ROWS = 400
LEAST_SAMPLED = 8
CALIBRATION_QUERIES = 64
TARGET_RECALL = 0.97
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 2_000


@dataclass
class Tree:
    """Centres of all nodes; a node without children is a leaf."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)

    def grow(self, points: np.ndarray, leaf_size: int, rng: np.random.Generator) -> int:
        node = len(self.centres)
        self.centres.append(points.mean(0))
        self.children.append([])
        if len(points) > leaf_size:
            nearest = k_means(points, BRANCHES, rng)
            parts = [points[nearest == k] for k in range(BRANCHES)]
            if max(map(len, parts)) < len(points):
                self.children[node] = [self.grow(p, leaf_size, rng) for p in parts if len(p)]
        return node

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """The leaf of each point: the nearest child at every level."""
        leaf = np.zeros(len(points), dtype=np.int64)
        waiting = [(0, np.arange(len(points)))]
        while waiting:
            node, rows = waiting.pop()
            leaf[rows] = node
            if self.children[node] and len(rows):
                nearest = squared(points[rows], self.stacked(node)).argmin(1)
                waiting += [(c, rows[nearest == i]) for i, c in enumerate(self.children[node])]
        return leaf

    def stacked(self, node: int) -> np.ndarray:
        return np.array([self.centres[c] for c in self.children[node]])

    def leaves_by_nearness(self, point: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
                continue
            for distance, child in zip(squared(point[None], self.stacked(node))[0], self.children[node]):
                heapq.heappush(queue, (float(distance), child))


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of ``a`` and of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def k_means(points: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 10) -> np.ndarray:
    centres = points[rng.choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared(points, centres).argmin(1)
        centres = np.array(
            [points[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centres)]
        )
    return squared(points, centres).argmin(1)


def nearest_rows(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
    limits: np.ndarray | None = None,
) -> dict[str, np.ndarray]:
    """The ``k`` nearest rows of each query other than itself, ties to the smaller id, and
    none further than its limit.

    A matrix product narrows the rows down; exact distances in double precision decide."""
    out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
    limits = np.full(len(queries), np.inf) if limits is None else limits
    for start in range(0, len(queries), 256):
        rough = squared(queries[start : start + 256], points)
        for query_id, query, limit, row in zip(query_ids[start:], queries[start:], limits[start:], rough):
            row = np.where(ids == query_id, np.inf, row)
            if k < len(row):
                edge = np.partition(row, k - 1)[k - 1]
                near = np.flatnonzero(row <= edge + 1e-9 * (1 + edge + query @ query))
            else:
                near = np.arange(len(row))
            near = near[np.isfinite(row[near])]
            exact = np.sqrt(((points[near] - query) ** 2).sum(1))
            best = np.lexsort((ids[near], exact))[:k]
            best = best[exact[best] <= limit]
            out["query_id"].append(np.full(len(best), query_id))
            out["vec_id"].append(ids[near][best])
            out["score"].append(exact[best])
    return {name: np.concatenate(parts) if parts else np.empty(0) for name, parts in out.items()}


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without rows that have no direction.

    Left out are null ids, null and zero vectors, those with null or non-finite
    components, and those of another length than most."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = (
        vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
        .where("vec_id is not null and size(embedding) > 0")
        .where(finite & F.exists("embedding", lambda x: x != 0))
    )
    lengths = found.groupBy(F.size("embedding").alias("length")).count()
    usual = lengths.orderBy(F.desc("count"), "length").first()
    return found.where(F.size("embedding") == (usual["length"] if usual else 0))


def best_of(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best distinct rows of each query, with their rank from 1."""
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def exact_neighbours(vectors: DataFrame, ids: np.ndarray, points: np.ndarray, k: int) -> DataFrame:
    """Answers to a small set of queries by comparison with every vector."""

    def step(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for own, embeddings in rows:
            yield nearest_rows(ids, points, np.array(own), np.array(embeddings), k)

    ddl = "query_id bigint, vec_id bigint, score double"
    return best_of(map_slices(vectors, ["vec_id", "embedding"], ddl, step), k)


@dataclass
class VectorIndex:
    """The filed vectors (``leaf``, ``vec_id``, ``embedding``), their tree, and how far to search."""

    tree: Tree
    filed: DataFrame
    sizes: dict[int, int]
    visits: int

    def route(self, point: np.ndarray, k: int) -> list[int]:
        """Leaves to search: the calibrated number, and more until they can hold ``k`` neighbours."""
        leaves, held = [], 0
        for leaf in self.tree.leaves_by_nearness(point):
            if len(leaves) >= self.visits and held > k:
                break
            leaves.append(leaf)
            held += self.sizes.get(leaf, 0)
        return leaves


def build_index(vectors: DataFrame, k: int = 10) -> VectorIndex:
    """File every usable vector and calibrate the number of leaves to visit for ``k`` neighbours."""
    usable = saved(usable_vectors(vectors), "vectors")
    total = usable.count()
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toPandas()
    ids, points = sample["vec_id"].to_numpy(), np.array(sample["embedding"].tolist())
    tree = Tree()
    if total:
        leaf_size = max(LEAST_SAMPLED, LEAF_ROWS * len(sample) // total)
        tree.grow(points, leaf_size, np.random.default_rng(0))
    shared = usable.sparkSession.sparkContext.broadcast(tree)

    def file(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        for own, embeddings in rows:
            leaf = shared.value.leaf_of(np.array(embeddings))
            yield {"leaf": leaf, "vec_id": own, "embedding": embeddings}

    ddl = "leaf bigint, vec_id bigint, embedding array<double>"
    filed = saved(map_slices(usable, ["vec_id", "embedding"], ddl, file), "index")
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}

    some = slice(0, CALIBRATION_QUERIES)
    visits = 1
    if total:
        truth = exact_neighbours(usable, ids[some], points[some], k)
        truth = truth.join(filed.select("vec_id", "leaf"), "vec_id").select("query_id", "leaf").collect()
        turn = {
            i: {leaf: n for n, leaf in enumerate(tree.leaves_by_nearness(p), 1)}
            for i, p in zip(ids[some], points[some])
        }
        needed = sorted(turn[r.query_id][r.leaf] for r in truth)
        if needed:
            visits = needed[math.ceil(TARGET_RECALL * len(needed)) - 1]
    return VectorIndex(tree, filed, sizes, visits)


def search(index: VectorIndex, queries: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` (Euclidean distance) of the nearest found.

    ``queries`` has ``vec_id`` and ``embedding``; a query is never its own neighbour.
    Unusable queries have no rows, and repeated ones are answered once."""
    spark = queries.sparkSession
    shared = spark.sparkContext.broadcast((index.tree, index.sizes, index.visits))
    blocks = {leaf: math.ceil(n / BLOCK_VECTORS) for leaf, n in index.sizes.items()}

    def visit(rows: Iterator[tuple[list, ...]]) -> Iterator[dict[str, list]]:
        router = VectorIndex(shared.value[0], None, *shared.value[1:])
        for ids, embeddings in rows:
            for query_id, embedding in zip(ids, embeddings):
                leaves = [n for n in router.route(np.array(embedding), k) if n in blocks]
                yield {
                    "turn": [turn for turn, n in enumerate(leaves) for _ in range(blocks[n])],
                    "leaf": [n for n in leaves for _ in range(blocks[n])],
                    "block": [b for n in leaves for b in range(blocks[n])],
                    "query_id": [query_id for n in leaves for _ in range(blocks[n])],
                    "query": [embedding for n in leaves for _ in range(blocks[n])],
                }

    ddl = "turn int, leaf bigint, block int, query_id bigint, query array<double>"
    asked = usable_vectors(queries).dropDuplicates(["vec_id"])
    routed = saved(map_slices(asked, ["vec_id", "embedding"], ddl, visit), "visits")
    first = saved(best_of(compared(index, routed.where("turn = 0"), blocks, k), k), "nearest")
    limits = first.where(F.col("rank") == k).select("query_id", F.col("score").alias("limit"))
    later = routed.where("turn > 0").join(limits, "query_id", "left")
    return best_of(first.drop("rank").unionByName(compared(index, later, blocks, k)), k)


def compared(index: VectorIndex, routed: DataFrame, blocks: dict[int, int], k: int) -> DataFrame:
    """``query_id``, ``vec_id`` and ``score`` of the ``k`` best rows in each block of vectors
    that a query visits, within the query's ``limit`` if ``routed`` has one."""
    spark = routed.sparkSession
    if "limit" not in routed.columns:
        routed = routed.withColumn("limit", F.lit(None).cast("double"))
    # Vectors meet the queries of their leaf in bounded blocks on both sides.
    crowds = routed.groupBy("leaf", "block").count().groupBy("leaf").agg(
        F.ceil(F.max("count") / BLOCK_QUERIES).cast("int").alias("deals")
    )
    sizes = spark.createDataFrame(list(blocks.items()) or [(-1, 1)], "leaf bigint, blocks int")
    plan = crowds.join(sizes, "leaf")
    left = routed.join(plan, "leaf").withColumn("deal", F.pmod(F.xxhash64("query_id"), "deals").cast("int"))
    right = (
        index.filed.join(plan, "leaf")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("deal", F.explode(F.sequence(F.lit(0), F.col("deals") - 1)))
    )

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        found = nearest_rows(
            left["query_id"].to_numpy(),
            np.array(left["query"].tolist()),
            right["vec_id"].to_numpy(),
            np.array(right["embedding"].tolist()),
            k,
            left["limit"].fillna(np.inf).to_numpy(),
        )
        return pd.DataFrame(found)

    keys = ["leaf", "block", "deal"]
    return (
        left.select(*keys, "query_id", "query", "limit")
        .groupBy(*keys)
        .cogroup(right.select(*keys, "vec_id", "embedding").groupBy(*keys))
        .applyInPandas(compare, "query_id bigint, vec_id bigint, score double")
    )
