"""Approximate nearest neighbours by a forest of random-projection trees.

Each tree splits space by planes halfway between two random vectors until few vectors of a
sample are left in a leaf. The trees are fitted on at most SAMPLE vectors; every vector of
the table is then put in its leaf of each tree. A query walks all trees at once through one
priority queue, the branches it lies closest to first, until it has seen LEAVES leaves, and
its distance to every vector in them is computed exactly.

Of equal vectors only the k + 1 with the smallest ids can be among k neighbours, so no more
are indexed, and equal queries are searched once. Leaves are cut into parts of bounded size.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES = 10
SAMPLE = 50_000
LEAF_ROWS = 400
#: Leaves seen per query. Vectors without any structure need this many of some 1,900 for a
#: recall over 0.9; clustered ones would do with far fewer.
LEAVES = 120
#: Vectors that one task compares with a leaf's queries at a time, about.
PART_ROWS = 20_000


class Forest(NamedTuple):
    """All trees' inner nodes in one array; a child below 0 is the leaf of that number."""

    planes: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]

    def leaves_of(self, vectors: np.ndarray, root: int) -> np.ndarray:
        """The leaf of one tree in which each vector lies."""
        node = np.full(len(vectors), root)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.planes[at]) > self.offsets[at]
            node[inner] = self.children[at, side.astype(int)]
        return -1 - node

    def nearest_leaves(self, vector: np.ndarray, most: int) -> list[int]:
        """Up to ``most`` leaves of all trees, those on the query's side or near it first."""
        margins = (self.planes @ vector - self.offsets).tolist()
        queue = [(0.0, root) for root in self.roots]
        found: list[int] = []
        while queue and len(found) < most:
            away, node = heapq.heappop(queue)
            if node < 0:
                found.append(-1 - node)
                continue
            left, right = self.children[node].tolist()
            heapq.heappush(queue, (away + max(margins[node], 0.0) ** 2, left))
            heapq.heappush(queue, (away + min(margins[node], 0.0) ** 2, right))
        return found


def fit_forest(sample: np.ndarray, trees: int, leaf_rows: int, seed: int = 1) -> Forest:
    rng = np.random.default_rng(seed)
    planes, offsets, children, n_leaves = [], [], [], 0

    def grow(rows: np.ndarray) -> int:
        nonlocal n_leaves
        for _ in range(3 if len(rows) > leaf_rows else 0):
            a, b = sample[rng.choice(rows, 2, replace=False)].astype(np.float64)
            plane = a - b
            side = sample[rows] @ plane > (offset := plane @ (a + b) / 2)
            if 0.05 < side.mean() < 0.95:
                node = len(planes)
                planes.append(plane / np.linalg.norm(plane))
                offsets.append(offset / np.linalg.norm(plane))
                children.append([0, 0])
                children[node] = [grow(rows[~side]), grow(rows[side])]
                return node
        n_leaves += 1
        return -n_leaves

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(
        np.array(planes).reshape(-1, width), np.array(offsets), np.array(children, int).reshape(-1, 2), roots
    )


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, embedding) without vectors that are null, zero or hold a part that isn't finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select("vec_id", "embedding").where(finite & F.exists("embedding", lambda x: x != 0))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, trees: int = TREES, leaves: int = LEAVES) -> DataFrame:
    """(query_id, rank, vec_id, score): up to k nearest vectors found for each query.

    Both tables have vec_id and embedding, of one length; a vector is no neighbour of the
    query with its id. The score is the Euclidean distance; equal ones rank by vec_id.
    Vectors that ``usable`` leaves out take no part, nor do any of another length.
    """
    alike = Window.partitionBy("embedding").orderBy("vec_id")
    indexed = (
        usable(vectors).withColumn("copy", F.row_number().over(alike)).where(F.col("copy") <= k + 1).drop("copy").checkpoint()
    )
    sample = indexed.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toPandas()["embedding"]
    width = len(sample.iloc[0]) if len(sample) else 1
    same_width = F.size("embedding") == width
    indexed, asked = indexed.where(same_width), usable(queries).where(same_width)
    searched = asked.groupBy("embedding").agg(F.min("vec_id").alias("search_id")).checkpoint()
    forest = fit_forest(np.array(sample.tolist(), np.float32).reshape(-1, width), trees, LEAF_ROWS)
    parts = 1 + indexed.count() * LEAF_ROWS // (max(len(sample), 1) * PART_ROWS)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            matrix = np.array(rows["embedding"].tolist(), np.float32).reshape(len(rows), width)
            for root in forest.roots:
                yield rows.assign(leaf=forest.leaves_of(matrix, root))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = [forest.nearest_leaves(np.asarray(v, np.float64), leaves) for v in rows["embedding"]]
            yield rows.assign(leaf=found).explode("leaf").astype({"leaf": "int64"})

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"search_id": [], "vec_id": [], "score": []}, dtype="int64")
        left = left.sort_values("vec_id")
        matrix, ids = np.array(left["embedding"].tolist(), np.float64), left["vec_id"].to_numpy()
        best, scores = [], []
        for vector in right["embedding"]:
            score = np.sqrt(((matrix - np.asarray(vector, np.float64)) ** 2).sum(axis=1))
            best.append(np.argsort(score, kind="stable")[: k + 1])
            scores.append(score[best[-1]])
        return pd.DataFrame(
            {
                "search_id": np.repeat(right["search_id"].to_numpy(), len(best[0])),
                "vec_id": ids[np.concatenate(best)],
                "score": np.concatenate(scores),
            }
        )

    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))
    index = indexed.mapInPandas(place, "vec_id long, embedding array<float>, leaf long").withColumn("part", part)
    probes = searched.mapInPandas(probe, "embedding array<float>, search_id long, leaf long").withColumn(
        "part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))
    )
    candidates = (
        index.groupBy("leaf", "part")
        .cogroup(probes.groupBy("leaf", "part"))
        .applyInPandas(compare, "search_id long, vec_id long, score double")
        .distinct()
    )
    closest = Window.partitionBy("search_id").orderBy("score", "vec_id")
    best = candidates.withColumn("place", F.row_number().over(closest)).where(F.col("place") <= k + 1)
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        asked.withColumnRenamed("vec_id", "query_id")
        .join(searched, "embedding")
        .select("query_id", "search_id")
        .join(best, "search_id")
        .where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 100 = 0"), 10)
