"""Nearest vectors by inner product, through a few random projections.

Vectors are projected to a handful of dimensions by a Gaussian matrix, and a
kd-tree over the projections divides them among tasks.  A query looks at
vectors in the order of their projected distance and verifies each on the
original vectors.  The square of a projected distance is the true one times a
chi-square variable, so the search stops once a closer vector that has not
been seen would be too unlikely.

One more component makes all vectors equally long, which turns the largest
inner product into the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.tables import corpus_table, stored

#: Dimensions of the projections, and the chance of seeing a true neighbour before the search stops.
PROJECTIONS, CONFIDENCE = 8, 0.97
#: Vectors that the tree is fitted on, about, and vectors in one of its leaves.
TREE_SAMPLE, LEAF_VECTORS = 50_000, 8_192
#: Vectors verified between two stopping tests.
STEP = 256


def chi_square_quantile(p: float, degrees: int) -> float:
    """Value that a chi-square variable stays below with probability ``p`` (Wilson and Hilferty)."""
    spread = 2 / (9 * degrees)
    return degrees * (1 - spread + NormalDist().inv_cdf(p) * spread ** 0.5) ** 3


@dataclass
class ProjectionTree:
    """A random projection, and a kd-tree over it whose leaves are boxes."""

    matrix: np.ndarray
    longest: float   # squared length of the longest vector
    dims: np.ndarray
    cuts: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, leaves: int, seed: int = 0) -> ProjectionTree:
        """Split the sample at medians, each time along the widest side."""
        matrix = np.random.default_rng(seed).standard_normal((sample.shape[1] + 1, PROJECTIONS))
        depth = max(0, min(int(np.ceil(np.log2(leaves))), int(np.log2(max(1, len(sample) / 8)))))
        tree = cls(matrix, longest, np.zeros(2 ** depth - 1, int), np.zeros(2 ** depth - 1), np.empty(0), np.empty(0))
        groups, low, high = [tree.project(sample)], np.full((1, PROJECTIONS), -np.inf), np.full((1, PROJECTIONS), np.inf)
        for level in range(depth):
            following, low, high = [], np.repeat(low, 2, 0), np.repeat(high, 2, 0)
            for k, points in enumerate(groups):
                dim = int(np.argmax(np.ptp(points, 0))) if len(points) else 0
                cut = float(np.median(points[:, dim])) if len(points) else 0.0
                tree.dims[2 ** level - 1 + k], tree.cuts[2 ** level - 1 + k] = dim, cut
                high[2 * k, dim] = low[2 * k + 1, dim] = cut
                following += [points[points[:, dim] <= cut], points[points[:, dim] > cut]]
            groups = following
        tree.low, tree.high = low, high
        return tree

    def project(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """Projections; stored vectors get the component that evens out lengths, queries a zero."""
        extra = 0.0 if query else np.sqrt(np.maximum(0.0, self.longest - (vectors ** 2).sum(1)))
        return vectors @ self.matrix[:-1] + np.multiply.outer(np.broadcast_to(extra, len(vectors)), self.matrix[-1])

    def leaf(self, points: np.ndarray) -> np.ndarray:
        node, levels = np.zeros(len(points), int), len(self.low).bit_length() - 1
        for level in range(levels):
            at = 2 ** level - 1 + node
            node = 2 * node + (points[np.arange(len(points)), self.dims[at]] > self.cuts[at])
        return node

    def reachable(self, point: np.ndarray, squared_radius: float) -> np.ndarray:
        """Leaves whose boxes come within the radius of a projected query."""
        gap = np.maximum(0.0, np.maximum(self.low - point, point - self.high))
        return np.flatnonzero((gap ** 2).sum(1) <= squared_radius)


class _Leaf:
    """The vectors of a leaf, searched one query at a time."""

    def __init__(self, tree: ProjectionTree, ids: np.ndarray, vectors: np.ndarray):
        order = np.unique(ids, return_index=True)[1]  # repeated rows count once
        self.tree, self.ids, self.vectors = tree, ids[order], vectors[order]
        self.points = tree.project(self.vectors)
        self.reach = chi_square_quantile(CONFIDENCE, PROJECTIONS)

    def search(self, own: int, query: np.ndarray, k: int, floor: float) -> tuple[np.ndarray, np.ndarray]:
        """The best ``k`` ids and scores, none below ``floor``, which another leaf has reached ``k`` times."""
        far = ((self.points - self.tree.project(query[None], True)) ** 2).sum(1)
        length = float(query @ query) + self.tree.longest
        limit = lambda score: self.reach * max(0.0, length - 2 * score)
        order = np.flatnonzero(far <= limit(floor)) if np.isfinite(floor) else np.arange(len(far))
        order = order[np.argsort(far[order])]
        ids, scores = np.zeros(0, np.int64), np.zeros(0)
        for at in range(0, len(order), STEP):
            if len(ids) == k and far[order[at]] > limit(scores[-1]):
                break
            some = order[at:at + STEP]
            found = (self.vectors[some] * query).sum(1)
            keep = (found >= floor) & (self.ids[some] != own)
            ids, scores = np.concatenate([ids, self.ids[some][keep]]), np.concatenate([scores, found[keep]])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        return ids, scores


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


def _search(vectors: DataFrame, queries: DataFrame, tree, k: int) -> DataFrame:
    """Search each query in its leaf: ``(query_id, vec_id, score)``.

    A leaf's vectors come before its queries, which then pass by in batches,
    so a task holds one leaf at a time.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held, leaf = None, [], None
        for batch in batches:
            leaves, floors, ids, table = np.asarray(batch.column(0)), np.asarray(batch.column(1)), np.asarray(batch.column(2)), _matrix(batch.column(3))
            found = []
            for number in np.unique(leaves):
                here = leaves == number
                if number != at:
                    at, held, leaf = number, [], None
                stored_ones, asked = here & np.isnan(floors), np.flatnonzero(here & ~np.isnan(floors))
                if stored_ones.any():
                    held.append((ids[stored_ones], table[stored_ones]))
                if len(asked) and held:
                    leaf = leaf or _Leaf(tree.value, *(np.concatenate(x) for x in zip(*held)))
                    found += [(ids[i], *leaf.search(ids[i], table[i], k, floors[i])) for i in asked]
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]), pa.int64()),
                     pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))], ["query_id", "vec_id", "score"])

    both = vectors.select("leaf", F.lit(float("nan")).alias("floor"), "id", "vector").union(queries.select("leaf", "floor", "id", "vector"))
    return both.repartition("leaf").sortWithinPartitions("leaf", F.isnan("floor").desc()).mapInArrow(search, "query_id long, vec_id long, score double")


def _route(tree, home: bool):
    """Leaves for vectors and first searches (``home``), or all other leaves that a query must still see."""
    reach = chi_square_quantile(CONFIDENCE, PROJECTIONS)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table, floors = _matrix(batch.column(2)), np.asarray(batch.column(1))
            asked = ~np.isnan(floors)
            points = np.where(asked[:, None], tree.value.project(table, True), tree.value.project(table))
            own = tree.value.leaf(points)
            if home:
                row, leaf = np.arange(len(own)), own
            else:
                radius = reach * np.maximum(0.0, (table ** 2).sum(1) + tree.value.longest - 2 * floors)
                near = [n[n != o] for n, o in zip(map(tree.value.reachable, points, radius), own)]
                row, leaf = np.repeat(np.arange(len(own)), list(map(len, near))), np.concatenate(near)
            taken = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays([pa.array(leaf, pa.int32()), *taken.columns], ["leaf", "id", "floor", "vector"])

    return route


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest other vectors of each query: ``(query_id, rank, vec_id, score)``.

    ``is_query`` is a condition on the table's columns.  The score is the
    inner product in double precision; equal scores go by smaller id.
    Vectors that are null, zero, of another length than most, or hold a null
    or non-finite component take no part.  Of equal vectors, only those with
    the ``k + 1`` smallest ids can be among a query's nearest, so the others
    are asked about but not stored.  Repeated rows count once.
    """
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), is_query.alias("asks"))
    rows = rows.where("id is not null and vector is not null").where(fine)
    sizes = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")).collect()
    spark = vectors.sparkSession
    if not sizes:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, n, longest = max(sizes, key=lambda r: (r["n"], r["size"]))
    rows = rows.where(F.size("vector") == size)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) <= 1_000_000 * TREE_SAMPLE // n).select("vector").toArrow()["vector"].combine_chunks()
    sample = _matrix(sample) if len(sample) else np.zeros((1, size))
    tree = spark.sparkContext.broadcast(ProjectionTree.fit(sample, longest, -(-n // LEAF_VECTORS)))

    place = "leaf int, id long, floor double, vector array<double>"
    first = F.dense_rank().over(Window.partitionBy("vector").orderBy("id"))
    kept = rows.withColumn("nth", first).where(F.col("nth") <= k + 1)
    kept = stored(kept.select("id", F.lit(float("nan")).alias("floor"), "vector").mapInArrow(_route(tree, True), place), "vectors")
    asked = rows.where("asks").select("id", F.lit(float("-inf")).alias("floor"), "vector").dropDuplicates(["id"])
    found = stored(_search(kept, asked.mapInArrow(_route(tree, True), place), tree, k), "neighbours")
    floors = found.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    asked = asked.drop("floor").join(floors, F.col("id") == F.col("query_id"), "left").select(
        "id", F.when(F.col("n") >= k, F.col("least")).otherwise(float("-inf")).alias("floor"), "vector")
    found = found.union(_search(kept, asked.mapInArrow(_route(tree, False), place), tree, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    return nearest_neighbours(corpus_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
