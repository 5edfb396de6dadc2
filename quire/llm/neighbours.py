"""Approximate nearest neighbours by cosine, searched in few dimensions.

Vectors are scaled to length one and projected on a few Gaussian directions.
There, squared distances divided by the true ones follow a chi-square
distribution. A kd-tree over the projections gives a query's projected
neighbours in growing distance; each is verified with the original vectors.
The search stops once, by that distribution, a vector nearer than the k found
so far would almost surely have been met already.

Vectors are dealt by id over shards of bounded size, each with a tree of its
own, and queries come in blocks; every query meets every shard, and the best of
all shards count. Equal vectors are one point of a tree with several ids, so a
vector that fills a third of the table costs no more than any other.
"""

from __future__ import annotations

from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quire.llm.tables import stored, table

DIRECTIONS = 8
LEAF = 64
SHARD_ROWS = 8192
BLOCK_QUERIES = 4096
#: Certainty, by the chi-square test, at which a search stops.
CERTAIN = 0.98


def below(x: np.ndarray | float) -> np.ndarray | float:
    """The chi-square distribution function for ``DIRECTIONS`` (an even number of) degrees of freedom."""
    half = np.minimum(x, 1e4) / 2
    return 1 - np.exp(-half) * sum(half**i / factorial(i) for i in range(DIRECTIONS // 2))


def leaves_of(points: np.ndarray) -> list[np.ndarray]:
    """The leaves of a kd-tree: halves along the widest side until few points are left."""
    todo, leaves = [np.arange(len(points))], []
    while todo:
        own = todo.pop()
        if len(own) <= LEAF:
            leaves.append(own)
            continue
        side = np.ptp(points[own], axis=0).argmax()
        own = own[np.argpartition(points[own, side], len(own) // 2)]
        todo += [own[: len(own) // 2], own[len(own) // 2 :]]
    return leaves


def search(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """(query, id, cosine) of the k nearest that a shard has for each query."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    _, first, point = np.unique(vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel(), return_index=True, return_inverse=True)
    by_point = np.argsort(point, kind="stable")
    cuts = np.append(np.searchsorted(point[by_point], np.arange(len(first))), len(ids))
    vectors = vectors[first]
    lengths = np.sqrt((vectors * vectors).sum(axis=1))
    directions = np.random.default_rng(vectors.shape[1]).standard_normal((vectors.shape[1], DIRECTIONS))
    flat = (vectors / lengths[:, None]) @ directions
    leaves = leaves_of(flat)
    low, high = np.array([flat[x].min(axis=0) for x in leaves]), np.array([flat[x].max(axis=0) for x in leaves])
    out = []
    for own, query in zip(query_ids.tolist(), queries, strict=True):
        size = np.sqrt((query * query).sum())
        at = query / size @ directions
        away = (np.maximum(0, np.maximum(low - at, at - high)) ** 2).sum(axis=1)
        found: list[tuple[float, int]] = []  # minus the cosine, and the id
        for leaf in np.argsort(away).tolist():
            if len(found) == k:
                far = 2 + 2 * found[-1][0]  # squared distance of unit vectors
                if away[leaf] > 0 and (far <= 1e-12 or below(away[leaf] / far) >= CERTAIN):
                    break
            members = leaves[leaf]
            scores = (vectors[members] * query).sum(axis=1) / (lengths[members] * size)
            least = -found[-1][0] if len(found) == k else -np.inf
            for i in np.flatnonzero(scores >= least).tolist():
                a, b = cuts[members[i]], cuts[members[i] + 1]
                same = ids[by_point[a : min(b, a + k + 1)]].tolist()  # the smallest, and one more for the query itself
                found += [(-float(scores[i]), x) for x in same if x != own]
            found = sorted(found)[:k]
        out += [(own, x, -score) for score, x in found]
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k nearest found for each row where ``is_query`` holds, itself left out.

    Ids are whole numbers. Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without an id; vectors are
    compared with those of the same length only. Ties go to the smaller id.
    """
    numbers = F.col(f"`{vector}`").cast("array<double>")
    size = F.aggregate(numbers, F.lit(0.0), lambda a, x: a + x * x)
    usable = stored(
        vectors.select(F.col(f"`{id}`").cast("long").alias("id"), numbers.alias("vector"), size.alias("size"), is_query.alias("asks"))
        .where("id is not null and size > 0 and size < double('infinity')").select("id", "vector", "asks", F.size("vector").alias("length")),
        "vectors",
    )
    rows, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    shards, blocks = -(-rows // SHARD_ROWS) or 1, -(-asked // BLOCK_QUERIES) or 1
    dealt = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = usable.select("id", "vector", "length", dealt(shards, 1).alias("shard"), every(blocks).alias("block"))
    queries = usable.where("asks").select("id", "vector", "length", dealt(blocks, 2).alias("block"), every(shards).alias("shard"))

    def meet(points: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = search(points["id"].to_numpy(), np.stack(points["vector"]), asking["id"].to_numpy(), np.stack(asking["vector"]), k) if len(points) and len(asking) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["length", "shard", "block"]
    found = held.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(meet, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbour_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, searched among all."""
    return nearest(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
