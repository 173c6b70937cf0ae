"""Exact top-k search by inner product, with block-at-a-time pruning.

A vector is a document whose terms are its components, scaled to integers.
Candidates lie in blocks, each with its forward index (the vectors) and the
largest and smallest weight of every term.  The sum of what a query can gain
from each term bounds its scores in a block; blocks are taken by falling bound
until it drops below the query's kth best score.

Queries and candidates meet in cells of bounded size, a group of queries with
a group of blocks; the best of each cell are merged.

Vectors that are null, empty, or hold null or non-finite components take no
part.  Shorter vectors count as padded with zeros.  Of several queries with one
id the first by value is taken, and no row with the query's own id is returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postlytics.llm.common import cut, read_table

SCALE = 1024
BLOCK = 256  # vectors
CELL = 8192  # candidates, and queries


def quantize(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and integer ``weights`` of all usable vectors."""
    usable = F.size("embedding") > 0
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return vectors.where("vec_id is not null").where(usable & finite).select("vec_id", scaled.alias("weights"))


def _matrix(weights: pd.Series, terms: int) -> np.ndarray:
    out = np.zeros((len(weights), terms), np.int64)
    for row, own in zip(out, weights, strict=True):
        row[: len(own)] = own
    return out


def search_cell(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> Iterator[tuple[int, int, int]]:
    """(query, vector, score) of each query's ``k`` best candidates; ties to the smaller vector id."""
    # Vectors with the same leading term lie together, which makes the bounds tight.
    lead = np.abs(vectors).argmax(axis=1)
    order = np.lexsort((ids, np.take_along_axis(vectors, lead[:, None], 1)[:, 0], lead))
    ids, vectors = ids[order], vectors[order]
    starts = np.arange(0, len(ids), BLOCK)
    most, least = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ most.T + np.minimum(queries, 0) @ least.T
    exact = vectors
    if np.abs(queries).max(initial=0) * float(np.abs(vectors).max(initial=0)) * vectors.shape[1] < 2**53:
        queries, exact = queries.astype(float), vectors.astype(float)  # exact in this range, and much faster
    for query_id, query, bound in zip(query_ids, queries, bounds, strict=True):
        best_ids, best = np.empty(0, np.int64), np.empty(0, np.int64)
        for b in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[b] < best[-1]:
                break
            span = slice(starts[b], starts[b] + BLOCK)
            scores = (exact[span] @ query).astype(np.int64)
            near = (ids[span] != query_id) & ((scores >= best[-1]) if len(best) == k else True)
            found_ids, found = np.append(best_ids, ids[span][near]), np.append(best, scores[near])
            top = np.lexsort((found_ids, -found))[:k]
            best_ids, best = found_ids[top], found[top]
        yield from ((query_id, i, s) for i, s in zip(best_ids, best, strict=True))


def nearest(queries: DataFrame, candidates: DataFrame, k: int = 10) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of each query's ``k`` best candidates (both from ``quantize``)."""
    queries = queries.groupBy("vec_id").agg(F.min("weights").alias("weights"))
    size = candidates.agg(F.count("*"), F.max(F.size("weights"))).first()
    terms = max(size[1] or 0, queries.agg(F.max(F.size("weights"))).first()[0] or 0)
    parts, groups = 1 + size[0] // CELL, 1 + queries.count() // CELL
    to_parts, to_groups = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (parts, groups))
    asked = queries.select(F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("group"), to_parts.alias("part"), "vec_id", "weights")
    held = candidates.select(to_groups.alias("group"), F.pmod(F.xxhash64("vec_id", "weights"), F.lit(parts)).cast("int").alias("part"), "vec_id", "weights")

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            cell = (left["vec_id"].to_numpy(), _matrix(left["weights"], terms), right["vec_id"].to_numpy(), _matrix(right["weights"], terms))
            found = list(search_cell(*cell, k))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["group", "part"]
    best = asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches, among all vectors, of every vector whose id is divisible by 100."""
    vectors = cut(quantize(read_table(spark, base, "embeddings")))
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
