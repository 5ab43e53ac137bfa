"""Exact top-k inner products over vectors grouped by length."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import read_table
from panelkit.llm.vectors import Prepare, Search, best_matches, best_rows, check_products, search_blocks, to_blocks, usable_vectors

BLOCK_ROWS, BUCKET_ROWS = 4_096, 2_048
#: From this cosine on, one coordinate rules out more candidates than a product of the whole bucket is worth.
COORDINATE_FROM = 0.9
#: Whole numbers below this are exact in double precision.
EXACT_BELOW = 2.0**53


def products(queries: np.ndarray, vectors: np.ndarray, whole: bool) -> np.ndarray:
    """Inner products of all rows; those of ``whole`` numbers are exact and given as such."""
    if not whole:
        return queries @ vectors.T
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * queries.shape[1] < EXACT_BELOW:
        return (queries @ vectors.T).astype(np.int64)
    check_products(queries, vectors)
    return queries.astype(np.int64) @ vectors.astype(np.int64).T


def near_on_axis(query: np.ndarray, bucket: np.ndarray, lengths: np.ndarray, cosine: float) -> np.ndarray:
    """Rows of ``bucket`` that can reach ``cosine``, judged by the query's largest coordinate.

    A vector within an angle of the query is within that angle of the query's
    own angle to any axis.
    """
    axis = int(np.abs(query).argmax())
    angle = np.arccos(min(1.0, cosine)) + 1e-6
    own = np.arccos(np.clip(query[axis] / np.sqrt(query @ query), -1, 1))
    shares = bucket[:, axis] / np.maximum(lengths, 1e-300)
    return np.flatnonzero((shares >= np.cos(min(np.pi, own + angle)) - 1e-9) & (shares <= np.cos(max(0.0, own - angle)) + 1e-9))


def best_by_buckets(k: int, whole: bool = False) -> Prepare:
    """A search of one block, whose vectors come from the longest down, bucket by bucket.

    The k-th score of a query so far, over the longest length in a bucket, is the
    cosine a vector there must reach. Above 1 the bucket is too short and is
    skipped; a high cosine selects by one coordinate; what is left is verified
    by its products.
    """

    def prepare(ids: np.ndarray, vectors: np.ndarray) -> Search:
        lengths = np.sqrt((vectors**2).sum(axis=1))
        return lambda query_ids, queries, floors: search(query_ids, queries, floors.copy(), ids, vectors, lengths)

    def search(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray):
        own = np.sqrt((queries**2).sum(axis=1))
        found = [(np.empty(0, np.int64), np.empty(0, np.int64 if whole else float))] * len(queries)

        def offer(row: int, new_ids: np.ndarray, scores: np.ndarray) -> None:
            fit = (scores >= floors[row]) & (new_ids != query_ids[row])
            if fit.any():
                old_ids, old_scores = found[row]
                new_ids, scores = np.append(old_ids, new_ids[fit]), np.append(old_scores, scores[fit])
                best = best_rows(new_ids, scores, k)
                found[row] = new_ids[best], scores[best]
                if len(best) == k:
                    floors[row] = scores[best[-1]]

        for at in range(0, len(ids), BUCKET_ROWS):
            bucket, part = vectors[at : at + BUCKET_ROWS], slice(at, at + BUCKET_ROWS)
            reach = np.maximum(own * lengths[at], 1e-300) * (1 + 1e-12)
            cosines = np.where(floors > 0, floors / reach, -1)
            for row in np.flatnonzero((cosines >= COORDINATE_FROM) & (cosines <= 1)):
                left = near_on_axis(queries[row], bucket, lengths[part], cosines[row])
                offer(row, ids[part][left], products(queries[row : row + 1], bucket[left], whole)[0])
            broad = np.flatnonzero(cosines < COORDINATE_FROM)
            for some in np.array_split(broad, max(1, len(broad) // 512)):
                scores = products(queries[some], bucket, whole)
                for place in np.flatnonzero((scores >= floors[some, None]).any(axis=1)):
                    offer(some[place], ids[part], scores[place])
        rows = np.repeat(np.arange(len(queries)), [len(f[0]) for f in found])
        return rows, *(np.concatenate([f[side] for f in found] or [np.empty(0)]) for side in (0, 1))

    return prepare


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, k: int, change: Callable[[np.ndarray], np.ndarray] | None = None, whole: bool = False
) -> DataFrame:
    """The ``k`` candidates with the largest inner product for each query, ties to smaller ``vec_id``.

    Both tables have ``vec_id`` and ``embedding``; ``change`` is applied to
    the vectors first; if it makes them ``whole`` numbers, so are the scores, and
    exact. A query does not match its own id. Empty, incomplete or
    non-finite vectors take no part; zero vectors do. Vectors of different widths never match.
    """
    blocks = (to_blocks(usable_vectors(side), BLOCK_ROWS, change) for side in (queries, candidates))
    return best_matches(search_blocks(*blocks, best_by_buckets(k, whole), "long" if whole else "double"), k)


def to_levels(vectors: np.ndarray) -> np.ndarray:
    """Components as whole steps of 1/256."""
    return np.floor(256 * vectors)


def exact_embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five best matches, by whole-number inner product, of every fiftieth vector among all others."""
    table = read_table(spark, base_dir, "embeddings")
    return exact_top_k(table.where(F.col("vec_id") % 50 == 0), table, 5, to_levels, whole=True)
