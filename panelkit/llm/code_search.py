"""Approximate nearest neighbours by multi-index hashing of learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.storage import map_batches, read_table, store
from panelkit.llm.vectors import Prepare, Search, best_matches, best_rows, search_blocks, to_blocks, usable_vectors

BLOCK_ROWS = 4_096
#: XOR patterns of a byte, from none to all bits changed, and where each number of bits ends.
PATTERNS = np.array(sorted(range(256), key=lambda x: (x.bit_count(), x)), np.uint8)
PATTERNS_WITHIN = np.cumsum(np.bincount([x.bit_count() for x in range(256)]))


def lift(vectors: np.ndarray) -> np.ndarray:
    """Vectors scaled to the longest, with one more component that gives all of them length 1.

    Their angle to a query, which gets a zero there, then orders them by inner product.
    """
    lengths = np.sqrt((vectors**2).sum(axis=1))
    scaled = lengths / max(lengths.max(initial=0), 1e-300)
    return np.column_stack([vectors / max(lengths.max(initial=0), 1e-300), np.sqrt(np.maximum(0, 1 - scaled**2))])


def learn_rotations(sample: np.ndarray, codes: int, rounds: int = 20, seed: int = 7) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotations whose signs keep the most of the sampled vectors.

    Each of the ``codes`` rotations starts at random and is fitted in turns:
    take the signs, then the rotation that brings the vectors nearest to them.
    One rotation gives a bit per component, so narrow vectors need more of them.
    """
    centre, random = sample.mean(axis=0), np.random.default_rng(seed)
    centred, fitted = sample - centre, []
    for _ in range(codes):
        rotation = np.linalg.qr(random.normal(size=(sample.shape[1],) * 2))[0]
        for _ in range(rounds):
            left, _, right = np.linalg.svd(centred.T @ np.where(centred @ rotation > 0, 1.0, -1.0))
            rotation = left @ right
        fitted.append(rotation)
    return centre, np.hstack(fitted)


def nearest_by_codes(k: int, fitted: dict[int, tuple[np.ndarray, np.ndarray]], least: int, share: float) -> Prepare:
    """A search of one block through an index of every byte of its codes.

    If two codes of m bytes differ in fewer than m * (r + 1) bits, some byte
    differs in r bits at most. So probing each byte's index up to r changed bits
    retrieves every code within that radius. r grows until the radius holds
    ``least`` codes or the ``share`` of the block; those are ranked by the product of
    the vectors themselves. ``fitted`` has a centre and rotations for each width of vectors; blocks of
    other widths are too rare for codes and ranked whole.
    """

    def prepare(ids: np.ndarray, vectors: np.ndarray) -> Search:
        if vectors.shape[1] not in fitted:
            return lambda query_ids, queries, floors: rank_all(query_ids, queries, ids, vectors)
        centre, rotations = fitted[vectors.shape[1]]
        codes = np.packbits((lift(vectors) - centre) @ rotations > 0, axis=1)
        n, tables = codes.shape
        lists = np.argsort(codes, axis=0, kind="stable").T.ravel()
        keys = (codes + 256 * np.arange(tables)).T.ravel()
        ends = np.cumsum(np.bincount(keys, minlength=256 * tables))
        starts = ends - np.bincount(keys, minlength=256 * tables)
        index = codes, lists, starts, ends

        def search_index(query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray):
            unit = np.column_stack([queries / np.sqrt((queries**2).sum(axis=1, keepdims=True)), np.zeros(len(queries))])
            return search(query_ids, queries, floors, np.packbits((unit - centre) @ rotations > 0, axis=1), ids, vectors, *index)

        return search_index

    def rank_all(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray):
        best = []
        for own, scores in zip(query_ids, queries @ vectors.T, strict=True):
            others = np.flatnonzero(ids != own)
            best.append(others[best_rows(ids[others], scores[others], k)])
        rows, found = np.repeat(np.arange(len(best)), list(map(len, best))), np.concatenate(best)
        return rows, ids[found], (queries[rows] * vectors[found]).sum(axis=1)

    def search(
        query_ids: np.ndarray, queries: np.ndarray, floors: np.ndarray, query_codes: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
        codes: np.ndarray, lists: np.ndarray, starts: np.ndarray, ends: np.ndarray,
    ):
        n, tables = codes.shape
        wanted, changed = min(n, max(least, int(share * n)) + 1), 0
        rows, found, scores = [], [], []
        for row, code in enumerate(query_codes):
            while True:
                probes = ((code ^ PATTERNS[: PATTERNS_WITHIN[changed], None]) + 256 * np.arange(tables)).ravel()
                met = np.zeros(n, bool)
                sizes = ends[probes] - starts[probes]
                met[lists[np.repeat(starts[probes] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]] = True
                near = np.flatnonzero(met)
                distances = np.bitwise_count(codes[near] ^ code).sum(axis=1, dtype=np.int64)
                complete = distances < tables * (changed + 1)
                if changed == 8 or complete.sum() >= wanted:
                    break
                changed += 1
            radius = np.partition(distances, wanted - 1)[wanted - 1]
            near = near[distances <= radius]
            near = near[ids[near] != query_ids[row]]
            products = vectors[near] @ queries[row]
            near, products = near[products >= floors[row]], products[products >= floors[row]]
            best = best_rows(ids[near], products, k)
            rows.append(np.full(len(best), row))
            found.append(ids[near][best])
            scores.append(products[best])
        return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)

    return prepare


def without_spare_copies(vectors: DataFrame, k: int) -> DataFrame:
    """Of equal vectors, the ``k`` + 1 with the smallest ids: no other can be among the ``k`` best of any query."""
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    return vectors.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")


def near_vectors(
    queries: DataFrame, candidates: DataFrame, k: int, codes: int = 2, fit_rows: int = 10_000, least: int = 500, share: float = 0.08
) -> DataFrame:
    """About the ``k`` candidates with the largest inner product for each query, nearest first.

    The rotations are learned from about ``fit_rows`` candidates, drawn by the
    hash of their ids; every candidate is indexed, but for copies that cannot be a result. Tables have ``vec_id`` and
    ``embedding``; vectors of different widths never match. A query does not match its own id;
    empty, incomplete, non-finite and zero vectors take no part.
    """
    queries, candidates = (
        usable_vectors(side).where(F.exists("embedding", lambda x: x != 0)) for side in (queries, candidates)
    )
    candidates = store(without_spare_copies(candidates, k), "near-candidates")
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) * F.lit(candidates.count()) / (1 << 20)
    sample = candidates.where(draw < fit_rows).toPandas()
    widths = sample["embedding"].map(len)
    groups = {width: (own["vec_id"].to_numpy(), np.stack(own["embedding"])) for width, own in sample.groupby(widths)}
    fitted = {width: learn_rotations(lift(vectors), codes) for width, (_, vectors) in groups.items() if len(vectors) > width}
    search = nearest_by_codes(k, fitted, least, share)

    def search_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = {width: search(*group) for width, group in groups.items()}
        for batch in batches:
            for width, ids, vectors in zip(*(batch.column(c).to_pylist() for c in ("width", "ids", "vectors")), strict=True):
                if width in indexes:
                    query_ids = np.frombuffer(ids, "<i8")
                    rows, found, scores = indexes[width](query_ids, np.frombuffer(vectors).reshape(-1, width), np.full(len(query_ids), -np.inf))
                    yield pa.RecordBatch.from_arrays([pa.array(query_ids[rows]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    # What the index finds in the sample bounds what other blocks need to report.
    first = store(map_batches(to_blocks(queries, BLOCK_ROWS), search_sample, "query_id long, vec_id long, score double"), "near-sampled")
    floors = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("floor"))
    bounded = queries.join(floors, F.col("vec_id") == F.col("query_id"), "left").select("vec_id", "embedding", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"))
    found = search_blocks(to_blocks(bounded, BLOCK_ROWS), to_blocks(candidates, BLOCK_ROWS), search)
    return best_matches(first.unionByName(found).dropDuplicates(["query_id", "vec_id"]), k)


def near_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Twenty near vectors of every twentieth vector among all others."""
    table = read_table(spark, base_dir, "embeddings")
    return near_vectors(table.where(F.col("vec_id") % 20 == 0), table, 20)
