"""Blocks of vectors, and the best matches of queries over all blocks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.storage import map_batches, store

BLOCK_SCHEMA = "slot int, width int, ids binary, vectors binary, floors binary"
#: Most slots that blocks are dealt over. Each gets all queries, so what is sent grows with the queries alone.
MOST_SLOTS = 256
#: Query ids, query vectors and the least scores of use: to (query row, candidate id, score) of the matches in one block.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: Ids and vectors of a block, to the search of that block. What it needs is prepared once for all queries.
Prepare = Callable[[np.ndarray, np.ndarray], Search]


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of the rows whose vector is complete, finite and not empty."""
    values = F.col("embedding").cast("array<double>")
    bad = F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return table.select(F.col("vec_id").cast("long"), values.alias("embedding")).where((F.size("embedding") > 0) & ~bad)


def check_products(a: np.ndarray, b: np.ndarray) -> None:
    """Raise an error if an inner product of whole-number rows is beyond 64 bits."""
    longest = [np.sqrt((side.astype(float) ** 2).sum(axis=1)).max(initial=0) for side in (a, b)]
    if longest[0] * longest[1] >= 2.0**62 and np.abs(a.astype(float) @ b.T.astype(float)).max() >= 2.0**63 * (1 - 1e-9):
        raise ValueError("An inner product is too large for 64 bits: scale the vectors down")


def to_blocks(vectors: DataFrame, rows: int, change: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Pack vectors into matrices of about ``rows`` rows, so that one row holds a block.

    Each block is sorted from the longest vector down. ``change`` is applied to
    each matrix. Queries may have a column ``floor``, a score that their best
    matches are known to reach. Vectors of different widths go to different blocks, since they
    have no product.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None  # a partition is a block or two
        if table is None or not table.num_rows:
            return
        lists = table["embedding"].combine_chunks()
        ids, widths = table["vec_id"].to_numpy(), lists.value_lengths().to_numpy()
        starts, floors = lists.offsets.to_numpy()[:-1], table["floor"].to_numpy()
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            matrix = lists.values.to_numpy()[starts[chosen][:, None] + np.arange(width)].astype(float)
            matrix = change(matrix) if change else matrix
            lengths = np.sqrt((matrix**2).sum(axis=1))
            order = np.argsort(-lengths, kind="stable")
            for at in range(0, len(order), rows):
                part = order[at : at + rows]
                row = [[TaskContext.get().partitionId()], [int(width)], [ids[chosen[part]].astype("<i8").tobytes()], [matrix[part].tobytes()], [floors[chosen[part]].tobytes()]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(row, (pa.int32(), pa.int32(), *[pa.binary()] * 3), strict=True)],
                    names=["slot", "width", "ids", "vectors", "floors"],
                )

    if "floor" not in vectors.columns:
        vectors = vectors.withColumn("floor", F.lit(float("-inf")))
    parts = max(1, -(-vectors.count() // rows))
    return store(map_batches(vectors.repartition(parts, "vec_id"), pack, BLOCK_SCHEMA), "vector-blocks")


def pair_blocks(dealt: DataFrame, sent: DataFrame, slots: int) -> DataFrame:
    """Every row of ``dealt`` beside every row of ``sent``; both are tables of blocks.

    The rows of ``dealt`` share ``slots`` slots, or :data:`MOST_SLOTS` if those
    are fewer. A copy of ``sent`` goes to each slot. The copies are merged with
    the slots' own rows and never broadcast: together they are far larger than the table they come from.
    """
    slots = min(slots, MOST_SLOTS)
    own = dealt.withColumn("slot", F.col("slot") % slots)
    copies = sent.withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))))
    return own.repartition(slots, "slot").join(copies.repartition(slots, "slot").hint("merge"), "slot")


def search_blocks(queries: DataFrame, candidates: DataFrame, prepare: Prepare, score: str = "double") -> DataFrame:
    """Search every candidate block for every query block of its width; a query never meets itself.

    Both sides are tables of blocks. Query blocks go to every slot, a slot being
    a task with its own candidate blocks, so each pair is met once.
    """
    slots = (candidates.agg(F.max("slot")).first()[0] or 0) + 1
    sent = queries.select(*(F.col(c).alias(f"query_{c}") for c in ("width", "ids", "vectors", "floors")))
    pairs = pair_blocks(candidates, sent, slots).where("query_width = width")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, search = None, None
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at] for name in batch.schema.names}
                width, ids = row["width"].as_py(), np.frombuffer(row["ids"].as_buffer(), "<i8")
                if block is None or not np.array_equal(block, ids):
                    block, search = ids.copy(), prepare(ids.copy(), np.frombuffer(row["vectors"].as_buffer()).reshape(-1, width).copy())
                query_ids = np.frombuffer(row["query_ids"].as_buffer(), "<i8")
                query_vectors, floors = (np.frombuffer(row[c].as_buffer()) for c in ("query_vectors", "query_floors"))
                rows, found, scores = search(query_ids, query_vectors.reshape(-1, width), floors)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(query_ids[rows]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"]
                )

    used = pairs.select("width", "query_ids", "query_vectors", "query_floors", "ids", "vectors")
    return map_batches(used, match, f"query_id long, vec_id long, score {score}")


def best_rows(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, -k)[-k]
        chosen = np.flatnonzero(scores >= least)
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))][:k]


def best_matches(matches: DataFrame, k: int) -> DataFrame:
    """The ``k`` best matches of each query: ``query_id``, ``rank``, ``vec_id``, ``score``."""
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
