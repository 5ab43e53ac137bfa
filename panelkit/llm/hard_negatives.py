"""Hard negatives: rows of other labels that score nearly as high as an anchor's own positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.storage import map_batches, store
from panelkit.llm.vectors import best_rows, check_products, pair_blocks

#: Rows of a tile, about.
TILE_ROWS = 1_024
#: Matrices with a side no longer than this are multiplied directly.
LEAF = 16
TILE_SCHEMA = "slot int, width int, ids binary, labels binary, levels binary, positives binary"
#: One anchor's id, label and positives, with ids, labels and scores of a candidate tile: to rows of the result.
Pick = Callable[[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[int, ...]]]


def strassen(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Product of whole-number matrices whose sides divide by 2 ** ``depth``, with seven products of quarters instead of eight."""
    if not depth:
        return a @ b
    rows, inner, columns = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    (a11, a12), (a21, a22) = (np.split(half, [inner], axis=1) for half in np.split(a, [rows]))
    (b11, b12), (b21, b22) = (np.split(half, [columns], axis=1) for half in np.split(b, [inner]))
    whole = strassen(a11 + a22, b11 + b22, depth - 1)
    low_left = strassen(a21 + a22, b11, depth - 1)
    top_right = strassen(a11, b12 - b22, depth - 1)
    low_right = strassen(a22, b21 - b11, depth - 1)
    right = strassen(a11 + a12, b22, depth - 1)
    first = strassen(a21 - a11, b11 + b12, depth - 1)
    second = strassen(a12 - a22, b21 + b22, depth - 1)
    return np.block([[whole + low_right - right + second, top_right + right], [low_left + low_right, whole - low_left + top_right + first]])


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two int64 matrices, exact.

    Both are padded with zeros until they can be halved often enough. Sums
    that overflow on the way cancel out again, so only results beyond 64 bits
    are lost; those raise an error.
    """
    check_products(a, b)
    depth = (min(*a.shape, len(b)) // LEAF).bit_length()
    padded = (np.pad(side, [(0, -n % (1 << depth)) for n in side.shape]) for side in (a, b.T))
    return strassen(*padded, depth)[: len(a), : len(b)]


def to_tiles(rows: DataFrame, slots: int) -> DataFrame:
    """Pack rows (``vec_id``, ``label``, ``levels`` and the flat list ``positives``) into matrices, dealt over ``slots``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None  # a partition is a tile or two
        if table is None or not table.num_rows:
            return
        lists = table["levels"].combine_chunks()
        widths, starts, levels = lists.value_lengths().to_numpy(), lists.offsets.to_numpy()[:-1], lists.values.to_numpy()
        ids, labels = (table[c].to_numpy().astype(np.int64) for c in ("vec_id", "label"))
        positives = table["positives"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        for width in np.unique(widths):
            chosen = np.flatnonzero(widths == width)
            for some in np.array_split(chosen, -(-len(chosen) // TILE_ROWS)):
                parts = ids[some], labels[some], levels[starts[some][:, None] + np.arange(width)], positives[some]
                row = [TaskContext.get().partitionId(), int(width), *(part.astype("<i8").tobytes() for part in parts)]
                kinds = [pa.int32(), pa.int32(), *[pa.binary()] * 4]
                names = ["slot", "width", "ids", "labels", "levels", "positives"]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds, strict=True)], names=names)

    return store(map_batches(rows.repartition(slots, "vec_id"), pack, TILE_SCHEMA), "negative-tiles")


def match_tiles(anchors: DataFrame, tiles: DataFrame, slots: int, pick: Pick, names: list[str]) -> DataFrame:
    """Multiply every anchor tile with every tile of its width, and ``pick`` from each anchor's scores.

    Anchor tiles go to every slot; each slot is a task with its own tiles.
    """
    sent = anchors.select(*(F.col(c).alias(f"own_{c}") for c in anchors.columns if c != "slot"))
    pairs = pair_blocks(tiles, sent, slots).where("own_width = width")

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                cells = {c: np.frombuffer(batch.column(c)[at].as_buffer(), "<i8") for c in batch.schema.names if c != "width"}
                width, ids, own_ids = batch.column("width")[at].as_py(), cells["ids"], cells["own_ids"]
                scores = products(cells["own_levels"].reshape(-1, width), cells["levels"].reshape(-1, width))
                positives = cells["own_positives"].reshape(len(own_ids), -1)
                found = [
                    row for own, label, chosen, line in zip(own_ids.tolist(), cells["own_labels"].tolist(), positives, scores, strict=True)
                    for row in pick(own, label, chosen, ids, cells["labels"], line)
                ]
                columns = zip(*found, strict=True) if found else [[]] * len(names)
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)

    used = pairs.select("width", "own_ids", "own_labels", "own_levels", "own_positives", "ids", "labels", "levels")
    return map_batches(used, match, ", ".join(f"{name} long" for name in names))


def best(found: DataFrame, keys: list[str], score: str, other: str, k: int) -> DataFrame:
    """Merge the short lists of all tiles: the ``k`` highest scores per key, ties to smaller ids, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), other)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def to_levels(vector: Column, steps: int = 256) -> Column:
    """Components as whole steps of 1 / ``steps``; NULL for vectors that are NULL, empty, incomplete or not finite."""
    values = vector.cast("array<double>")
    complete = (F.size(values) > 0) & ~F.exists(values, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    fits = F.forall(values, lambda x: F.abs(x) * steps < 2.0**63)
    too_large = F.raise_error(F.lit("A component is too large for 64 bits: scale the vectors down")).cast("array<bigint>")
    levels = F.transform(values, lambda x: F.floor(x * steps).cast("bigint"))
    return F.when(complete & fits, levels).when(complete, too_large)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` whose score is near the positive's.

    ``vectors`` has ``vec_id``, ``label`` and ``levels`` (whole numbers).
    Scores are inner products with the anchor. Positives share its label;
    negatives have another one and score ``least`` to ``most`` percent of the
    positive. Rows without an id, a label or levels take no part; of rows that share an id,
    the one with the smallest label and levels counts. Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), "levels").alias("row"), is_anchor.alias("anchor"))
    rows = rows.where("vec_id is not null and row.label is not null and row.levels is not null")
    rows = store(rows.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("anchor").alias("anchor")).select("vec_id", "row.*", "anchor"), "negative-rows")
    slots = max(1, -(-rows.count() // TILE_ROWS))
    none = F.array().cast("array<bigint>").alias("positives")
    anchors, tiles = rows.where("anchor"), to_tiles(rows.select("vec_id", "label", "levels", none), slots)
    anchor_slots = max(1, -(-anchors.count() // TILE_ROWS))

    def same_label(own: int, label: int, chosen: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, ...]]:
        near = np.flatnonzero((labels == label) & (ids != own))
        for at in near[best_rows(ids[near], scores[near], positives)].tolist():
            yield own, int(ids[at]), int(scores[at])

    def near_positives(own: int, label: int, chosen: np.ndarray, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator[tuple[int, ...]]:
        other = labels != label
        for positive, score, low, high in chosen.reshape(-1, 4).tolist():
            near = np.flatnonzero(other & (scores >= low) & (scores <= high))
            for at in near[best_rows(ids[near], scores[near], negatives)].tolist():
                yield own, positive, score, int(ids[at]), int(scores[at])

    own_tiles = to_tiles(anchors.select("vec_id", "label", "levels", none), anchor_slots)
    found = match_tiles(own_tiles, tiles, slots, same_label, ["anchor_id", "positive_id", "positive_score"])
    found = best(found, ["anchor_id"], "positive_score", "positive_id", positives)
    share = "cast({}(cast(positive_score as decimal(20, 0)) * {} / 100) as bigint)"
    found = found.withColumn("low", F.expr(share.format("ceil", least))).withColumn("high", F.expr(share.format("floor", most)))
    windows = found.groupBy("anchor_id").agg(F.collect_list(F.array("positive_id", "positive_score", "low", "high")).alias("found"))
    filler = F.array(*(F.lit(v).cast("bigint") for v in (0, 0, 1, 0)))  # a window that holds nothing
    padded = F.flatten(F.concat("found", F.array_repeat(filler, F.lit(positives) - F.size("found")))).alias("positives")
    with_windows = anchors.join(windows, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "levels", padded)
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    found = match_tiles(to_tiles(with_windows, anchor_slots), tiles, slots, near_positives, names)
    ranked = best(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
