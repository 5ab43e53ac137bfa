"""Packing of tokenized documents into training sequences of a fixed size."""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import map_batches, read_table, running_total, store
from panelkit.llm.token_cache import token_cache

DOCUMENTS_PER_STEP = 500
PIECE_SCHEMA = "doc_id long, piece int, start long, length int, ids_crc32 long"


def cut_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Tokenize ``text`` and cut documents longer than ``capacity``; one row per piece.

    ``end_id`` closes each document, so a NULL or empty text is one token long.
    The first piece of a cut document takes what is left over, all others are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, end = token_cache(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in (whole.slice(at, DOCUMENTS_PER_STEP) for whole in batches for at in range(0, whole.num_rows, DOCUMENTS_PER_STEP)):
            rows = []
            encoded = cache.encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded, strict=True):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range(n % capacity or capacity, n + 1, capacity)] if n > capacity else [0, n]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            arrays = [pa.array(column, kind) for column, kind in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), cut, PIECE_SCHEMA)


def match_gaps(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best fit for all pieces at once, from the number of pieces of each length.

    Pieces ranked from the longest down meet the open sequences, sorted by their
    gap. All pieces of one length and all sequences of one gap are alike, so a
    sweep places them together: each length takes the tightest gaps that hold
    it, in order of rank, the gaps shrink, and the next sweep follows. Returns rows
    (first rank, pieces per sequence, first sequence, offset, length); their
    number depends on ``capacity`` only, not on the number of pieces.
    """
    gaps: list[int] = []  # sorted
    open_at: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: (first sequence, how many)
    moves, rank, sequences = [], 0, 0

    def leave(gap: int, first: int, n: int) -> None:
        if n and gap:
            if not open_at[gap]:
                insort(gaps, gap)
            open_at[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if (at := bisect_left(gaps, length)) < len(gaps):
                gap = gaps[at]
                first, n = open_at[gap].pop()
                if not open_at[gap]:
                    del gaps[at]
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            each = min(gap // length, left)
            filled = min(n, left // each)
            moves.append((rank, each, first, capacity - gap, length))
            rank += filled * each
            left -= filled * each
            leave(gap - each * length, first, filled)
            leave(gap, first + filled, n - filled)
    return np.array(moves, np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place pieces (a ``length`` of 1 to ``capacity`` each) into sequences; adds ``sequence_id`` and ``offset``.

    The pieces are range-sorted by length and ranked across the cluster; only
    the count per length, at most ``capacity`` numbers, reaches the driver,
    where the gaps are matched. Each task then reads off where its ranks go.
    Equal rows are separate pieces. An empty table gives an empty result.
    """
    numbered = pieces.withColumn("row", F.monotonically_increasing_id()).withColumn("one", F.lit(1))
    ranked = running_total(numbered, [F.col("length").desc(), F.xxhash64("row")], "one", "rank", "packing-ranks")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    moves, names = match_gaps(counts, capacity), pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks = batch.column("rank").to_numpy()
            first, each, sequence, offset, length = moves[np.searchsorted(moves[:, 0], ranks, "right") - 1].T
            sequence_id, offset = sequence + (ranks - first) // each, offset + (ranks - first) % each * length
            kept = [batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sequence_id), pa.array(offset)], names=[*names, "sequence_id", "offset"])

    schema = ranked.select(*names, F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return map_batches(ranked.select(*names, "rank"), place, schema)


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece with its sequence and offset."""
    return pack_pieces(store(cut_documents(docs, tokenizer_file, end_id, capacity), "packing-pieces"), capacity)


def document_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file)
