"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import connected_components
from panelkit.llm.storage import map_batches, read_table, store

#: Hash seed of shingles.
SEED = 42
#: Groups of axes of the embedding; close fingerprints agree on all but two of them.
AXIS_GROUPS = 6
LOW_BITS = 0x5555555555555555
#: Cells of the grid with more fingerprints than this are linked without comparing their members.
MOST_MEMBERS = 64


def fingerprint(text: str | None, words_per_shingle: int) -> int:
    """The 64-bit SimHash of a text: a bit is set if it is set in over half the shingle hashes.

    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words than a shingle is one shingle; one without words gives zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[k:] for k in range(words_per_shingle)), strict=False) if len(words) >= words_per_shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(shingle), SEED) for shingle in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_per_shingle: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns ``keep`` and ``fingerprint`` (the 64 bits as a long) of every document."""
    names = ["doc_id", *keep]

    def hash_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words_per_shingle) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(prints.view(np.int64))], names=[*names, "fingerprint"])

    texts = docs.select(F.col("doc_id").cast("long"), *keep, "text")
    return map_batches(texts, hash_texts, texts.select(*names, F.lit(0).cast("long").alias("fingerprint")).schema)


def signed(bits: int) -> int:
    """64 bits as the signed long that Spark holds them in."""
    return bits - (1 << 64) if bits >> 63 else bits


def grid_masks(axis_groups: int) -> list[int]:
    """Masks over the embedding that each leave out two groups of its 32 axes."""
    groups = [sum(3 << (2 * axis) for axis in range(32) if axis % axis_groups == group) for group in range(axis_groups)]
    return [signed(~(groups[i] | groups[j]) & (1 << 64) - 1) for i, j in combinations(range(axis_groups), 2)]


def embed(bits: Column) -> Column:
    """The number of ones in each of the 32 two-bit segments, two bits each."""
    second = F.shiftrightunsigned(bits, 1)
    one, two = (pair.bitwiseAND(F.lit(LOW_BITS)) for pair in (bits.bitwiseXOR(second), bits.bitwiseAND(second)))
    return one.bitwiseOR(F.shiftleft(two, 1))


def manhattan(a: Column, b: Column) -> Column:
    """The Manhattan distance of two embeddings, never more than the distance in bits of what they embed."""
    differ = a.bitwiseXOR(b)
    by_two = F.shiftrightunsigned(differ, 1).bitwiseAND(F.bitwise_not(differ)).bitwiseAND(F.lit(LOW_BITS))
    return F.bit_count(differ.bitwiseAND(F.lit(LOW_BITS))) + 2 * F.bit_count(by_two)


def links(prints: DataFrame, axis_groups: int = AXIS_GROUPS, most_members: int = MOST_MEMBERS) -> DataFrame:
    """Edges (``a``, ``b``) that connect exactly the fingerprints within two bits of each other.

    ``prints`` has each fingerprint once. Those within two bits are within a
    Manhattan distance of two in the embedding, so they differ on two axes at most and
    share a grid cell that leaves out the groups of those axes. The members of a cell are
    compared by that distance and then bit by bit; only links leave the cell.
    Fingerprints of cells with more than ``most_members`` are linked by
    :func:`crowded_links`, whose work does not grow with the square of a cell.
    """
    counts = embed(F.col("fingerprint"))
    cells = F.array(*(F.struct(F.lit(k).alias("grid"), counts.bitwiseAND(F.lit(mask)).alias("counts")) for k, mask in enumerate(grid_masks(axis_groups))))
    placed = prints.select("fingerprint", F.explode(cells).alias("cell"))
    shared = placed.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = store(placed.join(shared, "cell"), "fingerprint-cells")
    together = members.where(F.col("n") <= most_members).groupBy("cell").agg(F.collect_list("fingerprint").alias("near"))

    def linked(b: Column) -> Column:
        a = F.col("a")
        return (a < b) & (manhattan(embed(a), embed(b)) <= 2) & (F.bit_count(a.bitwiseXOR(b)) <= 2)

    pairs = together.select(F.explode("near").alias("a"), "near").select("a", F.explode(F.filter("near", linked)).alias("b"))
    return pairs.union(crowded_links(members.where(F.col("n") > most_members).select("fingerprint").distinct())).distinct()


def crowded_links(prints: DataFrame) -> DataFrame:
    """Edges that connect the fingerprints within two bits of each other, however many there are.

    Two of them are within two bits if and only if some 64-bit code is within
    one bit of both. At most 65 fingerprints are within one bit of a code, so
    each code links its few fingerprints to the smallest; no pairs are listed.
    """
    flips = F.array(F.lit(0).cast("long"), *(F.lit(signed(1 << bit)) for bit in range(64)))
    codes = prints.select("fingerprint", F.explode(flips).alias("flip"))
    codes = codes.select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("code"))
    met = codes.groupBy("code").agg(F.collect_set("fingerprint").alias("near")).where(F.size("near") > 1)
    return met.select(F.array_min("near").alias("a"), F.explode("near").alias("b")).where("a <> b")


def with_component(groups: DataFrame) -> DataFrame:
    """Add ``component``, the same for all fingerprints that links connect, to one row per fingerprint."""
    near = connected_components(links(groups.select("fingerprint")))
    named = groups.join(near.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    return named.withColumn("component", F.coalesce("component", "fingerprint"))


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every document.

    Documents whose fingerprints differ in two bits or fewer are linked, and
    ``component_id`` is the smallest id reachable over such links. Copies
    share a fingerprint and are compared once. NULL, empty and blank texts
    share fingerprint zero. Documents without an id keep their place in the
    result; a group made only of them has no ``component_id``.
    """
    hashed = store(fingerprints(docs, words_per_shingle), "fingerprints")
    groups = store(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    named = with_component(groups)
    firsts = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(firsts, "component").select("fingerprint", "component_id")
    return hashed.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = 3) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: the one with the smallest id.

    Rows without an id come last. Rows with the same id are told apart by their
    fingerprint and then by a digest of the whole row, so every run keeps the same.
    """
    marked = docs.withColumn("row_digest", F.sha2(F.to_json(F.struct(*docs.columns)), 256))
    hashed = fingerprints(marked, words_per_shingle, ("row_digest",))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint", "row_digest")
    groups = store(hashed.groupBy("fingerprint").agg(F.min(order).alias("first")), "fingerprint-groups")
    kept = with_component(groups).groupBy("component").agg(F.min("first").alias("first")).select("first.row_digest")
    return marked.join(kept, "row_digest", "left_semi").dropDuplicates(["row_digest"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, with fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
