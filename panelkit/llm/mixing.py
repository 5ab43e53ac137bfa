"""Mixing of document sources to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from panelkit.llm.storage import read_table, running_total, store

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Times a document may be used.
MOST_REPEATS = 3
#: The hash of a document has LEVELS digits of DIGIT_BITS bits each.
DIGIT_BITS, LEVELS = 12, 4
SEED = 17


def hash_document() -> Column:
    """The 48-bit hash that decides whether a document is used."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(SEED)), 64 - DIGIT_BITS * LEVELS)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and a 48-bit ``hash`` of each document."""
    return docs.select(
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        hash_document().alias("hash"),
    )


def set_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` words per source.

    The targets share the total size by weight. A target stops at
    ``most_repeats`` times its source's size, and the others share the excess;
    each round of that is one small sum over the source table.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    ranked = running_total(sources, [F.col("source").asc_nulls_last()], "one", "place", "mixing-sources")
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    ranked = ranked.select("source", "source_size", weight.alias("weight"))
    most = most_repeats * F.col("source_size")
    share = None
    while True:
        full = F.lit(False) if share is None else F.col("weight") * share >= most
        row = ranked.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(full, most).otherwise(0)).alias("settled"),
            F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weights"),
        ).first()
        after = (row["total"] - row["settled"]) / row["weights"] if row["weights"] else 0.0
        if after == share:
            return ranked.select("source", "source_size", F.least(most.cast("double"), F.col("weight") * F.lit(share)).alias("target"))
        share = after


def find_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole ``rounds`` through it, and the hash ``threshold`` below which documents are used once more.

    Words are summed by source and first digit of the hash; the budget ends in
    one bucket, and only that one is summed again by the next digit. The last
    bucket, in practice a single document, is used if that comes nearer to the target.
    """
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = targets.withColumn("rounds", rounds).select(
        "source", "source_size", "target", "rounds",
        (F.col("target") - F.col("rounds") * F.col("source_size")).alias("budget"),
        F.lit(0).cast("long").alias("prefix"),
    )
    for level in range(LEVELS):
        rest = DIGIT_BITS * (LEVELS - level - 1)
        boundary = state.select(F.col("source").alias("of"), "prefix", "budget")
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", rest + DIGIT_BITS) == F.col("prefix"))
        buckets = (
            sizes.join(boundary, inside)
            .groupBy("source", F.shiftright("hash", rest).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.first("budget").alias("budget"))
        )
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        ends = buckets.withColumn("so_far", so_far).where("so_far > budget").groupBy("source").agg(
            F.min(F.struct("bucket", "words", "so_far")).alias("end")
        )
        left = F.col("budget") - F.col("end.so_far") + F.col("end.words")
        refined = state.join(ends.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", "source_size", "target", "rounds",
            F.coalesce(left, F.lit(0.0)).alias("budget"),
            F.coalesce("end.bucket", F.shiftleft("prefix", DIGIT_BITS)).alias("prefix"),
            F.col("end.words").alias("words"),
        )
        state = store(refined, "mixing-thresholds")  # one row per source, so that no level works out the earlier ones again
    threshold = F.col("prefix") + F.when(2 * F.col("budget") >= F.col("words"), 1).otherwise(0)
    return state.select("source", "source_size", "target", "rounds", threshold.alias("threshold"))


def with_copies(measured: DataFrame, limits: DataFrame) -> DataFrame:
    """Add to measured rows how often each goes into the mix: ``copies``, with its source's ``source_size`` and ``target``."""
    copies = F.col("rounds") + F.when(F.col("hash") < F.col("threshold"), 1).otherwise(0)
    joined = measured.join(limits.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    return joined.withColumn("copies", copies).drop("of", "rounds", "threshold", "hash")


def mix(docs: DataFrame) -> DataFrame:
    """How often each document goes into the mix: ``copies``, with its ``size`` and its source's size and target.

    A document is used or not by its own hash, so reruns agree and no sort is
    needed. NULL texts have no words; NULL is a source of its own, last in
    order. Rows with the same ``doc_id`` are used alike.
    """
    sizes = store(measure(docs), "mixing-sizes")
    return with_copies(sizes, find_thresholds(sizes, set_targets(sizes))).select("doc_id", "size", "source_size", "target", "copies")


def repeat_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as often as the mix takes each, judged row by row as in ``mix``.

    Only the few limits of the sources are joined, so the texts stay where they are.
    """
    sizes = store(measure(docs), "mixing-sizes")
    limits = find_thresholds(sizes, set_targets(sizes))
    mixed = with_copies(docs.withColumn("hash", hash_document()), limits).where("copies > 0")
    return mixed.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select(docs.columns)


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the mix takes from each document."""
    mixed = mix(read_table(spark, base_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
