"""Removal of long passages that occur more than once, to the byte."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import map_batches, read_table, store

#: Bytes of the strings whose repeats are removed.
LENGTH = 400
#: Cores are at most STEP - 1 bytes into their window, and so CORE bytes long.
STEP = 100
CORE = LENGTH - STEP + 1
GRAM = 8
#: Texts are searched for anchors in runs of about this many bytes.
RUN_BYTES = 2 << 20
PLACES = "array<struct<core: long, at: int, near: int, far: int>>"
KEY = ["doc_id", "text_hash"]


def find_anchors(data: np.ndarray) -> np.ndarray:
    """For every window of LENGTH bytes, the place of its smallest hashed gram, the first of equals.

    The place within the window depends on the window's bytes alone.
    """
    width = LENGTH - GRAM + 1
    grams = np.ndarray((len(data) - GRAM + 1,), "<u8", data.tobytes(), strides=(1,)) * np.uint64(0x9E3779B97F4A7C15)
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    places = np.arange(len(grams), dtype=np.uint64)
    ranked = (grams & ~np.uint64(0xFFFFFFFF)) | places
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    windows = len(data) - LENGTH + 1
    return (np.minimum(onwards[:windows], upto[width - 1 : width - 1 + windows]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def place_cores(texts: list[bytes]) -> list[np.ndarray]:
    """Rows (core hash, its place, nearest and farthest window start before it) that cover all windows of each text.

    A window's core is the first string of CORE bytes in it that starts a
    multiple of STEP from its anchor. Equal windows have equal cores at equal
    distance, so only windows with a repeated core can be repeated.
    """
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return [np.empty((0, 4), np.int64)] * len(texts)
    anchors = find_anchors(data)
    windows = np.arange(len(anchors))
    cores = windows + (anchors - windows) % STEP
    whole, found, start = data.tobytes(), [], 0
    for text in texts:
        own = cores[start : max(start, start + len(text) - LENGTH + 1)]
        firsts = np.flatnonzero(np.diff(own, prepend=-1))
        lasts = np.append(firsts[1:], len(own))[: len(firsts)] - 1
        at = own[firsts]
        hashes = [xxhash.xxh64_intdigest(whole[a : a + CORE]) for a in at.tolist()]
        found.append(np.stack([np.array(hashes, np.uint64).view(np.int64), at - start, at - start - lasts, at - start - firsts], axis=1))
        start += len(text)
    return found


def as_places(rows: list[np.ndarray]) -> pa.Array:
    table = np.concatenate(rows) if rows else np.empty((0, 4), np.int64)
    offsets = np.concatenate([[0], np.cumsum([len(r) for r in rows])]).astype(np.int32)
    columns = [pa.array(table[:, 0]), *(pa.array(table[:, k].astype(np.int32)) for k in (1, 2, 3))]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["core", "at", "near", "far"]))


def describe_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The cores of each text."""
    for batch in batches:
        texts = [(text.as_py() or "").encode() for text in batch.column("text")]
        rows, run, size = [], [], 0
        for text in texts:
            run.append(text)
            size += len(text)
            if size >= RUN_BYTES:
                rows += place_cores(run)
                run, size = [], 0
        rows += place_cores(run)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in KEY), as_places(rows)], names=[*KEY, "places"])


def show_surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per core with the bytes before and after it that its windows reach."""
    for batch in batches:
        rows = []
        columns = (batch.column(c).to_pylist() for c in (*KEY, "text", "places"))
        for doc_id, text_hash, text, places in zip(*columns, strict=True):
            data = text.encode()
            for p in places:
                at, end = p["at"], p["at"] + CORE
                check = xxhash.xxh64_intdigest(data[at:end], 1) - (1 << 63)
                rows.append((doc_id, text_hash, *p.values(), check, data[at - p["far"] : at], data[end : end + STEP - 1 - p["near"]]))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.binary(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        names = [*KEY, "core", "at", "near", "far", "core_check", "before", "after"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def hashes(name: str, *columns: str | Column) -> list[Column]:
    """96 bits that tell the columns apart at any number of rows, as ``name`` and ``name_check``."""
    return [F.xxhash64(*columns).alias(name), F.hash(*columns).alias(f"{name}_check")]


def repeated_windows(surroundings: DataFrame) -> DataFrame:
    """The bytes (from ``start`` to before ``stop``) of each document that are in windows which occur elsewhere too.

    Cores with equal surroundings are one form. If a form occurs twice, all its
    windows are repeated. The windows of a form that occurs once are
    compared with those of the other forms of its core, by hashes of what
    surrounds the core. Forms and windows are counted, never paired.
    """
    form, window = ["form", "form_check"], ["window", "window_check"]
    placed = surroundings.select("*", *hashes("form", "core", "core_check", "near", "far", "before", "after"))
    forms = placed.groupBy("core", *form).agg(
        F.count("*").alias("n"), *(F.first(c).alias(c) for c in ("core_check", "near", "far", "before", "after"))
    )
    forms = store(forms, "passage-forms")
    mixed = store(forms.groupBy("core").agg(F.count("*").alias("forms")).where("forms > 1"), "passage-mixed")
    windows = forms.join(mixed, "core", "left_semi").withColumn("reach", F.explode(F.sequence("near", "far")))
    before, after = F.expr("substring(before, far - reach + 1, reach)"), F.expr(f"substring(after, 1, {STEP - 1} - reach)")
    windows = store(windows.select(*form, "n", "reach", *hashes("window", "core", "core_check", "reach", before, after)), "passage-windows")
    shared = store(windows.groupBy(*window).agg(F.count("*").alias("forms")).where("forms > 1").select(*window), "passage-shared")
    partly = windows.where("n = 1").join(shared, window, "left_semi").select(*form, F.col("reach").alias("near"), F.col("reach").alias("far"))
    repeated = store(forms.where("n > 1").select(*form, "near", "far").unionByName(partly), "passage-windows")
    found = placed.select(*KEY, "at", *form).join(repeated, form)
    span = F.struct((F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + LENGTH).alias("stop"))
    return found.groupBy(*KEY).agg(F.collect_set(span).alias("spans"))


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove every byte of the spans, which may overlap or be missing; the kept bytes are given as well."""
    for batch in batches:
        lists = batch.column("spans")
        starts, stops = (lists.values.field(side).to_numpy() for side in ("start", "stop"))
        offsets, rows = lists.offsets.to_numpy(), []
        for text, a, b in zip(batch.column("text"), offsets[:-1], offsets[1:], strict=True):
            whole = (text.as_py() or "").encode()
            if a == b:
                rows.append((len(whole), 0, 0, whole))
                continue
            data = np.frombuffer(whole, np.uint8)
            edges = np.bincount(starts[a:b], minlength=len(data) + 1) - np.bincount(stops[a:b], minlength=len(data) + 1)
            covered = np.cumsum(edges[:-1]) > 0
            spans = int(np.count_nonzero(np.diff(covered.astype(np.int8), prepend=0) == 1))
            rows.append((len(data), int(covered.sum()), spans, data[~covered].tobytes()))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        made = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *made], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove each byte covered by a string of LENGTH bytes that also starts anywhere else.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the ``kept``
    bytes of every row. NULL counts as an empty text. Repeated rows are
    repeats of each other, so all lose their text if it is long enough.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    described = store(map_batches(keyed, describe_texts, f"doc_id long, text_hash long, places {PLACES}"), "passage-cores")
    places = described.select(*KEY, F.explode("places").alias("place"))
    repeated = store(places.groupBy(F.col("place.core").alias("core")).count().where("count > 1"), "passage-repeated")
    wanted = places.join(repeated, F.col("place.core") == F.col("core"), "left_semi")
    wanted = wanted.groupBy(*KEY).agg(F.collect_set("place").alias("places"))
    same = [F.col(f"texts.{c}").eqNullSafe(F.col(f"found.{c}")) for c in KEY]
    candidates = keyed.alias("texts").join(wanted.alias("found"), same).select("texts.*", "places")
    schema = "doc_id long, text_hash long, core long, at int, near int, far int, core_check long, before binary, after binary"
    spans = repeated_windows(store(map_batches(candidates, show_surroundings, schema), "passage-surroundings"))
    none = F.array().cast("array<struct<start: int, stop: int>>")
    joined = keyed.alias("texts").join(spans.alias("found"), same, "left").select("texts.*", F.coalesce("spans", none).alias("spans"))
    return map_batches(joined, cut_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once repeated passages are removed, with the remaining ``text``.

    A cut may part a character; its bytes count in ``kept_sha256`` and show as a replacement mark in ``text``.
    """
    left = remove_repeats(read_table(spark, base_dir, "documents"))
    digest = F.sha2("kept", 256).alias("kept_sha256")
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", digest, F.col("kept").cast("string").alias("text"))
