"""Secrets in documents, told from examples by how many owners and documents use them."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import map_batches, read_table, store

#: Kinds of spans in order; the first three are found by their form alone.
KINDS = ("assign", "access", "hex", "key")
BY_FORM = 3
WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
SHORTEST_VALUE = 12
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Candidates without a telling form: long runs with digits and both cases that look random.
KEY = re.compile(r"[A-Za-z0-9+/_-]{20,}")
LEAST_ENTROPY = 3.5
SPANS = "array<struct<start: int, kind: int, stop: int, secret: string>>"


def looks_random(value: str) -> bool:
    """Digits, both cases, and at least LEAST_ENTROPY bits per character."""
    if value.islower() or value.isupper() or not re.search("[0-9]", value):
        return False
    shares = [n / len(value) for n in Counter(value).values()]
    return -sum(p * math.log2(p) for p in shares) >= LEAST_ENTROPY


def find_candidates(text: str | None) -> list[tuple[int, int, int, str]]:
    """(start, kind, end, value) of everything in ``text`` that may be a secret, in order."""
    text = text or ""
    found = []
    lower = text.lower()
    if any(word in lower for word in WORDS):
        found += [(m.start(), 0, m.end(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= SHORTEST_VALUE]
    found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    sure = list(found)
    for m in KEY.finditer(text):
        if looks_random(m[0]) and not any(start < m.end() and m.start() < end for start, _, end, _ in sure):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def scan(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the candidates of each ``text`` as ``secret_spans``; values are kept as digests only."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("stop", pa.int32()), ("secret", pa.string())]))
        for batch in batches:
            spans = [
                [(a, k, b, hashlib.sha256(value.encode()).hexdigest()[:32]) for a, k, b, value in find_candidates(text.as_py())]
                for text in batch.column("text")
            ]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(spans, kind)], names=[*keep, "secret_spans"])

    columns = list(dict.fromkeys([*keep, "text"]))
    schema = docs.select(*keep, F.lit(None).cast(SPANS).alias("secret_spans")).schema
    return map_batches(docs.select(*columns), search, schema)


def live_secrets(found: DataFrame, most_owners: int, most_documents: int) -> DataFrame:
    """Per ``doc_id`` the digests (``live``) of its candidates that few owners and few documents use.

    ``found`` has ``doc_id``, ``source`` and ``secret_spans``. Documents are first
    counted per digest and source, so a value copied everywhere shrinks to one
    row per source before owners are counted.
    """
    uses = found.select("doc_id", "source", F.explode(F.array_distinct("secret_spans.secret")).alias("secret"))
    by_source = uses.distinct().groupBy("secret", "source").agg(F.count("*").alias("documents"))
    spread = by_source.groupBy("secret").agg(F.count("*").alias("owners"), F.sum("documents").alias("documents"))
    few = spread.where((F.col("owners") <= most_owners) & (F.col("documents") <= most_documents))
    live = uses.join(few, "secret")
    return live.groupBy(F.col("doc_id").alias("of")).agg(F.collect_set("secret").alias("live"))


def find_secrets(docs: DataFrame, most_owners: int = 3, most_documents: int = 20) -> DataFrame:
    """``doc_id``, all candidate ``secret_spans`` and the ``live`` digests among them, for every document.

    A value used in more than ``most_owners`` sources, or in more than
    ``most_documents`` documents of any sources, is a copied example; others look
    live. NULL texts are empty, and NULL is a source, and an id, like any other.
    Repeated rows count once.
    """
    found = store(scan(docs, ["doc_id", "source"]), "secret-spans")
    live = live_secrets(found.where(F.size("secret_spans") > 0), most_owners, most_documents)
    joined = found.join(live, F.col("doc_id").eqNullSafe(F.col("of")), "left")
    return joined.select("doc_id", "secret_spans", F.coalesce("live", F.array().cast("array<string>")).alias("live"))


def redact_secrets(docs: DataFrame, most_owners: int = 3, most_documents: int = 20, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every live-looking secret replaced by ``mark``; copied examples and all other text stay.

    The texts are scanned once and stored with what was found. Only the
    documents with candidates are joined with the decisions.
    """
    names = docs.columns
    found = store(scan(docs, names), "secret-texts")
    suspect = found.where(F.size("secret_spans") > 0)
    live = live_secrets(suspect.select("doc_id", "source", "secret_spans"), most_owners, most_documents)
    flagged = suspect.join(live, F.col("doc_id").eqNullSafe(F.col("of")), "left").drop("of")

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            rows = (batch.column(c).to_pylist() for c in ("text", "secret_spans", "live"))
            for text, spans, secrets in zip(*rows, strict=True):
                parts, at, known = [], 0, set(secrets or ())
                for span in spans:
                    if span["secret"] in known and span["stop"] > at:
                        parts += [text[at : max(at, span["start"])], mark if span["start"] >= at else ""]
                        at = span["stop"]
                texts.append("".join([*parts, text[at:]]))
            changed = pa.array(texts, batch.schema.field("text").type)
            yield pa.RecordBatch.from_arrays([changed if c == "text" else batch.column(c) for c in names], names=names)

    return found.where(F.size("secret_spans") == 0).select(*names).unionByName(map_batches(flagged, redact, docs.schema))


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def describe(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    kind = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(kind, s["kind"] + 1), s["start"], s["stop"])), ",")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: those found by form, and random-looking keys that few sources and documents use."""
    found = find_secrets(read_table(spark, base_dir, "documents"))
    spans = F.col("secret_spans")
    by_form = F.filter(spans, lambda s: s["kind"] < BY_FORM)
    counts = [count_kind(spans, k).alias(f"n_{KINDS[k]}") for k in range(BY_FORM)]
    shown = F.filter(spans, lambda s: (s["kind"] < BY_FORM) | F.array_contains(F.col("live"), s["secret"]))
    live = F.filter(spans, lambda s: F.array_contains(F.col("live"), s["secret"]))
    return found.select(
        "doc_id", *counts, F.sha2(describe(by_form), 256).alias("base_sha256"), describe(shown).alias("spans"), describe(live).alias("live_spans")
    )
