"""Removal of word passages that occur earlier in the corpus, by suffix automata of its repeated parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import map_batches, read_table, store

#: Words of the passages whose repeats are removed.
LENGTH = 20
#: Words of the grams that choose where a passage is looked up.
GRAM = 5
#: Documents are searched for grams in runs of about this many words.
RUN_WORDS = 400_000
#: Stretches of text in one automaton, on average.
STRETCHES_PER_SHARD = 5_000
#: A gram met in more different stretches than this is given up for whole passages, so that no automaton grows without bound.
MOST_STRETCHES = 20_000
KEY = ["doc_id", "text_hash"]
PLACE = "struct<gram: long, stretch: long, start: int, passages: int>"
MIX = np.uint64(0x9E3779B97F4A7C15)


def powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


def find_places(words: np.ndarray, counts: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the passages of ``length`` words are looked up: rows (gram, stretch, start, passages), and their number per text.

    ``words`` holds the hashed words of several texts, ``counts`` how many each
    has. A passage goes by its smallest hashed gram, so equal passages share
    it. Neighbours with one gram form a stretch, which goes by its own hash.
    """
    ends = np.cumsum(counts)
    n = len(words) - length + 1
    if n < 1:
        return np.empty((0, 4), np.int64), np.zeros(len(counts), np.int64)
    grams = np.zeros(len(words) - gram + 1, np.uint64)
    for k in range(gram):
        grams = grams * MIX + words[k : len(grams) + k]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    low = np.uint64(0xFFFFFFFF)
    ranked, span, reach = (grams & ~low) | np.arange(len(grams), dtype=np.uint64), 1, length - gram + 1
    while span < reach:  # the smallest of ``span`` neighbours, of ever more of them
        step = min(span, reach - span)
        ranked, span = np.minimum(ranked[:-step], ranked[step:]), span + step
    best = (ranked & low).astype(np.int64)
    text = np.repeat(np.arange(len(counts)), counts)
    inside = text[:n] == text[length - 1 :]
    first = inside & np.append(True, (best[1:] != best[:-1]) | ~inside[:-1])
    last = inside & np.append((best[1:] != best[:-1]) | ~inside[1:], True)
    a, b = np.flatnonzero(first), np.flatnonzero(last)
    base = 0xD6E8FEB86659FD93
    sums = np.append(np.uint64(0), np.cumsum(words * powers(base, len(words))))
    stretch = (sums[b + length] - sums[a]) * powers(pow(base, -1, 1 << 64), len(words))[a]
    start = a - (ends - counts)[text[a]]
    rows = np.stack([grams[best[a]].view(np.int64), stretch.view(np.int64), start, b - a + 1], axis=1)
    return rows, np.bincount(text[a], minlength=len(counts))


def as_places(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    kinds = (np.int64, np.int64, np.int32, np.int32)
    columns = [pa.array(rows[:, k].astype(kind)) for k, kind in enumerate(kinds)]
    offsets = pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(columns, ["gram", "stretch", "start", "passages"]))


def describe_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of words, digest and places of each text."""
    for batch in batches:
        rows, sizes, digests, counts, run, todo = [], [], [], [], [], 0
        for at, text in enumerate(batch.column("text")):
            words = (text.as_py() or "").encode().split()
            digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            counts.append(len(words))
            run += words
            if len(run) >= RUN_WORDS or at == batch.num_rows - 1:
                hashed = np.fromiter(map(xxhash.xxh64_intdigest, run), np.uint64, len(run))
                for found, to in zip(find_places(hashed, np.array(counts[todo:]), LENGTH, GRAM), (rows, sizes), strict=True):
                    to.append(found)
                run, todo = [], len(counts)
        places = as_places(np.concatenate(rows), np.concatenate(sizes)) if rows else pa.array([], as_places(np.empty((0, 4)), np.empty(0)).type)
        made = [pa.array(counts, pa.int64()), pa.array(digests, pa.string()), places]
        yield pa.RecordBatch.from_arrays([*map(batch.column, KEY), *made], names=[*KEY, "n_words", "sha256", "places"])


class SuffixAutomaton:
    """All parts of the sequences added, each with the place where it first ended."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.first = [-1], [0], [-1]

    def add_state(self, moves: dict[bytes, int], link: int, length: int, first: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.first.append(first)
        return len(self.next) - 1

    def part(self, state: int, word: bytes) -> int:
        """The state after ``word`` that holds nothing longer than ``state`` leads to; parted from longer ones if need be."""
        longer, size = self.next[state][word], self.length[state] + 1
        if self.length[longer] == size:
            return longer
        own = self.add_state(dict(self.next[longer]), self.link[longer], size, self.first[longer])
        self.link[longer] = own
        while state >= 0 and self.next[state].get(word) == longer:
            self.next[state][word] = own
            state = self.link[state]
        return own

    def add(self, words: list[bytes], place: int) -> None:
        """Add a sequence whose first word has number ``place``; places must grow."""
        moves, link, last = self.next, self.link, 0
        for at, word in enumerate(words, place):
            if word in moves[last]:
                last = self.part(last, word)
                continue
            new, state = self.add_state({}, 0, self.length[last] + 1, at), last
            while state >= 0 and word not in moves[state]:
                moves[state][word] = new
                state = link[state]
            if state >= 0:
                link[new] = self.part(state, word)
            last = new

    def first_ends(self, words: list[bytes], length: int) -> Iterator[tuple[int, int]]:
        """Read ``words``; wherever the last ``length`` of them are known, give their end and the place where they first ended."""
        moves, link, lengths, state, matched = self.next, self.link, self.length, 0, 0
        for at, word in enumerate(words):
            while state and word not in moves[state]:
                state = link[state]
                matched = lengths[state]
            if word in moves[state]:
                state = moves[state][word]
                matched += 1
            if matched >= length:
                while lengths[link[state]] >= length:
                    state = link[state]
                    matched = lengths[state]
                yield at, self.first[state]


def show_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per wanted stretch of each text, with its words."""
    for batch in batches:
        rows = []
        for doc_id, text_hash, text, places in zip(*(batch.column(c).to_pylist() for c in (*KEY, "text", "places")), strict=True):
            words = text.encode().split()
            for p in places:
                part = b" ".join(words[p["start"] : p["start"] + p["passages"] + LENGTH - 1])
                rows.append((doc_id, text_hash, p["gram"], p["stretch"], p["start"], part))
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary())
        columns = zip(*rows, strict=True) if rows else [[]] * len(kinds)
        names = [*KEY, "gram", "stretch", "start", "words"]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def match_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put a shard's stretches into an automaton, then read them against it.

    They come in the order of the corpus. ``earlier`` has a bit for each
    passage of a stretch, set if the passage first ended before.
    """
    automaton, stretches = SuffixAutomaton(), {}
    for batch in batches:
        for gram, stretch, words in zip(*(batch.column(c).to_pylist() for c in ("gram", "stretch", "words")), strict=True):
            if (gram, stretch) not in stretches:  # a repeated row
                parts = words.split()
                automaton.add(parts, len(stretches) * 2 * LENGTH)
                stretches[gram, stretch] = parts
    rows = []
    for number, ((gram, stretch), words) in enumerate(stretches.items()):
        own, earlier = number * 2 * LENGTH, 0
        for end, first in automaton.first_ends(words, LENGTH):
            earlier |= (first < own + end) << (end - LENGTH + 1)
        rows.append((gram, stretch, earlier))
    columns = zip(*rows, strict=True) if rows else [[]] * 3
    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["gram", "stretch", "earlier"])


def recut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up every single passage of the given places under its own hash."""
    for batch in batches:
        found, sizes = [np.empty((0, 4), np.int64)], []
        for text, places in zip(batch.column("text").to_pylist(), batch.column("places").to_pylist(), strict=True):
            words, before = text.encode().split(), len(found)
            for p in places:
                part = words[p["start"] : p["start"] + p["passages"] + LENGTH - 1]
                hashed = np.fromiter(map(xxhash.xxh64_intdigest, part), np.uint64, len(part))
                rows, _ = find_places(hashed, np.array([len(part)]), LENGTH, LENGTH)
                found.append(rows + [0, 0, p["start"], 0])
            sizes.append(sum(map(len, found[before:])))
        yield pa.RecordBatch.from_arrays([*map(batch.column, KEY), as_places(np.concatenate(found), np.array(sizes))], names=[*KEY, "places"])


def same_key(a: str, b: str) -> list[Column]:
    return [F.col(f"{a}.{c}").eqNullSafe(F.col(f"{b}.{c}")) for c in KEY]


def with_texts(texts: DataFrame, places: DataFrame) -> DataFrame:
    """The texts that have ``places``, each with the list of them."""
    listed = places.groupBy(*KEY).agg(F.collect_set(F.struct("gram", "stretch", "start", "passages")).alias("places"))
    return texts.alias("texts").join(listed.alias("listed"), same_key("texts", "listed")).select("texts.*", "listed.places")


def earlier_passages(texts: DataFrame, places: DataFrame, most_stretches: int) -> DataFrame:
    """Per document a list (``found``) of the places where passages begin that also occur earlier.

    Only grams that occur twice can belong to repeated passages. Equal stretches
    are alike, so the first of each stands for all: it goes to the shard of
    its gram, whose automaton tells where each passage occurred first. In all
    later copies every passage is a repeat.
    """
    repeated = store(places.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "passage-grams")
    places = store(places.join(repeated, "gram", "left_semi"), "passage-places")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), *KEY, "start")
    forms = store(places.groupBy("gram", "stretch", "passages").agg(F.min(order).alias("first")), "passage-stretches")
    crowded = store(forms.groupBy("gram").agg(F.count("*").alias("n")).where(F.col("n") > most_stretches).select("gram"), "passage-crowded")
    usual = forms.join(crowded, "gram", "left_anti")
    firsts = usual.select("first.doc_id", "first.text_hash", "gram", "stretch", "first.start", "passages")
    shown = map_batches(
        with_texts(texts, firsts), show_stretches, "doc_id long, text_hash long, gram long, stretch long, start int, words binary"
    )
    shards = max(1, forms.count() // STRETCHES_PER_SHARD)
    dealt = shown.repartition(shards, "gram").sortWithinPartitions(F.col("doc_id").asc_nulls_last(), "text_hash", "start")
    matched = store(map_batches(dealt, match_shard, "gram long, stretch long, earlier long"), "passage-matches")
    known = store(matched.join(usual, ["gram", "stretch"]).select("gram", "stretch", "first", "earlier"), "passage-matches")
    every = F.expr("shiftleft(1L, passages) - 1")
    found = places.join(known, ["gram", "stretch"]).select(
        *KEY, "start", F.when(order == F.col("first"), F.col("earlier")).otherwise(every).alias("earlier")
    )
    found = found.where("earlier <> 0").groupBy(*KEY).agg(F.collect_set(F.struct("start", "earlier")).alias("found"))
    if crowded.isEmpty():
        return found
    single = map_batches(with_texts(texts, places.join(crowded, "gram", "left_semi")), recut, f"doc_id long, text_hash long, places array<{PLACE}>")
    single = store(single.select(*KEY, F.explode("places").alias("place")).select(*KEY, "place.*"), "passage-places")
    more = earlier_passages(texts, single, most_stretches)
    return found.unionByName(more).groupBy(*KEY).agg(F.flatten(F.collect_list("found")).alias("found"))


def cut_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove every word of the passages found, which may overlap."""
    bits = np.arange(LENGTH)
    for batch in batches:
        lists = batch.column("found")
        starts, masks = (lists.values.field(side).to_numpy().astype(np.int64) for side in ("start", "earlier"))
        offsets, rows = lists.offsets.to_numpy(), []
        for text, a, b in zip(batch.column("text"), offsets[:-1], offsets[1:], strict=True):
            words = text.as_py().encode().split()
            at = (starts[a:b, None] + bits)[(masks[a:b, None] >> bits & 1).astype(bool)]
            edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + LENGTH, minlength=len(words) + 1)
            kept = np.cumsum(edges[:-1]) == 0
            rows.append((len(words) - int(kept.sum()), b" ".join(np.array(words, object)[kept]).decode()))
        columns = zip(*rows, strict=True) if rows else [[], []]
        made = [pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.string()), strict=True)]
        yield pa.RecordBatch.from_arrays([*map(batch.column, KEY), *made], names=[*KEY, "n_removed", "kept"])


def remove_earlier_passages(docs: DataFrame, most_stretches: int = MOST_STRETCHES) -> tuple[DataFrame, DataFrame]:
    """Remove each word covered by LENGTH words that also start earlier: in a smaller ``doc_id``, or before in the same text.

    Returns all documents (``doc_id``, ``text_hash``, ``n_words`` and the
    ``sha256`` of the words joined by blanks) and the changed ones
    (``doc_id``, ``text_hash``, ``n_removed`` and the ``kept`` text). NULL counts
    as a text without words. Documents without an id come last, those that
    share one in the order of a hash of their text, and repeated rows are one document.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_hash"))
    schema = f"doc_id long, text_hash long, n_words long, sha256 string, places array<{PLACE}>"
    described = store(map_batches(texts, describe_texts, schema), "passage-texts")
    places = described.select(*KEY, F.explode("places").alias("place")).select(*KEY, "place.*")
    found = earlier_passages(texts, places, most_stretches)
    joined = texts.alias("texts").join(found.alias("found"), same_key("texts", "found")).select("texts.*", "found.found")
    return described.drop("places"), map_batches(joined, cut_passages, "doc_id long, text_hash long, n_removed long, kept string")


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once passages known from earlier ones are removed."""
    every, changed = remove_earlier_passages(read_table(spark, base_dir, "documents"))
    changed = changed.select(*KEY, "n_removed", F.sha2("kept", 256).alias("kept_sha256")).dropDuplicates(KEY)
    return every.alias("every").join(changed.alias("changed"), same_key("every", "changed"), "left").select(
        "every.doc_id", "n_words", F.coalesce("n_removed", F.lit(0).cast("long")).alias("n_removed"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
