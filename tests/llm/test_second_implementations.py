"""Corpus operators against plain Python versions of the same rules, on made-up rows."""

import hashlib
import re
from bisect import bisect_left, insort
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import mixing, packing, pseudonyms, secret_scan, simhash


def test_secrets_equal_plain_patterns(spark):
    """Texts of random fragments; all credentials in them are made up for the test."""
    random = np.random.default_rng(5)
    parts = ["password", "Api_Key", "APIKEY", "secret", "token", '"', "'", " ", "  ", ":", "=", " = ", "\n", "é", "AKIA", "ABCDEF0123456789", "deadbeef", "0123456789ab", "x-y_z/.", "hunter2"]
    texts = [None, "", *("".join(random.choice(parts, random.integers(1, 40))) for _ in range(600))]
    docs = spark.createDataFrame([(k, text, f"s{k % 5}") for k, text in enumerate(texts)], "doc_id long, text string, source string")
    assign = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    found = {r["doc_id"]: {(s["start"], s["kind"], s["stop"]) for s in r["secret_spans"] or () if s["kind"] < 3} for r in secret_scan.find_secrets(docs).collect()}
    for k, text in enumerate(texts):
        text = text or ""
        expected = {(m.start(), 0, m.end()) for m in re.finditer(assign, text) if len(m[2]) >= 12}
        expected |= {(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18}
        expected |= {(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16}
        assert found[k] == expected, text
    assert sum(map(len, found.values())) > 300


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 400, "ä": 30, None: 700}, {"B": 1, "a": 1, "c": 1000, "d": 3, "": 50}, {None: 12}])
def test_targets_of_a_mix(spark, sizes):
    """Weights 5, 2, 1 in order of the sources; what exceeds three times a source is shared again."""
    rows = [(k, "word", source) for source, n in sizes.items() for k in range(n)]
    docs = spark.createDataFrame([(k, text, source) for k, (_, text, source) in enumerate(rows)], "doc_id long, text string, source string")
    order = sorted(sizes, key=lambda source: (source is None, (source or "").encode("utf-32-be")))
    weights = {source: (5, 2, 1)[k % 3] for k, source in enumerate(order)}
    targets, full = {}, set()
    while not targets or any(targets[s] > 3 * sizes[s] for s in order if s not in full):
        full |= {s for s in targets if targets[s] > 3 * sizes[s]}
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in full)
        open_weight = sum(weights[s] for s in order if s not in full)
        targets = {s: 3.0 * sizes[s] if s in full else left * weights[s] / open_weight for s in order}
    mixed = {r["doc_id"]: r for r in mixing.mix(docs).collect()}
    for source, n in sizes.items():
        own = [mixed[k] for k, (_, _, of) in enumerate(rows) if of == source]
        assert {r["source_size"] for r in own} == {n} and {round(r["target"], 6) for r in own} == {round(targets[source], 6)}
        assert abs(sum(r["copies"] for r in own) - targets[source]) <= 1


def feistel(number, kind, high, low, key, undo=False):
    h, rest = divmod(number, low)
    for i in range(10, 0, -1) if undo else range(1, 11):
        other, size = (rest, high) if i % 2 == 0 else (h, low)
        added = int(hashlib.sha256(f"{key}|{kind}|{high}|{low}|{i}|{other}".encode()).hexdigest()[:14], 16) * (-1 if undo else 1)
        h, rest = ((h + added) % high, rest) if i % 2 == 0 else (h, (rest + added) % low)
    return h * low + rest


def test_pseudonyms_can_be_undone_with_the_key(spark):
    """Addresses and telephone numbers are made up for the test."""
    random = np.random.default_rng(2)
    ips, phones = random.integers(0, 1 << 32, 200).tolist(), random.integers(10**9, 10**10, 200).tolist()
    texts = [".".join(str(n >> s & 255) for s in (24, 16, 8, 0)) for n in ips] + [re.sub(r"(...)(...)(....)", r"\1-\2-\3", str(n)) for n in phones]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "id long, text string")
    shown = [r["text"] for r in pseudonyms.pseudonymise(docs, "a key").orderBy("id").collect()]
    for n, text in zip(ips, shown[:200], strict=True):
        new = int.from_bytes(map(int, text.split(".")))
        assert new == feistel(n, "ip", 1 << 16, 1 << 16, "a key") and n == feistel(new, "ip", 1 << 16, 1 << 16, "a key", undo=True)
    for n, text in zip(phones, shown[200:], strict=True):
        new = int(text.replace("-", ""))
        assert new == feistel(n, "phone", 10**5, 10**5, "a key") and n == feistel(new, "phone", 10**5, 10**5, "a key", undo=True)


@pytest.mark.parametrize("seed, most", [(1, 100), (2, 60), (3, 30), (4, 100)])
def test_as_few_sequences_as_plain_best_fit(spark, seed, most):
    lengths = np.random.default_rng(seed).integers(1, most + 1, 3000).tolist()
    gaps, sequences = [], 0
    for length in sorted(lengths, reverse=True):
        at = bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else 100
        sequences += gap == 100
        if gap > length:
            insort(gaps, gap - length)
    packed = packing.pack_pieces(spark.createDataFrame([(n,) for n in lengths], "length int"), 100).collect()
    assert len({r["sequence_id"] for r in packed}) <= sequences and sorted(r["length"] for r in packed) == sorted(lengths)


@pytest.mark.parametrize("most_members", [2, 5, 64])
def test_links_equal_brute_force(spark, most_members):
    """Fingerprints around a few centres, so that cells hold one, a few or many."""
    random = np.random.default_rng(7)
    prints = set()
    for centre, n in zip(random.integers(0, 1 << 63, 40).tolist(), (1, 2, 5, 60) * 10, strict=True):
        prints |= {centre ^ sum(1 << int(b) for b in random.choice(64, random.integers(0, 4), replace=False)) for _ in range(n)}
    table = spark.createDataFrame([(simhash.signed(p),) for p in prints], "fingerprint long")

    def groups(edges):
        root = {p: p for p in prints}

        def find(p):
            while root[p] != p:
                p = root[p]
            return p

        for a, b in edges:
            a, b = sorted((find(a), find(b)))
            root[b] = a
        return {p: find(p) for p in prints}

    close = {(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2}
    found = [(r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in simhash.links(table, most_members=most_members).collect()]
    assert groups(found) == groups(close) and len(set(groups(close).values())) > 40
    if most_members == 64:
        assert Counter(len({a, b}) for a, b in found) == {2: len(found)}


def test_manhattan_distance_of_ones_per_segment(spark):
    random = np.random.default_rng(9)
    pairs = [(int(a), int(a) ^ (int(b) & int(c))) for a, b, c in random.integers(0, 1 << 63, (300, 3))] + [(0, (1 << 63) - 1), (0, 0)]
    table = spark.createDataFrame([(k, a, b) for k, (a, b) in enumerate(pairs)], "k long, a long, b long")
    found = table.select("k", simhash.manhattan(simhash.embed(F.col("a")), simhash.embed(F.col("b"))).alias("d")).orderBy("k").collect()
    ones = [[sum(abs((a >> s & 3).bit_count() - (b >> s & 3).bit_count()) for s in range(0, 64, 2))] for a, b in pairs]
    assert [[r["d"]] for r in found] == ones
