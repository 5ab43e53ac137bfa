"""Runs in texts against a search of every stretch."""

import hashlib

import numpy as np
import pytest

from panelkit.llm import periodic


def brute_force(words):
    """All maximal stretches by their smallest period."""
    n, found = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            stop = start
            while stop + period < n and words[stop] == words[stop + period]:
                stop += 1
            if stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted((start, period, length) for (start, length), period in found.items())


def made_up():
    random = np.random.default_rng(2)
    texts = [random.choice(list("abcd"), n).tolist() for n in (0, 1, 5, 6, 40, 700)]
    for period in (1, 2, 3, 5, 12, 40, 90):
        part = random.choice(list("abcdefgh"), period).tolist()
        texts.append([*random.choice(list("abc"), 9).tolist(), *(part * 9)[: 4 * period + 7], *random.choice(list("abc"), 30).tolist()])
    fibonacci = ["a", "b"]
    while len(fibonacci) < 900:
        fibonacci += fibonacci[: int(len(fibonacci) / 1.618) + 1]
    return [*texts, ["x"] * 5000, ["x", "y", "x"] * 300, random.choice(list("ab"), 1500).tolist(), fibonacci]


@pytest.mark.parametrize("together", [True, False])
def test_equals_a_search_of_every_stretch(together):
    texts = [[w.encode() for w in words] for words in made_up()]
    found = periodic.find_runs(texts) if together else [periodic.find_runs([words])[0] for words in texts]
    for words, runs in zip(texts, found, strict=True):
        assert [(start, period, length) for start, length, period in runs.tolist()] == brute_force(words), words[:50]
    assert sum(map(len, found)) > 40


def test_grammar_extends_exactly():
    random = np.random.default_rng(3)
    words = np.concatenate([[0], random.integers(2, 5, 300), [2] * 50, [3, 4] * 60, random.integers(2, 5, 300), [1]])
    grammar = periodic.Grammar(words)
    a, b = np.sort(random.integers(1, len(words) - 1, (2, 4000)), axis=0)
    a, b = a[a < b], b[a < b]
    for step in (1, -1):
        for x, y, equal in zip(a.tolist(), b.tolist(), grammar.extend(a, b, step).tolist(), strict=True):
            n = 0
            while words[x + step * n] == words[y + step * n]:
                n += 1
            assert n == equal


def test_described_runs(spark):
    """Odd rows: no text, no words, no id, repeated rows, and a column named as one of the result."""
    text = "so " + "very, very " * 3 + "good\n" + "no " * 9
    rows = [(1, text, 0), (1, text, 0), (2, None, 0), (3, " \n", 0), (None, "a b c", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    found = {r["doc_id"]: r for r in periodic.describe_runs(docs).collect()}
    digest = [hashlib.sha256(t.encode()).hexdigest() for t in ("8,9,1\n", "so very, very very, very very, very good no", "", "a b c")]
    assert tuple(found[1]) == (1, 1, 8, 9, 1, 9000, digest[0], digest[1])
    assert tuple(found[2])[1:] == tuple(found[3])[1:] == (0, None, None, None, None, digest[2], digest[2])
    assert found[None]["collapsed_sha256"] == digest[3] and periodic.describe_runs(docs).count() == 5
    assert periodic.describe_runs(docs.where("false")).isEmpty()
