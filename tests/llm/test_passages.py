"""Removal of passages known from earlier documents, against a plain look-up of every passage."""

import numpy as np
import pytest

from panelkit.llm import passages


def made_up():
    """Texts of few words, so that parts of passages repeat everywhere; the ids are not in the order of the rows."""
    random = np.random.default_rng(5)
    words = [f"w{k}" for k in range(6)] + ["é", "naïve"]
    shared = " ".join(random.choice(words, 70))
    texts = [" ".join(random.choice(words, n)) for n in (0, 19, 20, 21, 300, 900)]
    for k in range(25):
        cut = shared.split()[k % 9 : 70 - k % 7]
        texts.append(" \n".join([*random.choice(words, k), *cut, *random.choice(words, 40 - k)]))
    loop = " ".join(["a", "b", "c"] * 40)
    return list(zip(random.permutation(len(texts) + 6).tolist(), [*texts, None, "", " \t", loop, texts[5], texts[5] + " end"], strict=True))


def brute_force(rows):
    seen, kept = set(), {}
    for doc_id, text in sorted(rows):
        words, covered = (text or "").encode().split(), set()
        for k in range(len(words) - passages.LENGTH + 1):
            passage = tuple(words[k : k + passages.LENGTH])
            if passage in seen:
                covered.update(range(k, k + passages.LENGTH))
            seen.add(passage)
        kept[doc_id] = len(covered), b" ".join(w for k, w in enumerate(words) if k not in covered).decode()
    return kept


@pytest.mark.parametrize("most_stretches", [passages.MOST_STRETCHES, 3])
def test_equals_looking_up_every_passage(spark, most_stretches):
    """Also when crowded grams are looked up passage by passage."""
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    every, changed = passages.remove_earlier_passages(docs, most_stretches)
    expected = brute_force(rows)
    found = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in changed.collect()}
    assert found == {k: v for k, v in expected.items() if v[0]} and len(found) > 25
    assert {r["doc_id"]: r["n_words"] for r in every.collect()} == {k: len((t or "").split()) for k, t in rows}


def test_odd_rows(spark):
    """Repeated rows are one document, those without an id come last, and other columns do no harm."""
    text = " ".join(f"w{k}" for k in range(30))
    rows = [(1, text, 5), (1, text, 5), (2, text, 6), (None, text, 7), (None, None, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gram int")
    found = passages.remove_earlier_passages(docs)[1].select("doc_id", "n_removed", "kept").distinct().collect()
    assert {tuple(r) for r in found} == {(2, 30, ""), (None, 30, "")}
    assert passages.remove_earlier_passages(docs.where("false"))[1].isEmpty()


def test_automaton_knows_first_places():
    automaton = passages.SuffixAutomaton()
    for place, text in ((0, "a b a b c"), (10, "b c a b"), (20, "x a b c")):
        automaton.add(text.split(), place)
    assert list(automaton.first_ends("q a b c a".split(), 2)) == [(2, 1), (3, 4), (4, 12)]
