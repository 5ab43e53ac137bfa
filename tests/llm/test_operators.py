"""Corpus operators on small made-up tables, odd rows included, against brute force."""

import os
import re
from collections import Counter
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelkit.llm import code_search, exact_search, language, mixing, packing, pseudonyms, repeats, secret_scan, simhash, token_files

DOCS = "doc_id long, text string, lang string, source string, score string"
WORDS = {"en": "the quick brown fox jumps over that lazy dog with them".split(), "de": "der schnelle braune fuchs springt nicht über einen hund".split()}


def made_up(seed=1, n=60):
    """Random sentences in two languages, with copies, blanks and NULLs. The credential and the addresses are made up for the test."""
    random, rows = np.random.default_rng(seed), []
    for k in range(n):
        lang = ("en", "de")[k % 2]
        rows.append((k, " ".join(random.choice(WORDS[lang], 5 + 3 * k)), lang, f"src{k % 4}" if k % 9 else None, "x"))
    copy = rows[-1][1]
    odd = [None, "", " \n", copy, copy + " end", "12 !?", "é" * 900, 'token = "0123456789abcdef0123" Ab3dE6gH9jK2mN5pQ8sT1vW4yZ7b']
    return rows + [(n + k, text, None, "src0", None) for k, text in enumerate(odd)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_languages(docs, nothing):
    model = language.learn(docs, tokenizer("piece_bpe_32k.model"))
    found = {r["doc_id"]: r for r in language.identify(docs.drop("score"), model).collect()}
    assert all(found[k]["lang_pred"] == lang for k, _, lang, *_ in made_up() if lang)
    assert all((found[60 + k]["lang_pred"], found[60 + k]["score"]) == ("und", 0.0) for k in (0, 1, 2, 5))
    assert all(0 <= r["score"] <= 1 for r in found.values())
    untrained = language.learn(nothing, tokenizer("piece_bpe_32k.model"))
    assert {r["lang_pred"] for r in language.identify(docs.drop("score"), untrained).collect()} == {"und"}


def test_forward_sums_all_segmentations():
    model = language.PieceModel({"▁": 0, "▁a": 1, "a": 2, "ab": 3, "b": 4}, ["x"], np.array([[0.1], [0.2], [0.3], [0.15], [0.25]]))
    assert np.exp(model.score(["▁ab"])[0, 0]) == pytest.approx(0.1 * 0.3 * 0.25 + 0.2 * 0.25 + 0.1 * 0.15)


def test_runs_of_any_length_are_summed_whole():
    """Beyond the short words, where plain sums would vanish, too."""
    model = language.PieceModel({"▁": 0, "a": 1, "aa": 2, "aaa": 3}, ["x", "y"], np.array([[0.1, 0.2], [0.3, 0.01], [0.2, 0.02], [0.1, 0]]))
    for n in (1, 31, 33, 40, 3000):
        logs = []
        for mark, one, two, three in ((0.1, 0.3, 0.2, 0.1), (0.2, 0.01, 0.02, 0)):
            last, log = [mark, 0, 0], 0.0
            for _ in range(n):
                total = last[0] * one + last[1] * two + last[2] * three
                log += np.log(total)
                last = [1, last[0] / total, last[1] / total]
            logs.append(log + np.log(last[0]))
        assert model.score(["▁" + "a" * n])[0] == pytest.approx(logs)


def test_held_out_accuracy(spark):
    """Learned from one half of made-up documents, the other half is told right."""
    docs = spark.createDataFrame(made_up(n=200), DOCS).where("doc_id < 200").drop("score")
    model = language.learn(docs.where("doc_id % 4 < 2"), tokenizer("piece_bpe_32k.model"))
    found = language.identify(docs.where("doc_id % 4 >= 2"), model)
    assert found.where("lang = lang_pred").count() >= 0.97 * found.count() > 90


def test_long_pieces_count():
    model = language.PieceModel({"▁": 0, "▁international": 1}, ["x"], np.array([[0.1], [0.2]]))
    assert np.exp(model.score(["▁international"])[0, 0]) == pytest.approx(0.2)
    assert max(map(len, language.read_pieces(tokenizer("piece_bpe_32k.model")))) > 8


def test_repeated_passages(spark, docs, nothing):
    rows = {r["doc_id"]: r for r in repeats.remove_repeats(docs).collect()}
    texts = {k: (text or "").encode() for k, text, *_ in made_up()}
    seen = Counter(text[i : i + 400] for text in texts.values() for i in range(len(text) - 399))
    for k, text in texts.items():
        covered = {i + j for i in range(len(text) - 399) if seen[text[i : i + 400]] > 1 for j in range(400)}
        assert rows[k]["kept"] == bytes(b for i, b in enumerate(text) if i not in covered), k
        assert (rows[k]["n_bytes"], rows[k]["n_removed"]) == (len(text), len(covered))
    assert len(rows) == len(texts) and repeats.remove_repeats(nothing).isEmpty()


def test_repeated_rows_lose_their_text(spark):
    rows = [(1, "ab cd " * 3 + "".join(map(str, range(300))))] * 3 + [(None, "x" * 399)] * 2
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], len(r["kept"])) for r in found) == Counter({(1, 0): 3, (None, 399): 2})


def test_secrets(docs, nothing):
    found = {r["doc_id"]: r for r in secret_scan.find_secrets(docs).collect()}
    assert len(found) == 68 and [(s["kind"], s["start"], s["stop"]) for s in found[67]["secret_spans"]] == [(0, 0, 29), (2, 9, 29), (3, 31, 59)]
    redacted = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert redacted.pop(67) == '[SECRET]" [SECRET]' and redacted == {k: text for k, text, *_ in made_up() if k != 67}
    assert secret_scan.find_secrets(nothing).isEmpty()


def test_copied_examples_are_not_secrets(spark):
    rows = [(k, "password: made-up-example-1", "en", f"src{k}", None) for k in range(6)]
    docs = spark.createDataFrame(rows, DOCS)
    assert {tuple(r["live"]) for r in secret_scan.find_secrets(docs).collect()} == {()}


def test_examples_copied_within_one_source_are_not_secrets(spark):
    """Both passwords are made up for the test."""
    rows = [(k, "password: made-up-example-1" if k < 50 else "password: made-up-example-2", "en", "src0", None) for k in range(53)]
    docs = spark.createDataFrame(rows, DOCS)
    assert {r["doc_id"] for r in secret_scan.find_secrets(docs).collect() if r["live"]} == {50, 51, 52}
    assert sum("[SECRET]" in r["text"] for r in secret_scan.redact_secrets(docs).collect()) == 3


def test_mix(docs, nothing):
    rows = mixing.mix(docs).collect()
    assert len(rows) == 68 and sum(r["size"] for r in rows) == sum(len(re.findall(r"[^ \t-\r]+", t or "")) for _, t, *_ in made_up())
    for size, target in {(r["source_size"], r["target"]) for r in rows}:
        own = [r for r in rows if r["source_size"] == size]
        assert abs(sum(r["size"] * r["copies"] for r in own) - target) <= max(r["size"] for r in own)
        assert max(r["copies"] for r in own) <= 3
    assert mixing.mix(nothing).isEmpty()


def test_pseudonyms(spark, docs, nothing):
    texts = ["jo@mail.example.com", "4539148803436467 and 4539 1488 0343 6467", "4539148803436466", "2021-02-28 2021-02-30", "10.0.0.1 999.0.0.1", "123-45-6789"]
    made = spark.createDataFrame([(k, t, None, None, None) for k, t in enumerate(texts)], DOCS)
    found = [r for r in pseudonyms.pseudonymise(made, "key").orderBy("doc_id").collect()]
    assert [r["pii_kinds"] for r in found] == [["email"], ["card", "card"], [], ["date"], ["ip"], ["ssn"]]
    first, second = found[1]["text"].split(" and ")
    assert first == second.replace(" ", "") != "4539148803436467" and found[2]["text"] == texts[2]
    assert found[3]["text"].endswith(" 2021-02-30") and re.fullmatch(r"\d{4}-\d\d-\d\d 2021-02-30", found[3]["text"])
    clean = pseudonyms.pseudonymise(docs, "key").where("size(pii_kinds) = 0")
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {k: t for k, t, *_ in made_up()}
    assert pseudonyms.pseudonymise(nothing, "key").isEmpty()


def test_cards_beside_other_digits(spark):
    """The card numbers are made up for the test; ``#`` stands for one in the text."""
    cards = ["4111 1111 1111 1111", "4111111111111111", "3782 822463 10005", "4111-1111-1111-1111"]
    around = ["card # 12/27", "# 123", "1 #", "12 # 123 12/27", "12 34 56 #", "# 2021-02-30", "# 123.45", "# # 7", "1234 5678 # 99 x"]
    rows = [(text, card) for text in around for card in cards] + [("2014 2015 2016 2017 2018", "none"), ("1 " * 20_000 + "#", cards[0])]
    made = spark.createDataFrame([(k, text.replace("#", card)) for k, (text, card) in enumerate(rows)], "id long, text string")
    for (text, card), row in zip(rows, pseudonyms.pseudonymise(made, "key").orderBy("id").collect(), strict=True):
        shape = re.escape(text).replace(r"\#", "(" + re.sub("[0-9]", "[0-9]", re.escape(card)) + ")")
        found = re.fullmatch(shape, row["text"])
        assert row["pii_kinds"] == ["card"] * text.count("#") and found and card not in found.groups(), (text[-40:], card, row["text"][-60:])
    both = spark.createDataFrame([("4111 1111 1111 1111 2021-02-28 123-45-6789 415-555-2671",)], "text string")
    assert pseudonyms.pseudonymise(both, "key").first()["pii_kinds"] == ["card", "date", "ssn", "phone"]


def test_dates_of_all_years(spark):
    """Dates of every four-digit year are replaced, by different dates for different ones."""
    days = [date.fromordinal(n).isoformat() for n in (*range(1, 40_000, 40), *range(40_000, date.max.toordinal(), 5_003), date.max.toordinal())]
    made = pseudonyms.pseudonymise(spark.createDataFrame([(day,) for day in days], "text string"), "key").collect()
    assert all(r["pii_kinds"] == ["date"] and date.fromisoformat(r["text"]) for r in made)
    assert len({r["text"] for r in made}) == len(days) and sum(r["text"] == day for r, day in zip(made, days, strict=True)) < 5


def test_pseudonyms_permute(spark):
    """All addresses of a small range keep different pseudonyms."""
    made = spark.range(3000).select("id", F.concat(F.lit("10.0."), F.floor(F.col("id") / 256), F.lit("."), F.col("id") % 256).alias("text"))
    assert pseudonyms.pseudonymise(made, "key").select("text").distinct().count() == 3000


def vectors(spark, n=700, width=16):
    random = np.random.default_rng(3)
    made = random.normal(size=(n, width)) * random.lognormal(sigma=0.4, size=(n, 1))
    made[5] = made[6]
    rows = [(k, v.tolist()) for k, v in enumerate(made)]
    odd = [(n, None), (n + 1, [float("nan")] * width), (n + 2, [None] * width), (n + 3, [float("inf")] * width)]
    return made, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_vector_searches(spark):
    made, table = vectors(spark)
    queries = table.where("vec_id % 7 = 0")
    levels = exact_search.to_levels(made)
    exact = exact_search.exact_top_k(queries, table, 5, exact_search.to_levels, whole=True).collect()
    near = code_search.near_vectors(queries, table, 10, codes=8, least=100).collect()
    hits = 0
    for query in range(0, 700, 7):
        for scores, rows, k in ((levels @ levels[query], exact, 5), (made @ made[query], near, 10)):
            best = [int(c) for c in np.lexsort((np.arange(700), -scores)) if c != query][:k]
            own = [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == query]
            if k == 5:
                assert own == best
            hits += len(set(own) & set(best)) if k == 10 else 0
    assert hits >= 0.9 * 100 * 10
    none = table.where("false")
    assert exact_search.exact_top_k(none, none, 5).isEmpty() and code_search.near_vectors(none, none, 5).isEmpty()


def test_vector_searches_on_odd_vectors(spark):
    """Empty vectors take no part, widths are kept apart, and large whole numbers keep their last digits."""
    big = 1 << 29
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, []), (3, [1.0, 0.0, 2.0]), (4, [0.5, 0.5, 0.5]), (5, [float(big), 1.0]), (6, [big + 1.0, 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = exact_search.exact_top_k(table, table, 9, whole=True).where("query_id in (3, 5)").collect()
    whole = {(r["query_id"], r["vec_id"]): r["score"] for r in found if r["query_id"] == 5}
    assert whole == {(5, 0): big + 2, (5, 1): 3 * big + 1, (5, 6): big * (big + 1) + 1}
    near = code_search.near_vectors(table, table, 9).collect()
    assert {(r["query_id"], r["vec_id"]) for r in near} == {(a, b) for g in ((0, 1, 5, 6), (3, 4)) for a in g for b in g if a != b}


def test_many_equal_vectors(spark):
    """The copies with the smallest ids are found, whether or not the query is one of them."""
    rows = [(k, [1.0, 1.0]) for k in range(100, 400)] + [(k, [0.1 * k, -1.0]) for k in range(9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(5)
    found = code_search.near_vectors(table.where("vec_id in (8, 100, 399)"), table, 3).orderBy("query_id", "rank").collect()
    near = {q: [r["vec_id"] for r in found if r["query_id"] == q] for q in (8, 100, 399)}
    assert near == {8: [7, 6, 5], 100: [101, 102, 103], 399: [100, 101, 102]}


def test_recall_with_the_settings_of_the_query(spark):
    random = np.random.default_rng(8)
    made = random.normal(size=(9000, 64))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(made)], "vec_id long, embedding array<double>")
    rows, hits = code_search.near_vectors(table.where("vec_id % 100 = 0"), table, 20, fit_rows=5000).collect(), 0
    assert len(rows) == len({(r["query_id"], r["vec_id"]) for r in rows}) == 20 * 90
    for query in range(0, 9000, 100):
        best = [c for c in np.argsort(-(made @ made[query])).tolist() if c != query][:20]
        hits += len(set(best) & {r["vec_id"] for r in rows if r["query_id"] == query})
    assert hits >= 0.9 * 20 * 90


def test_token_files_round_trip(spark, docs, nothing, tmp_path):
    path = f"file://{tmp_path}/tokens"
    token_files.write_token_files(docs, path, tokenizer("word_bpe_49k.json"), end_id=1)
    rows = token_files.read_token_files(spark, path).orderBy("start").collect()
    from tokenizers import Tokenizer

    whole, start = Tokenizer.from_file(tokenizer("word_bpe_49k.json")), 0
    for row, (k, text, *_) in zip(rows, made_up(), strict=True):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row["doc_id"], row["start"], row["ids"]) == (k, start, ids)
        start += len(ids)
    token_files.write_token_files(nothing, f"{path}-none", tokenizer("word_bpe_49k.json"), end_id=1)
    assert token_files.read_token_files(spark, f"{path}-none").isEmpty()


def test_near_duplicates(docs, nothing):
    found = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {k: r["fingerprint"] % (1 << 64) for k, r in found.items()}
    smallest, before = {k: k for k in prints}, None
    while smallest != before:
        before = dict(smallest)
        for a in prints:
            smallest[a] = min(smallest[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 2)
    assert {k: r["component_id"] for k, r in found.items()} == smallest
    assert {found[k]["component_id"] for k in (60, 61, 62)} == {60} and found[63]["component_id"] == 59
    assert simhash.near_duplicates(nothing).isEmpty()


def test_packing(docs, nothing):
    rows = packing.pack_documents(docs, tokenizer("byte_bpe_50k.json"), capacity=64).collect()
    used = Counter()
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == used[r["sequence_id"]]
        used[r["sequence_id"]] += r["length"]
    assert max(used.values()) <= 64 and len(used) <= 1.1 * sum(used.values()) / 64 + 1
    assert packing.pack_documents(nothing, tokenizer("byte_bpe_50k.json")).isEmpty()


def test_only_learned_languages_stay(spark, docs):
    polish = "wczoraj wieczorem poszliśmy nad rzekę żeby zobaczyć zachód słońca i odpocząć po długim dniu pracy"
    more = docs.unionByName(spark.createDataFrame([(100, polish, None, "src0", None), (101, "fox", None, "src0", None)], DOCS))
    kept = {r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, more, "").collect()}
    assert kept >= {*range(60), 101} and 100 not in kept
    with pytest.raises(ValueError, match="label"):
        corpus_pipeline.keep_known_languages(spark, docs.withColumn("lang", F.lit(None).cast("string")), "")


def test_one_document_of_each_group_stays(spark):
    """Different texts may share an id, and copies may have none."""
    first, second, third = (" ".join(np.random.default_rng(k).permutation(WORDS["en"] * 3)) for k in range(3))
    rows = [(1, first), (1, second), (2, first), (None, third), (None, third), (None, second), (1, first)]
    docs = spark.createDataFrame([(k, text, "en", "src0", None) for k, text in rows], DOCS).repartition(3)
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").select("doc_id", "text").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (1, second), (None, third)])


def test_pipeline_stages(spark, docs, nothing):
    """Columns with names that the operators use themselves pass through; repeated rows and NULL ids do no harm."""
    more = docs.withColumn("copies", F.lit(7)).withColumn("live", F.lit("y"))
    more = more.unionByName(more.where("doc_id = 3")).unionByName(more.where("doc_id = 4").withColumn("doc_id", F.lit(None).cast("long")))
    for start in (more, nothing):
        at = start
        for name, stage in corpus_pipeline.STAGES:
            after = stage(spark, at, "")
            if name != "sequence packing":
                assert after.columns == start.columns, name
            at = after
        assert at.isEmpty() == (start is nothing)
