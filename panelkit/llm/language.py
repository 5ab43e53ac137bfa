"""Language identification by unigram pieces, summed over all segmentations."""

from __future__ import annotations

import os
import re
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import map_batches, read_table, store
from panelkit.llm.worker_cache import keep

#: Longer runs of letters are summed one by one, in a scaled form, and learned from in parts of this length.
SHORT_WORD = 32
#: Probability of a letter that no piece covers, in every language.
UNKNOWN = 1e-7
UNDETERMINED = "und"
LETTERS = re.compile(r"[^\W\d_]+")
WORDS_PER_STEP = 8_000
DOCUMENTS_PER_STEP = 1_000
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def count_words(text: str | None) -> Counter[str]:
    """Lower-case runs of letters of a text, each led by the vocabulary's word mark."""
    found: Counter[str] = Counter()
    for run, n in Counter(LETTERS.findall((text or "").lower())).items():
        word = run if run.isalpha() else "".join(filter(str.isalpha, run))
        found["▁" + word] += n
    return found


def hash_piece(piece: str) -> int:
    """A 64-bit hash of the letters, which grows letter by letter."""
    value = 0
    for letter in piece:
        value = (value * int(HASH_BASE) + ord(letter)) % (1 << 64)
    return value


class PieceModel:
    """Piece probabilities per language over a fixed vocabulary."""

    def __init__(self, pieces: dict[str, int], languages: list[str], probabilities: np.ndarray) -> None:
        self.pieces, self.languages = pieces, languages
        #: Mean log-probability per letter of the texts learned from, by language.
        self.usual = np.zeros(len(languages))
        self.probabilities = np.vstack([probabilities, np.full(len(languages), UNKNOWN)])
        self.key = uuid.uuid4().hex
        self.by_length = {}
        for n in range(1, max(map(len, pieces), default=1) + 1):
            own = sorted((hash_piece(piece), k) for piece, k in pieces.items() if len(piece) == n) or [(0, 0)]
            self.by_length[n] = np.array([h for h, _ in own], np.uint64), np.array([k for _, k in own], np.int32)

    def lattice(self, words: list[str]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """Between each two places of words of one length, the words that have a piece there and their pieces, nearest places first."""
        length, found = len(words[0]), {}
        letters = np.array(words, f"<U{length}").view("<u4").reshape(-1, length).T.astype(np.uint64)
        for start in range(length):
            hashed = np.zeros(len(words), np.uint64)
            for n in range(1, min(length - start, len(self.by_length)) + 1):
                hashed = hashed * HASH_BASE + letters[start + n - 1]
                hashes, pieces = self.by_length[n]
                at = np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)
                known = hashes[at] == hashed
                rows = np.flatnonzero(known | (n == 1))
                if len(rows):
                    found[start, start + n] = rows, np.where(known, pieces[at], len(self.pieces))[rows]
        return dict(sorted(found.items(), key=lambda item: item[0][1]))

    def forward(self, lattice: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]], words: int, length: int) -> np.ndarray:
        """Probability of every beginning of every word, summed over its segmentations."""
        sums = np.zeros((length + 1, words, len(self.languages)))
        sums[0] = 1
        for (start, end), (rows, pieces) in lattice.items():
            sums[end, rows] += sums[start, rows] * self.probabilities[pieces]
        return sums

    def score_long(self, word: str) -> np.ndarray:
        """Log-probability of one word of any length; the sums are scaled up on the way before they vanish."""
        letters, longest = np.array([word]).view("<u4").astype(np.uint64), len(self.by_length)
        found = np.full((longest, len(word)), -1)  # the piece of each length that ends at each letter
        hashed = np.zeros(len(word) + 1, np.uint64)
        for n, (hashes, pieces) in self.by_length.items():
            hashed = hashed[:-1] * HASH_BASE + letters[n - 1 :]
            at = np.minimum(np.searchsorted(hashes, hashed), len(hashes) - 1)
            found[n - 1, n - 1 :] = np.where(hashes[at] == hashed, pieces[at], len(self.pieces) if n == 1 else -1)
            if n == len(word):
                break
        recent, scaled = np.zeros((longest, len(self.languages))), np.zeros(len(self.languages))
        recent[0] = 1  # sums up to the last letter, the one before, and so on
        for pieces in found.T:
            lengths = np.flatnonzero(pieces >= 0)
            total = (recent[lengths] * self.probabilities[pieces[lengths]]).sum(axis=0)
            recent = np.vstack([total, recent[:-1]])
            if total.min(initial=1) < 1e-100:
                scaled += np.log(total)
                recent /= total
        return np.log(recent[0]) + scaled

    def score(self, words: list[str]) -> np.ndarray:
        """Log-probability of each word in each language."""
        scores = np.empty((len(words), len(self.languages)))
        for rows in steps_of_one_length(words):
            some = [words[k] for k in rows]
            if len(some[0]) > SHORT_WORD + 1:
                scores[rows] = [self.score_long(word) for word in some]
                continue
            scores[rows] = np.log(np.maximum(self.forward(self.lattice(some), len(some), len(some[0]))[-1], 1e-300))
        return scores

    def expect(self, words: list[str], counts: np.ndarray) -> np.ndarray:
        """Expected uses of each piece in each language, given how often each word occurs there."""
        uses = np.zeros_like(self.probabilities)
        for rows in steps_of_one_length(words):
            some = [words[k] for k in rows]
            lattice = self.lattice(some)
            forward = self.forward(lattice, len(some), len(some[0]))
            backward = np.zeros_like(forward)
            backward[-1] = counts[rows] / np.maximum(forward[-1], 1e-300)
            for (start, end), (own, pieces) in reversed(lattice.items()):
                through = self.probabilities[pieces] * backward[end, own]
                backward[start, own] += through
                np.add.at(uses, pieces, forward[start, own] * through)
        return uses[: len(self.pieces)]


def steps_of_one_length(words: list[str]) -> Iterator[list[int]]:
    """Indexes of the words, in groups of equally long ones."""
    by_length = defaultdict(list)
    for k, word in enumerate(words):
        by_length[len(word)].append(k)
    for rows in by_length.values():
        for at in range(0, len(rows), WORDS_PER_STEP):
            yield rows[at : at + WORDS_PER_STEP]


def read_pieces(vocabulary_file: str) -> dict[str, int]:
    """Pieces of a SentencePiece vocabulary that are lower-case letters, with or without the word mark."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary_file)
    pieces = (model.id_to_piece(k) for k in range(model.get_piece_size()))
    fitting = (p for p in pieces if (p == "▁" or p.removeprefix("▁").isalpha()) and p == p.lower())
    return {piece: k for k, piece in enumerate(dict.fromkeys(fitting))}


def sample_labelled(docs: DataFrame, per_language: int) -> DataFrame:
    """About ``per_language`` labelled documents of each language, chosen by the hash of their ids."""
    labelled = docs.where("lang is not null and text is not null")
    share = labelled.groupBy("lang").agg((F.lit(float(per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    return labelled.join(share, "lang").where(draw < F.col("share")).select("lang", "text")


def learn(docs: DataFrame, vocabulary_file: str, per_language: int = 400, rounds: int = 3) -> PieceModel:
    """Fit piece probabilities to the labelled documents of ``docs`` by expectation maximisation.

    At most about ``per_language`` documents of each language are used. Word
    counts stay in Spark; each round gathers one number per piece and language.
    """

    def words_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[tuple[str, str]] = Counter()
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for word, n in count_words(text).items():
                    for at in range(0, len(word), SHORT_WORD + 1):
                        found[lang, word[at : at + SHORT_WORD + 1]] += n
            rows = [(lang, word, n) for (lang, word), n in found.items()]
            columns = list(zip(*rows, strict=True)) or [[], [], []]
            types = (pa.string(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=["lang", "word", "n"])

    counted = map_batches(sample_labelled(docs, per_language), words_of, "lang string, word string, n long")
    counted = store(counted.groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    languages = sorted(row["lang"] for row in counted.select("lang").distinct().collect())
    pieces = read_pieces(vocabulary_file)
    model = PieceModel(pieces, languages, np.full((len(pieces), len(languages)), 1 / max(len(pieces), 1)))
    for _ in range(rounds if languages else 0):

        def expected(batches: Iterator[pa.RecordBatch], model: PieceModel = model) -> Iterator[pa.RecordBatch]:
            uses = np.zeros((len(model.pieces), len(model.languages)))
            for batch in batches:
                for at in range(0, batch.num_rows, WORDS_PER_STEP):
                    part = batch.slice(at, WORDS_PER_STEP)
                    counts = np.zeros((part.num_rows, len(model.languages)))
                    rows = [model.languages.index(lang) for lang in part.column("lang").to_pylist()]
                    counts[range(part.num_rows), rows] = part.column("n").to_numpy()
                    uses += model.expect(part.column("word").to_pylist(), counts)
            cells = np.flatnonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(uses.ravel()[cells])], names=["cell", "uses"])

        spread = counted.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        totals = map_batches(spread, expected, "cell long, uses double").groupBy("cell").agg(F.sum("uses").alias("uses")).toPandas()
        uses = np.full(len(pieces) * len(languages), 0.1)
        uses[totals["cell"].to_numpy()] += totals["uses"].to_numpy()
        uses = uses.reshape(len(pieces), len(languages))
        model = PieceModel(pieces, languages, uses / uses.sum(axis=0))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = batch.column("word").to_pylist(), batch.column("n").to_numpy()
            own = [model.languages.index(lang) for lang in batch.column("lang").to_pylist()]
            rated = model.score(words)[range(len(words)), own] * n
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(rated), pa.array(n * list(map(len, words)))], names=["lang", "rated", "letters"])

    if languages:
        rated = map_batches(counted, rate, "lang string, rated double, letters long").groupBy("lang")
        usual = {row["lang"]: row["usual"] for row in rated.agg((F.sum("rated") / F.sum("letters")).alias("usual")).collect()}
        model.usual = np.array([usual[lang] for lang in languages])
    return model


class ScoredWords:
    """Scores of the words that a worker has met, one row each."""

    def __init__(self, model: PieceModel) -> None:
        self.model, self.rows, self.scores = model, {}, np.empty((0, len(model.languages)), np.float32)

    def learn(self, words: set[str], most: int) -> None:
        if len(self.rows) > most:
            self.__init__(self.model)
        if new := list(words.difference(self.rows)):
            self.rows.update(zip(new, range(len(self.rows), len(self.rows) + len(new)), strict=True))
            self.scores = np.vstack([self.scores, self.model.score(new).astype(np.float32)])

    def predict(self, words: Counter[str]) -> tuple[str, float, int, float]:
        letters = sum(len(word) * n for word, n in words.items())
        if not words or not self.model.languages:
            return UNDETERMINED, 0.0, letters, 0.0
        rows = np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))
        total = np.fromiter(words.values(), float, len(words)) @ self.scores[rows]
        odds = np.exp(total - total.max())
        best = int(total.argmax())
        return self.model.languages[best], float(odds.max() / odds.sum()), letters, float(total[best] / letters - self.model.usual[best])


def identify(docs: DataFrame, model: PieceModel, most_words: int = 300_000) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the probability of that language given the whole text.

    ``score`` only compares the learned languages. ``fit`` tells texts in other
    languages: the mean log-probability of the text's ``letters`` (with one mark
    a word), less that of the texts learned from.
    NULL texts, texts without a letter and models without a language give
    ``und`` with score 0. Each worker remembers about ``most_words`` scored words.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scored = keep(("words", model.key), lambda: ScoredWords(model))
        for whole in batches:
            for at in range(0, whole.num_rows, DOCUMENTS_PER_STEP):
                batch = whole.slice(at, DOCUMENTS_PER_STEP)
                found = [count_words(text.as_py()) for text in batch.column("text")]
                scored.learn(set().union(*found), most_words)
                made = map(pa.array, zip(*map(scored.predict, found), strict=True))
                yield pa.RecordBatch.from_arrays([*batch.columns, *made], names=schema.names)

    added = {"lang_pred": F.lit(""), "score": F.lit(0.0), "letters": F.lit(0).cast("long"), "fit": F.lit(0.0)}
    schema = docs.select("*", *(value.alias(name) for name, value in added.items())).schema
    return map_batches(docs, predict, schema)


def held_out() -> Column:
    """Whether a document is kept from learning: a fifth of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn_from_unheld(docs: DataFrame, vocabulary_file: str) -> PieceModel:
    """Learn from the documents that are not held out."""
    return learn(docs.select("doc_id", "text", "lang").where(~held_out()), vocabulary_file)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from four fifths of them."""
    docs = read_table(spark, base_dir, "documents")
    model = learn_from_unheld(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    predicted = identify(docs.select("doc_id", "text", held_out().alias("held_out")), model)
    return predicted.select("doc_id", "held_out", "lang_pred", "score")
