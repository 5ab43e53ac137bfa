"""Stretches of text that repeat themselves, found through a grammar of each text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import map_batches

#: A run holds its period at least so often, and is at least so many words long.
LEAST_REPEATS, LEAST_WORDS = 4, 6
#: Texts are searched together up to about this many words; a longer text is searched alone.
WORDS_PER_STEP = 200_000
RUNS = "array<struct<start: long, length: long, period: long>>"


class Grammar:
    """A run-length grammar by recompression: blocks of one symbol, then pairs of neighbours, become new symbols.

    What is merged depends on the symbols alone, so equal stretches get equal
    symbols but for a few at their ends. All levels lie in flat arrays, one
    after the other; a node's neighbours on its level are next to it.
    """

    def __init__(self, symbols: np.ndarray) -> None:
        levels, at, turn, idle = [], 0, 0, 0
        self.symbol, sizes, new = [symbols], [np.ones(len(symbols), np.int64)], int(symbols.max(initial=0)) + 1
        while idle < 6 and len(symbols) > 1:
            if turn % 2 == 0:
                starts = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            else:  # a pair has its left symbol in one half of all symbols and its right one in the other
                factor = np.uint64(0x9E3779B97F4A7C15 * turn % (1 << 64))  # odd, as turn is
                half = symbols.astype(np.uint64) * factor >> np.uint64(63)
                starts = np.flatnonzero(np.append(True, half[1:] <= half[:-1]))
            turn += 1
            lengths = np.diff(np.append(starts, len(symbols)))
            merged = lengths > 1
            if not merged.any():
                idle += 1
                continue
            idle, first = 0, starts[merged]
            second = lengths[merged] if turn % 2 else symbols[first + 1]
            _, names = np.unique(symbols[first] * (new + len(symbols)) + second, return_inverse=True)
            upper = symbols[starts]
            upper[merged] = names + new
            new += int(names.max()) + 1
            parents = np.repeat(np.arange(len(starts)), lengths)
            place = np.arange(len(symbols)) - starts[parents]
            reach = np.stack([place, lengths[parents] - 1 - place])
            levels.append((parents + at + len(symbols), starts + at, lengths, reach, np.full(len(symbols), turn % 2 == 1)))
            at += len(symbols)
            sizes.append(np.add.reduceat(sizes[-1], starts))
            symbols = upper
            self.symbol.append(symbols)
            if len(names) and len(np.unique(symbols)) == len(symbols):
                break
        none = np.full(len(symbols), -1)
        self.leaves = len(self.symbol[0])
        self.symbol, self.size = np.concatenate(self.symbol), np.concatenate(sizes)
        self.parent = np.concatenate([*(level[0] for level in levels), none])
        firsts = np.concatenate([np.full(self.leaves, -1), *(level[1] for level in levels)])
        #: First and last child, and the siblings before and after.
        self.child = np.stack([firsts, firsts + np.concatenate([np.ones(self.leaves, np.int64), *(level[2] for level in levels)]) - 1])
        self.siblings = np.concatenate([*(level[3] for level in levels), np.zeros((2, len(symbols)), np.int64)], axis=1)
        self.in_block = np.concatenate([*(level[4] for level in levels), np.zeros(len(symbols), bool)])

    def extend(self, a: np.ndarray, b: np.ndarray, step: int) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on (``step`` 1) or back (-1), for many pairs at once.

        Where both stand at the border of equal symbols, the search goes up; it
        passes equal symbols, as many as a block has left, and goes down where they differ.
        """
        near, far = (0, 1) if step == 1 else (1, 0)
        equal, rows = np.zeros(len(a), np.int64), np.arange(len(a))
        while len(rows):
            up_a, up_b = self.parent[a], self.parent[b]
            border = (up_a >= 0) & (self.siblings[near, a] == 0) & (self.siblings[near, b] == 0)
            rise = border & (self.symbol[up_a] == self.symbol[up_b])
            same = ~rise & (self.symbol[a] == self.symbol[b])
            left = np.where(self.in_block[a] & self.in_block[b], np.minimum(self.siblings[far, a], self.siblings[far, b]), 0) + 1
            equal[rows[same]] += (left * self.size[a])[same]
            fall = ~rise & ~same
            a = np.where(rise, up_a, np.where(same, a + step * left, self.child[near, a]))
            b = np.where(rise, up_b, np.where(same, b + step * left, self.child[near, b]))
            going = ~fall | (a >= 0)
            a, b, rows = a[going], b[going], rows[going]
        return equal


def candidates(words: np.ndarray, reach: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods where a run may be: for each period, equal words that far apart on a grid no run slips through.

    The grids of all periods together have about n log n places. ``reach``
    says, for each period, how many of the words are in texts long enough.
    """
    places, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for period, stop in enumerate(reach, 1):
        grid = max(LEAST_WORDS - period, (LEAST_REPEATS - 1) * period)
        found = np.flatnonzero(words[: stop - period : grid] == words[period:stop:grid]) * grid
        places.append(found)
        periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text as rows (start, length, period), by start and then period."""
    order = sorted(range(len(texts)), key=lambda k: -len(texts[k]))  # so that long periods only meet long texts
    known: dict[bytes, int] = {}
    parts, starts, at = [np.array([0])], np.zeros(len(texts) + 1, np.int64), 1
    for number, k in enumerate(order, 1):  # a symbol of its own parts each text from the next
        parts += [np.array([known.setdefault(word, len(known)) for word in texts[k]], np.int64) + len(texts) + 1, np.array([number])]
        starts[number - 1] = at
        at += len(texts[k]) + 1
    starts[-1] = at
    words = np.concatenate(parts)
    lengths = [len(texts[k]) for k in order]
    reach, long_enough = [], len(order)
    for period in range(1, max(lengths, default=0) // LEAST_REPEATS + 1):
        while lengths[long_enough - 1] < max(LEAST_WORDS, LEAST_REPEATS * period):
            long_enough -= 1
            if not long_enough:
                break
        if not long_enough:
            break
        reach.append(int(starts[long_enough]))
    place, period = candidates(words, reach)
    if len(place):
        grammar = Grammar(words)
        after, before = grammar.extend(place, place + period, 1), grammar.extend(place - 1, place + period - 1, -1)
        length = after + before + period
        runs = np.stack([place - before, period, length], axis=1)[length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]
        runs = np.unique(runs, axis=0)
        # A run also shows at multiples of its period: of one stretch, the smallest counts.
        _, smallest = np.unique(runs[:, [0, 2]], axis=0, return_index=True)
        runs = runs[np.sort(smallest)]
    else:
        runs = np.empty((0, 3), np.int64)
    text = np.searchsorted(starts, runs[:, 0], "right") - 1
    bounds = np.searchsorted(text, np.arange(len(order) + 1))
    found: list[np.ndarray] = [runs] * len(texts)
    for number, k in enumerate(order):
        own = runs[bounds[number] : bounds[number + 1]]
        found[k] = np.stack([own[:, 0] - starts[number], own[:, 2], own[:, 1]], axis=1)
    return found


def collapse(words: list[bytes], runs: np.ndarray) -> str:
    """The words joined by blanks, without those that repeat the first period of a run."""
    if not len(runs):
        return b" ".join(words).decode()
    starts, stops = runs[:, 0] + runs[:, 2], runs[:, 0] + runs[:, 1]
    repeats = np.cumsum(np.bincount(starts, minlength=len(words) + 1) - np.bincount(stops, minlength=len(words) + 1))
    return b" ".join(word for word, n in zip(words, repeats.tolist(), strict=False) if not n).decode()


def search_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs and collapsed text of each document."""
    for batch in batches:
        run, size, done = [], 0, 0
        for at, text in enumerate(batch.column("text"), 1):
            run.append((text.as_py() or "").encode().split())
            size += len(run[-1])
            if size < WORDS_PER_STEP and at < batch.num_rows:
                continue
            found = find_runs(run)
            rows, offsets = np.concatenate(found), pa.array(np.append(0, np.cumsum([len(r) for r in found])).astype(np.int32))
            cells = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)], ["start", "length", "period"])
            texts = pa.array([collapse(words, runs) for words, runs in zip(run, found, strict=True)], pa.string())
            ids = batch.column("doc_id").slice(done, len(run))
            yield pa.RecordBatch.from_arrays([ids, pa.ListArray.from_arrays(offsets, cells), texts], names=["doc_id", "runs", "collapsed"])
            run, size, done = [], 0, at


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text and the ``collapsed`` text without their repeats.

    A run is a stretch of words with smallest period p that holds it
    LEAST_REPEATS times or more, has LEAST_WORDS words or more, and cannot be extended.
    Of each run, only the first period stays. NULL and blank texts have no
    words and no runs; every row gives one row, whatever its id.
    """
    return map_batches(docs.select(F.col("doc_id").cast("long"), "text"), search_texts, f"doc_id long, runs {RUNS}, collapsed string")


def strongest(runs: Column) -> Column:
    """The run with the greatest length in periods, the first of equals."""

    def better(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    return F.aggregate(runs, F.lit(None).cast("struct<start: long, length: long, period: long>"), better)


def describe_runs(docs: DataFrame) -> DataFrame:
    """How many runs each document has, its strongest run, and digests of all runs and of the collapsed text."""
    found = periodic_runs(docs).withColumn("best", strongest(F.col("runs")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
