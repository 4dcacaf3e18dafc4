"""Stretches of text that repeat themselves with a fixed period, found while the words arrive.

A square is a stretch whose two halves are equal; squares that overlap with
one period form a run. Every block of ``2**k`` words that is complete becomes
a catcher. Each appended word ends a suffix of ``2**k`` words, which is compared
with the catchers that lie one possible period before it: their distance is
bounded by the block, so there are one or two for each k. An equal pair is
followed in both directions for as long as the words agree, which gives the
whole run at once.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
RUN_DDL = "struct<start:long,length:long,period:long>"
FOUND = f"n_words long, runs array<{RUN_DDL}>, strongest {RUN_DDL}, collapsed string"


def agreeing(words: np.ndarray, i: int, j: int, step: int) -> int:
    """How many words from ``i`` and from ``j`` on are equal one by one, going up (step 1) or down (step -1)."""
    done, size = 0, 32
    while True:
        if step > 0:
            a, b = words[i + done:i + done + size], words[j + done:j + done + size]
        else:
            a, b = (words[max(0, k - done - size + 1):max(0, k - done + 1)][::-1] for k in (i, j))
        n = min(len(a), len(b))
        differ = a[:n] != b[:n]
        if n and differ.any():
            return done + int(differ.argmax())
        done += n
        if n < size:
            return done
        size *= 2


class RunCatcher:
    """The runs of a growing sequence of word numbers, of ``min_length`` words and ``min_exponent`` periods at least.

    Words may be appended singly or many at a time; the runs are the same.
    """

    def __init__(self, min_length: int = 24, min_exponent: int = 3):
        if min_exponent < 2:
            raise ValueError("a run has two periods at least")
        self.min_length, self.min_exponent = min_length, min_exponent
        self.words = np.empty(0, np.int64)
        #: [start, end, period]: words one period apart are equal from start to end, and not beyond.
        self.stretches: list[list[int]] = []
        # A run of period q repeats this many words one period later; any such stretch of 2b - 1 words holds a
        # complete block of b words.
        repeats = min(max(min_length - q, (min_exponent - 1) * q) for q in range(1, max(2, min_length + 1)))
        self.smallest = 1 << (((repeats + 1) // 2).bit_length() - 1)
        #: A number for each suffix of 1, 2, 4, ... words, by where it starts.
        self.suffixes: list[np.ndarray] = []

    def _reach(self, block: int) -> tuple[int, int]:
        """The periods that catchers of ``block`` words look for: from the first up to before the second."""
        first = lambda b: -(-(2 * b - 1) // (self.min_exponent - 1))
        return 1 if block == self.smallest else first(block), first(2 * block)

    def _number_suffixes(self, longest: int) -> None:
        """Numbers the suffixes of up to ``longest`` words that the newest words complete, each from its two halves."""
        level, block = 0, 1
        while block <= min(longest, len(self.words)):
            if level == len(self.suffixes):
                self.suffixes.append(np.empty(0, np.uint64))
            known = self.suffixes[level]
            at = len(known)
            if level == 0:
                new = self.words[at:].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            else:
                half = self.suffixes[level - 1]
                new = half[at:len(half) - block // 2] * np.uint64(0xD6E8FEB86659FD93) + half[at + block // 2:]
            new ^= new >> np.uint64(29)
            self.suffixes[level] = np.concatenate([known, new]) if at else new
            level, block = level + 1, 2 * block

    def _catches(self, old: int) -> np.ndarray:
        """(period, start) of all catchers that equal a suffix ended by the words from ``old`` on, by period."""
        found = []
        self._number_suffixes(self.smallest)
        if not old:
            short = np.sort(self.suffixes[-1])
            if not (short[1:] == short[:-1]).any():
                # Longer suffixes that are equal would end in equal short ones.
                return np.empty((0, 2), np.int64)
        self._number_suffixes(len(self.words))
        for level, numbers in enumerate(self.suffixes):
            block = 1 << level
            low, high = self._reach(block)
            if block < self.smallest or low + block > len(self.words):
                continue
            ends = np.arange(max(low, old - block + 1), len(numbers))
            for back in range(-(-(high - low) // block)):
                starts = ((ends - low) // block - back) * block
                # Starts before the first word wrap around here, and are left out by the distance.
                hit = np.flatnonzero(numbers[starts % len(numbers)] == numbers[ends])
                hit = hit[(starts[hit] >= 0) & (ends[hit] - starts[hit] < high)]
                if len(hit):
                    found.append(np.stack([ends[hit] - starts[hit], starts[hit]], axis=1))
        if not found:
            return np.empty((0, 2), np.int64)
        both = np.concatenate(found)
        return both[np.lexsort((both[:, 1], both[:, 0]))]

    def append(self, new: np.ndarray) -> None:
        """Takes further words and follows every square that they complete."""
        old = len(self.words)
        self.words = np.concatenate([self.words, np.asarray(new, np.int64)])
        last: dict[int, int] = defaultdict(int)
        for stretch in self.stretches:
            if stretch[1] == old:
                stretch[1] += agreeing(self.words, old - stretch[2], old, 1)
            last[stretch[2]] = max(last[stretch[2]], stretch[1])
        caught = self._catches(old) if len(self.words) else np.empty((0, 2), np.int64)
        while len(caught):
            (period, start), caught = caught[0], caught[1:]
            if start + period < last[period]:
                continue
            begin = start - (agreeing(self.words, start - 1, start + period - 1, -1) if start else 0)
            end = start + period + agreeing(self.words, start, start + period, 1)
            last[period] = max(last[period], end)
            self.stretches.append([int(begin), int(end), int(period)])
            if end - begin >= 2 * period:
                # Within a run, longer periods that are multiples of its own say nothing new.
                within = (caught[:, 0] % period == 0) & (caught[:, 1] >= begin) & (caught.sum(axis=1) < end)
                caught = caught[~within]

    def runs(self) -> list[tuple[int, int, int]]:
        """(start, length, smallest period) of each run so far, by start, then period."""
        smallest: dict[tuple[int, int], int] = {}
        for begin, end, period in self.stretches:
            if end - begin >= max(self.min_length, self.min_exponent * period):
                key = (begin, end - begin)
                smallest[key] = min(period, smallest.get(key, period))
        return sorted((start, length, period) for (start, length), period in smallest.items())


def find_runs(words: list, min_length: int = 24, min_exponent: int = 3) -> list[tuple[int, int, int]]:
    """The runs of one list of words."""
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    catcher = RunCatcher(min_length, min_exponent)
    catcher.append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
    return catcher.runs()


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words, joined by spaces, with only the first period of every run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, keep: list[str], text_col: str = "text", min_length: int = 24,
                  min_exponent: int = 3) -> DataFrame:
    """The ``keep`` columns of every row with n_words, its runs, the strongest of them, and the text without repeats.

    Words are what ASCII white space separates, numbered from 0. A run is a
    stretch with smallest period ``period``, ``min_length`` words long or more
    and ``min_exponent`` periods or more, that can't be extended. The strongest
    has the greatest length / period; ties go to the smallest start, then
    period; null without a run. Null, empty and blank texts have no word and no
    run. Repeated rows are judged each. Whole texts are read, one at a time;
    work grows with words times the logarithm of their number.
    """

    as_row = lambda run: dict(zip(("start", "length", "period"), run))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, runs, strongest, collapsed = [], [], [], []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = (text or b"").split()
                of_text = find_runs(words, min_length, min_exponent)
                best = min(of_text, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=None)
                counts.append(len(words))
                runs.append([as_row(r) for r in of_text])
                strongest.append(as_row(best) if best else None)
                collapsed.append(collapse(words, of_text))
            yield pa.RecordBatch.from_arrays(
                [batch["kept"], pa.array(counts, pa.int64()), pa.array(runs, pa.list_(RUN)), pa.array(strongest, RUN),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["kept", "n_words", "runs", "strongest", "collapsed"])

    taken = docs.select(F.struct(*keep).alias("kept"), F.col(text_col).alias("text"))
    schema = StructType([taken.schema["kept"], *StructType.fromDDL(FOUND)])
    return taken.mapInArrow(found, schema).select("kept.*", "n_words", "runs", "strongest", "collapsed")


def run_digests(found: DataFrame) -> DataFrame:
    """doc_id with its number of runs, the strongest run, and digests of all runs and of the collapsed text."""
    listed = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    best = F.col("strongest")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
