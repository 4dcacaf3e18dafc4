"""Documents cut and packed into training sequences of balanced attention cost.

A piece of n tokens costs a n + b n^2. Within a block of documents the pieces
go, the costliest first, to the cheapest sequence that has room for them;
what fits nowhere is cut to fill the room that is left. Whole sequences' worth of a long
document is never mixed. What remains at the end fills sequences of powers of
two, which need no padding.
"""

from __future__ import annotations

import heapq
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

#: White space to Python that the tokenizers keep as characters.
KEPT_SPACES = "\x1c\x1d\x1e\x1f"
#: Words that lower-casing and splitting at punctuation leave in one or two parts: letters, then any ASCII marks.
SIMPLE_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-/:-@\[-`{-~]*)")
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long")


def byte_letters() -> dict[int, str]:
    """The letters that byte-level vocabularies write bytes as: printable ones as they are, the others from 256 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: chr(256 + i) for i, b in enumerate(others)}


class WordIds(dict):
    """Token ids, as little-endian 32-bit bytes, of the words between white space.

    For tokenizers that never join text across white space. Words recur, so
    each is tokenized once, as are the parts that several words share; the
    store starts anew after ``most`` of both. Simple words go straight to the
    vocabulary's merges, if the tokenizer is seen to treat them so.
    """

    def __init__(self, path: str, most: int = 600_000) -> None:
        self.tokenizer, self.most, self.letters = Tokenizer.from_file(path), most, byte_letters()
        self.merge, self.direct = self.tokenizer.model.tokenize, True
        sample = "Größe, À ÿçÖ!? Word Éa; Íà: Øb. ... x'' (\"#$%&*+-/<=>@[\\]^_`{|}~) y%%% Z***"
        self.direct = all(self[w] == self.encode(w) for w in sample.split())
        self.clear()

    def encode(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        simple = SIMPLE_WORD.fullmatch(word) if self.direct else None
        if simple is None:
            ids = self.encode(word)
        else:
            letters, marks = simple.groups()
            lower = letters.lower()
            if letters and marks:
                ids = self[lower] + self[marks]
            elif lower != letters:
                ids = self[lower]
            else:
                written = word if word.isascii() else word.encode().decode("latin-1").translate(self.letters)
                ids = b"".join([t.id.to_bytes(4, "little") for t in self.merge(written)])
        if len(self) >= self.most:
            self.clear()
        if len(word) <= 40:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if any(c in text for c in KEPT_SPACES):
            return self.encode(text)
        return b"".join(map(self.__getitem__, text.split()))


def cost(tokens: int, linear: float, quadratic: float) -> float:
    return linear * tokens + quadratic * tokens * tokens


def balanced(pieces: list[tuple], size: int, linear: float, quadratic: float) -> tuple[list[list[tuple]], list[tuple]]:
    """``pieces`` (doc, start, length, ...), each shorter than ``size``, in full sequences; and what is left over.

    As many sequences as the pieces fill. The costliest piece goes first, to
    the cheapest sequence with room. Pieces that fit into none are cut over the widest gaps.
    """
    full = sum(p[2] for p in pieces) // size
    bins: list[list[tuple]] = [[] for _ in range(full)]
    room, costs = np.full(full, size), np.zeros(full)
    late = []
    for piece in sorted(pieces, key=lambda p: -p[2]):
        fits = np.where(room >= piece[2], costs, np.inf) if full else np.empty(0)
        k = int(fits.argmin()) if full else 0
        if not full or fits[k] == np.inf:
            late.append(piece)
            continue
        bins[k].append(piece)
        room[k] -= piece[2]
        costs[k] += cost(piece[2], linear, quadratic)
    gaps = [(-int(r), k) for k, r in enumerate(room) if r]
    heapq.heapify(gaps)
    left = []
    for doc, start, length, *more in late:
        while length and gaps:
            gap, k = heapq.heappop(gaps)
            take = min(length, -gap)
            bins[k].append((doc, start, take, *more))
            start, length = start + take, length - take
            if gap + take:
                heapq.heappush(gaps, (gap + take, k))
        if length:
            left.append((doc, start, length, *more))
    return bins, left


def powers(pieces: list[tuple], size: int) -> list[list[tuple]]:
    """``pieces`` in sequences whose lengths are falling powers of two under ``size``."""
    total, bins = sum(p[2] for p in pieces), []
    queue = pieces[::-1]
    while total:
        room = min(size, 1 << (total.bit_length() - 1))
        total -= room
        bins.append([])
        while room:
            doc, start, length, *more = queue.pop()
            take = min(length, room)
            bins[-1].append((doc, start, take, *more))
            room -= take
            if length > take:
                queue.append((doc, start + take, length - take, *more))
    return bins


def pack_documents(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id",
                   text_col: str = "text", size: int = 2048, end_id: int = 1, linear: float = 1.0,
                   quadratic: float = 1 / 2048, block_tokens: int = 1 << 20) -> DataFrame:
    """One row per piece: where it lies in its document (start, length) and its sequence (offset).

    A document is its token ids and ``end_id``; a null or empty text is
    ``end_id`` alone. Each id lies in exactly one piece, and repeated rows are packed each.
    A task packs ``block_tokens`` at a time and carries what is left to the
    next block, so nothing is shuffled and memory is bounded by a block and the longest document.
    Sequences have ``size`` tokens, but for at most one of each smaller power
    of two at the end of a task. The tokenizer must be one that drops white space.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end = np.asarray([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, held, held_tokens = WordIds(path), [], 0
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        task = TaskContext.get()
        number = (task.partitionId() if task else 0) << 32

        def rows(bins: list[list[tuple]]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for pieces in bins:
                at, whole = 0, sum(p[2] for p in pieces)
                for doc, start, length, ids in pieces:
                    crc = zlib.crc32(memoryview(ids)[4 * start:4 * (start + length)])
                    out.append((doc, start, length, crc, len(ids) // 4, number, at, whole))
                    at += length
                number += 1
            columns = list(zip(*out)) or [[] for _ in names]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.ids(text.as_py() or "") + end
                n = len(ids) // 4
                if whole := n // size:
                    yield rows([[(doc, i * size, size, ids)] for i in range(whole)])
                if n % size:
                    held.append((doc, whole * size, n % size, ids))
                    held_tokens += n
                if held_tokens >= block_tokens:
                    bins, held = balanced(held, size, linear, quadratic)
                    held_tokens = sum(len(p[3]) // 4 for p in held)
                    yield rows(bins)
        bins, held = balanced(held, size, linear, quadratic)
        yield rows(bins)
        yield rows(powers(held, size))

    return docs.selectExpr(f"cast(`{id_col}` AS long) AS doc_id", f"`{text_col}` AS text").mapInArrow(pack, SCHEMA)
