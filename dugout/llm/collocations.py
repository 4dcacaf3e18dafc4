"""Phrases whose words go together, mined from stripes of next-word counts.

A stripe holds, for the first word of phrases, how often each of their ends
follows. Tasks build the stripes of their texts, those of one word are merged
entry by entry, and what is left gives everything the scores need: a phrase's
count is an entry in its first word's stripe, the words themselves and their
total are in that of the empty prefix, as are phrases that start with very common
words, and the most frequent phrase that is one word longer says whether it is subsumed.

Phrases grow word by word, since one can only be frequent if every part of it
is: single words first, then pairs of frequent words, then three words made of
frequent pairs, and so on. Most of those are rare all the same, so before any
stripe is built they are counted as numbers, many phrases to one number, and
only those whose number is found often enough go into stripes. What is likely is
sent to the tasks as a bitmap of fixed size. A chance hit in it or a shared
number costs a needless count and nothing else.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.llm.storage import written

#: Pieces end at these characters; a comma stands for all of them, as no word can hold one.
BREAKS = bytes.maketrans(b".;:!?\n\x0b\x0c\r\t", b",,,,,,,,, ")
#: A stripe's words are one string, each with a comma after it, and its counts 32-bit numbers in the same order, or nothing
#: if all are 1.
STRIPES = "lang string, prefix string, slice int, words string, counts binary"
NAMES = ["lang", "prefix", "slice", "words", "counts"]
PHRASES = "lang string, prefix string, word string, n long"
BUCKET_BITS = 1 << 15
#: Phrases are first counted as numbers of so many bits, in slices by the highest ones.
NUMBER_BITS, SLICE_BITS = 30, 22
TALLIES = "slice int, gaps binary, counts binary"
#: Words found this often have no stripe of their own; others' stripes can't have more entries than that.
COMMON = 1 << 16
#: Entries that a task sends on or adds up at a time.
ENTRIES = 1 << 18


class Block:
    """Texts of one language as one row of word numbers, 0 between pieces."""

    def __init__(self, row: dict):
        self.lang = row["lang"]
        self.words = np.array([b"", *unpacked(row["words"]).split(b",")], object)
        self.numbers = from_planes(unpacked(row["numbers"])).astype(np.int64)
        seed = xxhash.xxh32_intdigest(self.lang.encode())
        self.keys = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.words), np.uint64, len(self.words))

    def phrase_keys(self, length: int) -> np.ndarray:
        """A number for each ``length`` words in a row."""
        keys = self.keys[self.numbers]
        return reduce(paired, (keys[i:len(keys) - length + 1 + i] for i in range(length)))


    def likely(self, length: int, shorter: np.ndarray) -> np.ndarray:
        """Where ``length`` words in a row start that ``shorter`` has without the last one and without the first one."""
        if len(self.numbers) < length:
            return np.empty(0, bool)
        keys, inside = self.phrase_keys(length - 1), self.numbers > 0
        within = np.logical_and.reduce([inside[i:i + len(keys)] for i in range(length - 1)]) & has(shorter, keys)
        return within[:-1] & within[1:]


def blocks_in(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """The blocks of ``batches``, unpacked one at a time."""
    return (Block(row) for batch in batches for i in range(len(batch)) for row in batch.slice(i, 1).to_pylist())


def planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers: first the lowest byte of each, then the next ones, which are mostly zero and compress well."""
    return numbers.view(np.uint8).reshape(-1, 4).T.tobytes()


def from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def packed(numbers: np.ndarray) -> bytes:
    return pa.compress(planes(numbers), "zstd", asbytes=True)


def unpacked(data: bytes) -> bytes:
    return pa.CompressedInputStream(pa.BufferReader(data), "zstd").read()


def paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    mixed = (first << np.uint64(1)) ^ second
    return mixed ^ (mixed >> np.uint64(32))


def numbered(texts: DataFrame, size: int) -> DataFrame:
    """``texts`` (lang, text) as blocks, one a row: lang, its words, and their numbers from 1 on.

    A task writes its blocks down when they hold ``size`` words together, so memory is bounded by that and the longest text.
    """
    schema = pa.schema([("lang", pa.string()), ("words", pa.binary()), ("numbers", pa.binary())])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, numbers, held = {}, defaultdict(list), 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for lang, places in known.items():
                places.pop(b",")
                words = pa.compress(b",".join(places), "zstd", asbytes=True)
                yield pa.RecordBatch.from_pylist(
                    [{"lang": lang, "words": words, "numbers": packed(np.concatenate(numbers[lang]))}], schema)

        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), strict=True):
                if not text:
                    continue
                if lang not in known:
                    known[lang] = defaultdict(count(1).__next__, {b",": 0})
                found = text.lower().translate(BREAKS).replace(b",", b" , ").split()
                found.append(b",")
                numbers[lang].append(np.fromiter(map(known[lang].__getitem__, found), np.int32, len(found)))
                held += len(found)
                if held >= size:
                    yield from blocks()
                    known, numbers, held = {}, defaultdict(list), 0
        yield from blocks()

    return texts.mapInArrow(build, "lang string, words binary, numbers binary")


def has(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether ``bitmap`` has the bit of each key."""
    at = keys & np.uint64(8 * len(bitmap) - 1)
    return (bitmap[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def stretches(ends: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cuts rows into stretches of about ENTRIES entries; ``ends`` has the number of entries up to each row's end."""
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + ENTRIES, "right")))
        yield start, stop
        start = stop


def stripes_of(block: Block, length: int, at: np.ndarray, first: int, slices: int = 1) -> Iterator[pa.RecordBatch]:
    """The stripes of the phrases of ``length`` words that start ``at`` these places.

    Their prefix is the ``first`` word or, with 0 of them, empty. What follows is dealt to ``slices`` of each stripe.
    """
    if not len(at):
        return
    size = len(block.words)
    # The empty prefix is word 0.
    prefix = block.numbers[at] * first
    tail = block.numbers[at + first]
    for i in range(first + 1, length):
        tail = np.unique(tail * size + block.numbers[at + i], return_inverse=True)[1]
    # One of the places where each tail stands.
    spot = np.zeros(tail.max() + 1, np.int64)
    spot[tail] = at
    places = [block.numbers[spot + i] for i in range(first, length)]
    listed = pa.array(reduce(lambda a, b: a + b" " + b, [block.words[p] for p in places]) + b",", pa.binary())
    # Tails are ordered by slice, so that each slice of a stripe is one stretch.
    slice_of = (reduce(paired, [block.keys[p] for p in places]) >> np.uint64(40)).astype(np.int64) % slices
    order = np.argsort(slice_of, kind="stable")
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    entries, counts = np.unique(prefix * len(order) + place[tail], return_counts=True)
    del at, prefix, tail
    tails, prefixes = order[entries % len(order)], entries // len(order)
    part = slice_of[tails]
    starts = np.flatnonzero((np.diff(prefixes, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    ends = np.append(starts[1:], len(entries))
    for start, stop in stretches(ends):
        begin, end, stripes = starts[start], ends[stop - 1], starts[start:stop]
        flat = listed.take(pa.array(tails[begin:end]))
        bounds = np.append(stripes, end) - begin
        text = np.frombuffer(flat.buffers()[1], np.int32)[bounds]
        found, sizes = counts[begin:end].astype(np.int32), np.diff(bounds)
        several = np.maximum.reduceat(found, bounds[:-1]) > 1
        yield pa.RecordBatch.from_arrays([
            pa.array([block.lang] * len(stripes), pa.string()),
            pa.array(block.words[prefixes[stripes]], pa.binary()).cast(pa.string()), pa.array(part[stripes], pa.int32()),
            pa.StringArray.from_buffers(len(stripes), pa.py_buffer(text), flat.buffers()[2]),
            pa.Array.from_buffers(pa.binary(), len(stripes), [
                None, pa.py_buffer(np.append(0, np.cumsum(4 * sizes * several)).astype(np.int32)),
                pa.py_buffer(found[np.repeat(several, sizes)])])], NAMES)


def sizes_of(stripes: pa.RecordBatch) -> np.ndarray:
    """The number of entries of each stripe."""
    return pc.count_substring(stripes["words"], ",").to_numpy()


def entries_of(stripes: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    """The words of all ``stripes``, each with its comma, and their counts."""
    # Spark may be set to send columns with 64-bit offsets.
    columns = stripes["words"].cast(pa.string()), stripes["counts"].cast(pa.binary())
    (_, bounds, text), (_, places, counts) = (column.buffers() for column in columns)
    bounds, places = (np.frombuffer(offsets, np.int32)[column.offset:column.offset + len(stripes) + 1]
                      for column, offsets in zip(columns, (bounds, places), strict=True))
    text = np.frombuffer(text, np.uint8)[bounds[0]:bounds[-1]]
    ends = np.append(0, np.flatnonzero(text == ord(",")) + 1).astype(np.int32)
    words = pa.StringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends), pa.py_buffer(text))
    found = np.ones(len(words), np.int64)
    if places[-1] > places[0]:
        found[np.repeat(np.diff(places) > 0, sizes_of(stripes))] = np.frombuffer(counts, np.uint8)[places[0]:places[-1]].view(
            np.int32)
    return words, found


def frequent_phrases(blocks: DataFrame, length: int, min_count: int, words: Broadcast | None = None,
                     shorter: Broadcast | None = None, likely: Broadcast | None = None, slices: int = 256) -> DataFrame:
    """Phrases of ``length`` words of the numbered texts found ``min_count`` times or more: lang, prefix, word, n.

    The prefix is the first word. It is empty for single words and for phrases
    that start with a common word; these share one stripe, cut into ``slices``,
    so no task meets all phrases of such a word, and a block has as many slices however many words are common.
    For longer phrases there are bitmaps of the frequent ``words``, of what is likely
    among phrases one word ``shorter``, and of what is ``likely`` among these.
    The empty prefix has an entry for the empty word, too: the count of all words.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if length > 1:
            frequent, parts, wholes = (np.frombuffer(b.value, np.uint8) for b in (words, shorter, likely))
        for block in blocks_in(batches):
            if length > 1:
                at = np.flatnonzero(block.likely(length, parts))
                if len(at):
                    at = at[has(wholes, block.phrase_keys(length)[at])]
                common = has(frequent, upper(block.keys))[block.numbers[at]]
                yield from stripes_of(block, length, at[~common], 1)
                yield from stripes_of(block, length, at[common], 0, slices)
                continue
            at = np.flatnonzero(block.numbers)
            yield from stripes_of(block, length, at, 0, slices)
            yield pa.RecordBatch.from_arrays([pa.array([block.lang]), pa.array([""]), pa.array([0], pa.int32()),
                                              pa.array([","]), pa.array([np.int32(len(at)).tobytes()])], NAMES)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the stripes of each prefix, which come one after another; only the last one stays open."""
        held = None
        for batch in (whole.slice(start, stop - start) for whole in batches for start, stop in stretches(
                np.cumsum(sizes_of(whole), dtype=np.int64))):
            keys = [batch["lang"].cast(pa.string()), batch["prefix"].cast(pa.string()), batch["slice"]]
            changes = [pc.not_equal(k[1:], k[:-1]).to_numpy(zero_copy_only=False) for k in keys]
            stripe = np.concatenate([[0], np.cumsum(np.logical_or.reduce(changes))])
            words, counts = entries_of(batch)
            flat = pa.table({"stripe": np.repeat(stripe, sizes_of(batch)), "word": words, "n": counts})
            first = [k[0].as_py() for k in keys]
            if held is not None and held[0] == first:
                flat = pa.concat_tables([held[1], flat])
            elif held is not None:
                yield rows_of(held[1], *held[0][:2])
            merged = flat.group_by(["stripe", "word"], use_threads=False).aggregate([("n", "sum")]).rename_columns(
                {"n_sum": "n"})
            last = pc.equal(merged["stripe"], stripe[-1])
            closed = merged.filter(pc.and_(pc.invert(last), pc.greater_equal(merged["n"], min_count)))
            at = pa.array(np.searchsorted(stripe, closed["stripe"].to_numpy()))
            yield rows_of(closed, keys[0].take(at), keys[1].take(at))
            still = merged.filter(last)
            held = [k[-1].as_py() for k in keys], still.set_column(0, "stripe", pa.array(np.zeros(len(still), np.int64)))
        if held is not None:
            yield rows_of(held[1], *held[0][:2])

    def rows_of(entries: pa.Table, lang: pa.Array | str, prefix: pa.Array | str) -> pa.RecordBatch:
        if isinstance(lang, str):
            entries = entries.filter(pc.greater_equal(entries["n"], min_count))
            lang, prefix = (pa.array([value] * len(entries), pa.string()) for value in (lang, prefix))
        word, n = (entries[name].combine_chunks() for name in ("word", "n"))
        return pa.RecordBatch.from_arrays([lang, prefix, pc.utf8_rtrim(word, ","), n], ["lang", "prefix", "word", "n"])

    return blocks.mapInArrow(build, STRIPES).repartition("lang", "prefix", "slice").sortWithinPartitions(
        "lang", "prefix", "slice").mapInArrow(merge, PHRASES)


def upper(keys: np.ndarray) -> np.ndarray:
    """What stands for ``keys`` in a bitmap a second time, if their phrases are common."""
    return keys >> np.uint64(32)


def word_bitmap(words: DataFrame, bits: int = 1 << 26) -> bytes:
    """A bitmap with one bit set for each of ``words``, and another if it is common."""
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seeds = [xxhash.xxh32_intdigest(lang.encode()) for lang in batch["lang"].to_pylist()]
            keys = np.fromiter(map(xxhash.xxh64_intdigest, batch["word"].to_pylist(), seeds), np.uint64, len(seeds))
            keys = np.append(keys, upper(keys[batch["n"].to_numpy() >= COMMON]))
            yield pa.RecordBatch.from_arrays([pa.array((keys & np.uint64(bits - 1)).astype(np.int64))], ["place"])

    return bitmap_of(words.mapInArrow(places, "place long"), bits)


def likely_phrases(blocks: DataFrame, length: int, min_count: int, shorter: Broadcast, bits: int = 1 << 26) -> bytes:
    """A bitmap that has all phrases of ``length`` words found ``min_count`` times or more, and few others.

    Phrases with a part that ``shorter`` lacks are left out. The others are
    counted by number, so a task needs as much memory as a slice has numbers, whatever the texts hold.
    """
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = np.frombuffer(shorter.value, np.uint8)
        edges = np.arange((1 << NUMBER_BITS - SLICE_BITS) + 1) << SLICE_BITS
        for block in blocks_in(batches):
            at = np.flatnonzero(block.likely(length, parts))
            if not len(at):
                continue
            keys = block.phrase_keys(length)[at] & np.uint64((1 << NUMBER_BITS) - 1)
            found, counts = np.unique(keys.astype(np.int32), return_counts=True)
            counts, bounds = counts.astype(np.int32), np.searchsorted(found, edges)
            held = np.flatnonzero(np.diff(bounds))
            spans = [slice(bounds[i], bounds[i + 1]) for i in held]
            yield pa.RecordBatch.from_arrays([
                pa.array(held, pa.int32()),
                pa.array([planes(np.diff(found[s], prepend=np.int32(i << SLICE_BITS))) for i, s in zip(
                    held, spans, strict=True)], pa.binary()),
                pa.array([planes(counts[s]) for s in spans], pa.binary())], ["slice", "gaps", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Adds up the tallies of each slice, which come one after another, and tells each number that gets to ``min_count``."""
        current, seen, least = None, None, max(min_count, 1)
        for batch in batches:
            for part, gaps, counts in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if part != current:
                    current, seen = part, np.zeros(1 << SLICE_BITS, np.int64)
                at = np.cumsum(from_planes(gaps), dtype=np.int64)
                before = seen[at]
                seen[at] = after = before + from_planes(counts)
                reached = at[(before < least) & (after >= least)] + (part << SLICE_BITS)
                yield pa.RecordBatch.from_arrays([pa.array(reached & (bits - 1))], ["place"])

    return bitmap_of(blocks.mapInArrow(tally, TALLIES).repartition("slice").sortWithinPartitions("slice").mapInArrow(
        merge, "place long"), bits)


def bitmap_of(places: DataFrame, bits: int) -> bytes:
    """``bits`` bits, of which those at ``places``, from 0 on, are set. The size doesn't depend on their number."""
    # Spark numbers the bits of a bitmap from 1.
    place = F.col("place") + 1
    buckets = places.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("part"))
    whole = bytearray(bits // 8)
    # Bounded: as many bytes as the bitmap has.
    for bucket, part in buckets.collect():
        start = (bucket - 1) * BUCKET_BITS // 8
        whole[start:start + len(part)] = part
    return bytes(whole)


def collocations(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", max_words: int = 4,
                 min_count: int = 30, subsumed_percent: int = 80, top: int = 2000,
                 block_words: int = 1 << 21) -> DataFrame:
    """The ``top`` phrases of two to ``max_words`` words of each language: lang, rank, phrase, a, l, r, n, score.

    Texts are lower-cased (A-Z), cut into pieces at punctuation and line ends,
    and pieces into words at spaces and tabs. ``a`` counts a phrase, at least
    ``min_count`` times, and ``n`` all words. Cut in two, its parts are found
    ``l`` and ``r`` times, and its score is twice its share of those in
    millionths, rounded down; the cut with the lowest score counts, of equals
    the first. A phrase goes if a longer one around it is found
    ``subsumed_percent`` percent as often or more. Ties in score go by count,
    then by the phrase's bytes.

    A null language is ``und``. Null, empty and blank texts have no words;
    repeated rows count each; very long texts are counted whole. Without
    phrases the result is empty.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text_col).alias("text"))
    blocks = written(numbered(texts, block_words), "numbered-texts")
    words = written(frequent_phrases(blocks, 1, min_count), "frequent-words")
    phrases = words.where("word <> ''")
    send = docs.sparkSession.sparkContext.broadcast
    frequent = shorter = send(word_bitmap(phrases))
    for length in range(2, max_words + 1):
        likely = send(likely_phrases(blocks, length, min_count, shorter))
        found = frequent_phrases(blocks, length, min_count, frequent, shorter, likely)
        phrases, shorter = phrases.unionByName(written(found, "frequent-phrases")), likely
    joined = F.when(F.col("prefix") == "", F.col("word")).otherwise(F.concat_ws(" ", "prefix", "word"))
    phrases = phrases.select("lang", joined.alias("phrase"), "n")

    cut = phrases.withColumn("parts", F.split("phrase", " ")).where("size(parts) > 1")
    between = lambda start, length: F.array_join(F.slice("parts", start, length), " ")
    size = F.size("parts")
    cuts = cut.select("lang", "phrase", F.col("n").alias("a"), "parts", F.explode(
        F.sequence(F.lit(1), size - 1)).alias("k")).select("lang", "phrase", "a", "k", between(F.lit(1), F.col("k")).alias(
            "left"), between(F.col("k") + 1, size - F.col("k")).alias("right"))
    # Phrases grow with the texts and are far larger in memory than on disk, so they are sorted and merged, not sent whole to
    # every task. Spark splits the many that share a common word.
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)).hint("merge"),
                         ["lang", side])
    share = F.expr("cast(cast(a AS decimal(20, 0)) * 2000000 div (cast(l AS decimal(20, 0)) + r) AS long)")
    scored = cuts.groupBy("lang", "phrase").agg(
        F.first("a").alias("a"), F.min(F.struct(share.alias("score"), "k", "l", "r")).alias("cut"))

    # A phrase two words longer is no more frequent than the one between, so one word more is enough to look at.
    around = cut.where(size > 2).select("lang", "n", F.explode(F.array(
        between(F.lit(1), size - 1), between(F.lit(2), size - 1))).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("n").alias("longer"))
    kept = scored.join(around.hint("merge"), ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * longer < {subsumed_percent} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = words.where("word = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                            "n", "cut.score")
