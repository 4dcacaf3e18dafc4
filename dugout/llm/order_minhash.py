"""Near-duplicate documents by order-preserving MinHash and banded alignment.

A text's k-mers are its runs of five words, each labelled with its occurrence
number, so that repeats stay apart. A sketch takes the few k-mers with the
smallest hashes and keeps them in text order: two texts share it when they
hold the same k-mers in the same order. Texts that share a sketch form a
bucket. Members of a bucket are first compared with its centre. Where a bucket
then still holds several classes, all its members of different classes are
checked by small profiles of their k-mers, and those that may be linked are
compared, too. A link is a pair whose aligned k-mers are 0.8 or more of all their k-mers.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dugout.llm.storage import written

WORDS = 5
BINS = 256
MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, 4096, dtype=np.uint64) | np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, each computed once; starts anew after ``most`` words."""

    most = 400_000

    def __missing__(self, word: str) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 40:
            if len(self) >= self.most:
                self.clear()
            self[word] = value
        return value


def labelled_kmers(text: str, hashes: WordHashes) -> np.ndarray:
    """Hashes of the runs of five words with their occurrence numbers, in text order; all different.

    A text of one to four words is one k-mer; one without words has none.
    """
    words = text.split()
    values = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1) if len(words) else 0
    kmers = np.zeros(n, np.uint64)
    for i in range(min(WORDS, len(words))):
        kmers += values[i:i + n] * MULTIPLIERS[i]
    order = np.argsort(kmers, kind="stable")
    ranked = kmers[order]
    new = np.ones(n, bool)
    new[1:] = ranked[1:] != ranked[:-1]
    if not new.all():
        places = np.arange(n)
        nth = places - np.maximum.accumulate(np.where(new, places, 0))
        kmers[order] += nth.astype(np.uint64) * MULTIPLIERS[WORDS]
    return kmers ^ (kmers >> np.uint64(29))


def sketch(kmers: np.ndarray, sketches: int, size: int) -> np.ndarray:
    """For each of ``sketches`` orders a hash of the ``size`` smallest k-mers in text order."""
    out = np.empty(sketches, np.uint64)
    size = min(size, len(kmers))
    step = max(1, (1 << 20) // len(kmers))
    for first in range(0, sketches, step):
        seeds = MULTIPLIERS[64 + first:64 + min(sketches, first + step)]
        mixed = kmers[None, :] * seeds[:, None]
        least = np.argpartition(mixed, size - 1, axis=1)[:, :size]
        least.sort(axis=1)
        out[first:first + step] = (kmers[least] * MULTIPLIERS[16:16 + size]).sum(axis=1) * seeds
    return out.view(np.int64)


def aligned_share(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """The longest common subsequence of two k-mer sequences as a share of all their k-mers.

    Aligned k-mers can't be further apart than the number of unaligned ones,
    so only pairs within that band are looked at. 0 if ``least`` can't be reached.
    """
    total = len(a) + len(b)
    needed = least * total / (1 + least)
    _, at, bt = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at - bt) <= total - 2 * needed + 1
    if near.sum() < needed - 1e-6:
        return 0.0
    places = bt[near][np.argsort(at[near])]
    if (np.diff(places) > 0).all():
        common = len(places)
    else:
        tails: list[int] = []
        for p in places.tolist():
            k = bisect_left(tails, p)
            tails[k:k + 1] = [p]
        common = len(tails)
    return common / (total - common)


def text_key(text: Column) -> Column:
    """16 bytes that stand for a whole text; null for texts without a word."""
    return F.when(text.rlike(r"\S"), F.unhex(F.md5(text.cast("binary"))))


def sketched(docs: DataFrame, id_col: str, text_col: str, sketches: int, size: int) -> DataFrame:
    """doc_id, key and sketches of every row that has a word."""

    @F.pandas_udf("array<long>")
    def sketches_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for texts in batches:
            kmers = (labelled_kmers(t, hashes) for t in texts)
            yield pd.Series([sketch(k, sketches, size) if len(k) else None for k in kmers])

    return docs.where(text_key(F.col(text_col)).isNotNull()).select(
        F.col(id_col).alias("doc_id"), text_key(F.col(text_col)).alias("key"),
        sketches_of(F.col(text_col)).alias("sketches"))


def similarities(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``pairs`` (a, b) with their similarity; ``texts`` has key and text."""

    @F.pandas_udf("double")
    def compared(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        kmers = lru_cache(8)(lambda text: labelled_kmers(text, hashes))
        for left, right in batches:
            yield pd.Series([aligned_share(kmers(x), kmers(y), least) for x, y in zip(left, right)], dtype="float64")

    one, two = (texts.select(F.col("key").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    return pairs.join(one, "a").join(two, "b").select("a", "b", compared("text_a", "text_b").alias("similarity"))


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: node, root (its smallest node).

    Links are redirected to ever smaller neighbours, first from the larger
    ones and then from the smaller, until each component is a star.
    """
    def contracted(edges: DataFrame) -> DataFrame:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.join(least, "node").where("root > node").select(
            F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        return larger.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("least").alias("root")))).alias("e")).select("e.*").where(
            "node <> root").distinct()

    edges = written(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
                    "links")
    while True:
        edges = written(contracted(edges), "links")
        # A star has no node that is a root too, and one root for each node.
        ends = edges.select("node").join(edges.select(F.col("root").alias("node")).distinct(), "node", "left_semi")
        if ends.isEmpty() and edges.groupBy("node").count().where("count > 1").isEmpty():
            return edges


def shared_buckets(rows: DataFrame) -> DataFrame:
    """bucket, key, size, weight of different texts that share a sketch; weight counts all their companions."""
    texts = rows.groupBy("key").agg(F.first("sketches").alias("sketches"))
    members = texts.select("key", F.explode("sketches").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(shared, "bucket"), "buckets")
    return members.join(members.groupBy("key").agg(F.sum("size").alias("weight")), "key")


def centre_pairs(members: DataFrame) -> DataFrame:
    """Each member of a bucket with its centre: the text with the most companions, which edited copies resemble most."""
    centres = members.groupBy("bucket").agg(F.max_by("key", F.struct("weight", "key")).alias("centre"))
    return members.join(centres, "bucket").where("key <> centre").select(
        F.least("key", "centre").alias("a"), F.greatest("key", "centre").alias("b")).distinct()


def profile(kmers: np.ndarray) -> bytes:
    """How many k-mers fall into each of ``BINS`` bins, up to 255."""
    counts = np.bincount((kmers % np.uint64(BINS)).astype(np.int64), minlength=BINS)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def close_pairs(members: DataFrame, texts: DataFrame, least: float, part: int = 256) -> DataFrame:
    """All pairs (a, b) of a bucket's members with different roots, less those whose profiles rule out a link.

    Each k-mer that only one of two texts has changes one bin by one, so
    profiles that differ by more than a link allows leave no link out.
    Large buckets are dealt into parts, and each two parts are a task's unit of their own.
    """
    @F.pandas_udf("n long, profile binary")
    def profiled(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            kmers = [labelled_kmers(t, hashes) for t in batch]
            yield pd.DataFrame({"n": list(map(len, kmers)), "profile": list(map(profile, kmers))})

    def compared(unit: pa.Table) -> pa.Table:
        low, high = unit["low"][0].as_py(), unit["high"][0].as_py()
        keys, part, n = unit["key"].to_pylist(), unit["part"].to_numpy(), unit["n"].to_numpy()
        roots = unit["root"].combine_chunks().dictionary_encode().indices.to_numpy()
        bins = np.frombuffer(b"".join(unit["profile"].to_pylist()), np.uint8).reshape(-1, BINS)
        others = np.flatnonzero(part == high)
        across = np.ascontiguousarray(bins[others].T)
        found = []
        for i in np.flatnonzero(part == low):
            own = bins[i][:, None]
            apart = (np.maximum(across, own) - np.minimum(across, own)).sum(axis=0, dtype=np.uint16)
            near = (apart <= (n[others] + n[i]) * (1 - least) / (1 + least) + 1e-6) & (roots[others] != roots[i])
            found += [sorted((keys[i], keys[j])) for j in others[near] if low < high or i < j]
        return pa.table({"a": [a for a, _ in found], "b": [b for _, b in found]}, pa.schema(
            [("a", pa.binary()), ("b", pa.binary())]))

    profiles = texts.join(members.select("key").distinct(), "key", "left_semi").select(
        "key", profiled("text").alias("p")).select("key", "p.*")
    parts = F.ceil(F.col("size") / part).cast("int")
    dealt = members.join(profiles, "key").withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
    units = dealt.select("*", F.explode(F.sequence(F.lit(0), parts - 1)).alias("with")).select(
        "bucket", F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
        "part", "key", "root", "n", "profile")
    return units.groupBy("bucket", "low", "high").applyInArrow(compared, "a binary, b binary").distinct()


def text_classes(rows: DataFrame, docs: DataFrame, text_col: str, least: float) -> DataFrame:
    """node (a text's key) and root of all texts that are linked to another one."""
    members = written(shared_buckets(rows), "members")
    texts = written(docs.select(text_key(F.col(text_col)).alias("key"), F.col(text_col).alias("text")).join(
        members.select("key").distinct(), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text")), "texts")

    found = written(similarities(centre_pairs(members), texts, least), "similarities")
    links = found.where(F.col("similarity") >= least).select("a", "b")
    roots = connected(links)

    # In buckets of two the only pair has been compared.
    rooted = members.where("size > 2").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    mixed = rooted.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    pairs = written(close_pairs(rooted.join(mixed, "bucket", "left_semi"), texts, least), "close-pairs")
    more = written(similarities(pairs.join(found, ["a", "b"], "left_anti"), texts, least), "similarities").where(
        F.col("similarity") >= least).select("a", "b")
    return roots if more.isEmpty() else connected(
        more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: float = 0.8,
                    sketches: int = 24, size: int = 4) -> DataFrame:
    """One row per row of ``docs``: doc_id, key, class_id, class_docs, kept.

    ``class_id`` is the smallest doc_id of the class. Equal texts are one
    class whatever their length. Null texts and texts without a word are
    classes of their own. One row of each class is ``kept``: the one with the smallest id,
    then key; rows that repeat its id and text are marked alike.
    """
    rows = written(sketched(docs, id_col, text_col, sketches, size), "sketches")
    roots = text_classes(rows, docs, text_col, least)
    classed = rows.select("doc_id", "key").join(roots.withColumnRenamed("node", "key"), "key", "left").withColumn(
        "root", F.coalesce("root", "key"))
    best = classed.groupBy("root").agg(F.min(F.struct("doc_id", "key")).alias("best"), F.count("*").alias("class_docs"))
    wordless = docs.where(text_key(F.col(text_col)).isNull()).select(
        F.col(id_col).alias("doc_id"), F.lit(None).cast("binary").alias("key"), F.col(id_col).alias("class_id"),
        F.lit(1).cast("long").alias("class_docs"), F.lit(True).alias("kept"))
    return classed.join(best, "root").select(
        "doc_id", "key", F.col("best.doc_id").alias("class_id"), "class_docs",
        F.struct("doc_id", "key").eqNullSafe(F.col("best")).alias("kept")).unionByName(wordless)
