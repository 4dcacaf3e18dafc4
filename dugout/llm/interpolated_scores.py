"""Probabilities of texts under an n-gram model with deleted interpolation.

The model mixes the relative frequencies of a token after its last words, after
fewer of them, and alone, with an even share for each known token and one for
all unknown ones. How much each counts depends on how often its context was
seen; these weights are learned by expectation-maximisation on texts that were
left out of the counts.

Texts are numbered in blocks. Each block counts its own n-grams and sends the
counts to the slice of hash space they belong to, where those of all blocks are
added up; back go only the totals that differ from what the block counted
itself. So no task holds more than a block or a slice, however many texts there
are and however common an n-gram is. N-grams are known by 64-bit hashes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from dugout.llm.storage import written

#: What a block's texts are for: counts, counts that the weights are learned on, or only to be scored.
COUNTED, LEFT_OUT, SCORED = range(3)
#: The key of a text's end.
END = np.array([0x9E3779B97F4A7C15], np.uint64)
COUNTS = "n int, slice int, block long, kind int, first long, keys binary, counts binary"
TOTALS = "block long, kind int, n int, places binary, totals binary, left_out binary, types long"
SCORES = "n_tokens long, n_known long, base_score double, score double"


def packed(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, those of equal weight together."""
    planes = values.view(np.uint8).reshape(len(values), values.itemsize).T
    return zstandard.compress(planes.tobytes(), 1)


def unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T.copy().view(kind).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Ascending keys, as the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def numbered(docs: DataFrame, keep: list[str], text: Column, training: Column, left_out_every: int, size: int) -> DataFrame:
    """Texts in blocks of about ``size`` tokens, each of one kind: its words' hashes, token numbers, and documents."""
    taken = docs.select(F.struct(*keep).alias("kept"), text.alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    kept_type = taken.schema["kept"].dataType
    schema = StructType.fromDDL(
        "block long, kind int, texts long, tokens long, words binary, numbers binary, lengths binary").add(
        "docs", ArrayType(kept_type))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        context = TaskContext.get()
        number = count((context.partitionId() if context else 0) << 32)
        held: dict[int, tuple] = {}

        def block(kind: int) -> pa.RecordBatch:
            places, numbers, kept = held.pop(kind)
            places.pop(b"\n")
            words = np.fromiter(map(xxhash.xxh64_intdigest, places), np.uint64, len(places))
            lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
            docs = pa.chunked_array(kept).combine_chunks()
            return pa.RecordBatch.from_arrays([
                pa.array([next(number)], pa.int64()), pa.array([kind], pa.int32()),
                pa.array([len(lengths)], pa.int64()), pa.array([int(lengths.sum())], pa.int64()),
                *[pa.array([x], pa.binary()) for x in (packed(words), packed(np.concatenate(numbers)), packed(lengths))],
                pa.ListArray.from_arrays(pa.array([0, len(docs)], pa.int32()), docs)],
                ["block", "kind", "texts", "tokens", "words", "numbers", "lengths", "docs"])

        sizes = defaultdict(int)
        for batch in batches:
            texts, used = batch["text"].cast(pa.binary()).to_pylist(), batch["training"].to_pylist()
            for i, (text, trains) in enumerate(zip(texts, used, strict=True)):
                text = (text or b"").lower()
                kind = SCORED if not trains else LEFT_OUT if xxhash.xxh32_intdigest(text) % left_out_every == 0 else COUNTED
                if kind not in held:
                    # The end of a text is a token that no word can be.
                    held[kind] = (defaultdict(count(1).__next__, {b"\n": 0}), [], [])
                places, numbers, kept = held[kind]
                found = text.split()
                found.append(b"\n")
                numbers.append(np.fromiter(map(places.__getitem__, found), np.int32, len(found)))
                kept.append(batch["kept"].slice(i, 1))
                sizes[kind] += len(found)
                if sizes[kind] >= size:
                    yield block(kind)
                    sizes[kind] = 0
        for kind in list(held):
            yield block(kind)

    return taken.mapInArrow(build, schema)


def ngrams(words: bytes, numbers: bytes, order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """For each n up to ``order`` a key for the n-gram that each token ends, and which tokens follow a text's end.

    Before its first word a text has ends only.
    """
    at = unpacked(numbers, np.int32)
    single = np.concatenate([END, unpacked(words, np.uint64)])[at]
    first = np.concatenate([[True], at[:-1] == 0])
    keys, before, starts = [single], single, first
    for n in range(2, order + 1):
        before = np.concatenate([END, before[:-1]])
        # The words before a text's first are those of another text.
        before = np.where(first, END * np.uint64(n), before)
        mixed = before * np.uint64(0xD6E8FEB86659FD93) + single
        before = mixed ^ (mixed >> np.uint64(31))
        keys.append(before)
    return keys, starts


def counted(blocks: DataFrame, order: int, slices: int) -> DataFrame:
    """What each block counts, by slice of hash space; n-grams of blocks that don't train come with 0."""
    shift = np.uint64(64 - slices.bit_length() + 1)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in single_rows(batches):
            rows = []
            keys, _ = ngrams(block["words"], block["numbers"], order)
            for n, found in enumerate(keys, 1):
                found, times = np.unique(found, return_counts=True)
                times = (times * (block["kind"] != SCORED)).astype(np.int64)
                slice_of = found >> shift if slices > 1 else np.zeros(len(found), np.uint64)
                edges = np.append(np.flatnonzero(np.diff(slice_of.astype(np.int64), prepend=-1)), len(found))
                rows += [(n, int(slice_of[a]), block["block"], block["kind"], int(a), packed_keys(found[a:b]), packed(times[a:b]))
                         for a, b in zip(edges, edges[1:])]
            yield batch_of(rows, COUNTS)

    return blocks.mapInArrow(build, COUNTS)


def single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Rows one at a time, as a row may be large."""
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def batch_of(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    names, types = zip(*[part.split() for part in ddl.split(", ")])
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, t in zip(columns, types)], names)


def added_up(group: pa.Table) -> pa.Table:
    """The totals of one slice: for each block those that differ from its own counts, and how many n-grams it has.

    A block knows its n-grams by their place among all of its own, which takes less room than their keys.
    """
    rows = group.to_pylist()
    keys = [unpacked_keys(r["keys"]) for r in rows]
    times = np.concatenate([unpacked(r["counts"], np.int64) for r in rows])
    owner = np.repeat(np.arange(len(rows)), [len(k) for k in keys])
    places = np.concatenate([r["first"] + np.arange(len(k), dtype=np.uint64) for r, k in zip(rows, keys)]).astype(np.uint64)
    keys = np.concatenate(keys)
    order = np.argsort(keys, kind="stable")
    keys, times, owner, places = keys[order], times[order], owner[order], places[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    left_out = np.array([r["kind"] == LEFT_OUT for r in rows])[owner]
    totals, held = np.add.reduceat(times, starts), np.add.reduceat(times * left_out, starts)
    which = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    news = np.flatnonzero(totals[which] != times)
    news = news[np.argsort(owner[news], kind="stable")]
    edges = np.searchsorted(owner[news], np.arange(len(rows) + 1))
    n, out = rows[0]["n"], []
    for row, a, b in zip(rows, edges, edges[1:]):
        if b > a:
            at = news[a:b]
            out.append((row["block"], row["kind"], n, packed_keys(places[at]), packed(totals[which[at]]),
                        packed(held[which[at]]), 0))
    out.append((-1, -1, n, b"", b"", b"", int((totals > 0).sum())))
    return pa.Table.from_batches([batch_of(out, TOTALS)])


def known_counts(block: dict, totals: list[dict], order: int, retained: bool) -> tuple[list[np.ndarray], np.ndarray]:
    """How often each token's n-grams were counted in all training texts, or in those not left out (``retained``)."""
    keys, starts = ngrams(block["words"], block["numbers"], order)
    counts = []
    for n, found in enumerate(keys, 1):
        _, where, times = np.unique(found, return_inverse=True, return_counts=True)
        times = times * (block["kind"] != SCORED) * (not retained)
        for row in totals:
            if row["n"] == n:
                total = unpacked(row["totals"], np.int64)
                if retained:
                    total = total - unpacked(row["left_out"], np.int64)
                times[unpacked_keys(row["places"]).astype(np.int64)] = total
        counts.append(times[where])
    return counts, starts


def shares(counts: list[np.ndarray], starts: np.ndarray, tokens: int, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """For each n and token its relative frequency, and the bucket of its context: how many binary digits its count has."""
    found, buckets = [], []
    for n, times in enumerate(counts):
        if n == 0:
            context = np.full(len(times), tokens)
        else:
            # A text's start is the context of its first token, and there are as many as ends.
            context = np.where(starts, texts, np.concatenate([[texts], counts[n - 1][:-1]]))
        found.append(times / np.maximum(context, 1))
        buckets.append(np.frexp(context.astype(float))[1])
    return np.array(found), np.array(buckets)


def mixed(found: np.ndarray, buckets: np.ndarray, weights: np.ndarray, types: int) -> list[np.ndarray]:
    """The mixed probability of each token, from that without any context's help up to the whole model's."""
    steps = [np.full(found.shape[1], 1 / (types + 1))]
    for share, bucket, weight in zip(found, buckets, weights):
        w = weight[bucket]
        steps.append(w * share + (1 - w) * steps[-1])
    return steps


def learned_weights(parts: DataFrame, order: int, types: int, rounds: int) -> np.ndarray:
    """Weights by n and context bucket, which make the left-out texts in ``parts`` (found, buckets) most probable."""
    weights = np.full((order, 65), 0.5)
    weights[:, 0] = 0

    for _ in range(rounds):
        def expected(batches: Iterator[pa.RecordBatch], weights=weights) -> Iterator[pa.RecordBatch]:
            chosen, reached = np.zeros((2, order, 65))
            for row in single_rows(batches):
                found = unpacked(row["found"], np.float32).reshape(order, -1).astype(float)
                buckets = unpacked(row["buckets"], np.uint8).reshape(order, -1)
                steps = mixed(found, buckets, weights, types)
                reach = np.ones(found.shape[1])
                for n in reversed(range(order)):
                    take = weights[n][buckets[n]] * found[n] / steps[n + 1]
                    reached[n] += np.bincount(buckets[n], reach, 65)
                    chosen[n] += np.bincount(buckets[n], reach * take, 65)
                    reach = reach * (1 - take)
            at = np.flatnonzero(reached)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(chosen.ravel()[at]), pa.array(reached.ravel()[at])],
                                             ["at", "chosen", "reached"])

        # Bounded: 65 buckets for each n.
        sums = parts.mapInArrow(expected, "at long, chosen double, reached double").groupBy("at").agg(
            F.sum("chosen"), F.sum("reached")).collect()
        weights = weights.copy()
        for at, chosen, reached in sums:
            # Some weight stays for what was never seen.
            weights.flat[at] = min(chosen / reached, 1 - 1e-6) if at % 65 else 0
    return weights


def score_texts(docs: DataFrame, keep: list[str], training: Column | None = None, text_col: str = "text", order: int = 2,
                left_out_every: int = 10, rounds: int = 8, block_tokens: int = 1 << 21) -> DataFrame:
    """The ``keep`` columns of every row with n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words between ASCII white space, A-Z in lower case, and one
    end for each text, so a null, empty or blank text has one token. The model
    learns from the rows where ``training`` is true (default: all; null is
    false), repeated rows included, and scores all rows. ``score`` is the
    log10 probability of a text under the mix of n-grams up to ``order``, and
    ``base_score`` that under single tokens with one added to each count.
    ``n_known`` tokens occur in the training texts, which have ``train_tokens``.
    One in ``left_out_every`` training texts is left out to learn the weights;
    without any, all weights are one half. A text is held whole by its task.
    """
    blocks = written(numbered(docs, keep, F.col(text_col), F.lit(True) if training is None else training, left_out_every,
                              block_tokens), "numbered-texts")
    # Bounded: three kinds.
    sizes = {r["kind"]: r for r in blocks.groupBy("kind").agg(F.count("*").alias("blocks"), F.sum("texts").alias("texts"),
                                                              F.sum("tokens").alias("tokens")).collect()}
    total = lambda name, *kinds: sum(sizes[kind][name] for kind in kinds if kind in sizes)
    tokens = total("tokens", COUNTED, LEFT_OUT)
    # A slice of hash space then has about as many n-grams as a block.
    slices = 1 << max(0, total("blocks", COUNTED, LEFT_OUT, SCORED) - 1).bit_length()
    totals = written(counted(blocks, order, slices).groupBy("n", "slice").applyInArrow(added_up, TOTALS), "totals")
    types = totals.where("block = -1 AND n = 1").agg(F.sum("types")).first()[0] or 0

    def read(left: pa.Table, right: pa.Table, retained: bool) -> tuple[np.ndarray, ...]:
        block = left.drop_columns(["docs"]).to_pylist()[0]
        counts, starts = known_counts(block, right.to_pylist(), order, retained)
        kinds = (COUNTED,) if retained else (COUNTED, LEFT_OUT)
        return block, counts, *shares(counts, starts, total("tokens", *kinds), total("texts", *kinds))

    def parts(left: pa.Table, right: pa.Table) -> pa.Table:
        _, _, found, buckets = read(left, right, True)
        return pa.Table.from_batches([batch_of([(packed(found.astype(np.float32).ravel()),
                                                 packed(buckets.astype(np.uint8).ravel()))], "found binary, buckets binary")])

    together = lambda kinds: blocks.where(kinds).groupBy("block").cogroup(totals.where(kinds).groupBy("block"))
    held = written(together(F.col("kind") == LEFT_OUT).applyInArrow(parts, "found binary, buckets binary"), "left-out")
    weights = learned_weights(held, order, types, rounds if LEFT_OUT in sizes else 0)

    kept_type = blocks.schema["docs"].dataType.elementType
    schema = StructType().add("kept", kept_type)
    for field in StructType.fromDDL(SCORES):
        schema.add(field)

    def scored(left: pa.Table, right: pa.Table) -> pa.Table:
        block, counts, found, buckets = read(left, right, False)
        lengths = unpacked(block["lengths"], np.int64)
        starts = np.cumsum(lengths) - lengths
        of_text = lambda values: np.add.reduceat(values, starts)
        base = np.log10((counts[0] + 1) / (tokens + types + 1))
        score = np.log10(mixed(found, buckets, weights, types)[-1])
        kept = left["docs"].combine_chunks().flatten()
        return pa.Table.from_arrays([kept, pa.array(lengths), pa.array(of_text((counts[0] > 0).astype(np.int64))),
                                     pa.array(of_text(base)), pa.array(of_text(score))],
                                    ["kept", "n_tokens", "n_known", "base_score", "score"])

    return together(F.col("kind") >= 0).applyInArrow(scored, schema).select(
        "kept.*", "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
