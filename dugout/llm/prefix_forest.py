"""Nearest vectors by a forest of sorted hash strings.

The rows are spread over shards. In each shard every tree keeps the rows'
hash strings (signs of random projections) in sorted order. A query descends
in all trees to the rows that share its longest prefix, then shortens the
prefix in all trees at once until enough different rows are found. Those are
ranked by the exact cosine, and the shards' best are merged. Each block of
queries visits every shard, as a fixed query set does.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Forest:
    """Sorted 32-bit hash strings of one shard's vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 11, bits: int = 32) -> None:
        self.bits, self.trees = bits, trees
        self.planes = np.random.default_rng(seed).standard_normal((vectors.shape[1], trees * bits))
        keys = self.hashed(vectors)
        self.order = np.argsort(keys, axis=0, kind="stable").T
        self.keys = np.sort(keys, axis=0).T

    def hashed(self, vectors: np.ndarray) -> np.ndarray:
        signs = (vectors @ self.planes > 0).reshape(len(vectors), self.trees, self.bits)
        return signs @ (1 << np.arange(self.bits - 1, -1, -1, dtype=np.int64))

    def candidates(self, vectors: np.ndarray, least: int):
        """For each vector the rows that share the longest prefixes, ``least`` at least if there are so many."""
        n, wanted = self.keys.shape[1], min(least, self.keys.shape[1])
        hashes = self.hashed(vectors)
        levels = np.arange(self.bits, -1, -1)
        low = np.empty((len(levels), self.trees, len(vectors)), np.int64)
        high = np.empty_like(low)
        for i, level in enumerate(levels):
            free = self.bits - level
            first = (hashes >> free) << free
            for t in range(self.trees):
                low[i, t] = np.searchsorted(self.keys[t], first[:, t], "left")
                high[i, t] = np.searchsorted(self.keys[t], first[:, t] + (1 << free), "left")
        for q in range(len(vectors)):
            found = np.zeros(n, bool)
            for i in range(int(np.argmax((high[:, :, q] - low[:, :, q]).sum(axis=1) >= wanted)), len(levels)):
                for t in range(self.trees):
                    found[self.order[t, low[i, t, q]:high[i, t, q]]] = True
                if np.count_nonzero(found) >= wanted:
                    break
            yield np.flatnonzero(found)


def nearest(rows: pd.DataFrame, queries: pd.DataFrame, k: int, trees: int, least: int) -> pd.DataFrame:
    """The ``k`` best of ``rows`` for each of ``queries``; both hold vec_id and vector, all of one length."""
    vectors, ids = np.stack(rows.vector.to_numpy()).astype("f8"), rows.vec_id.to_numpy()
    asked = np.stack(queries.vector.to_numpy()).astype("f8")
    # Scaled by the largest component first, so that no square overflows or vanishes.
    unit = lambda v: (w := v / np.abs(v).max(axis=1, keepdims=True)) / np.sqrt((w * w).sum(axis=1, keepdims=True))
    vectors, asked = unit(vectors), unit(asked)
    out = []
    for start in range(0, len(asked), 512):
        block = asked[start:start + 512]
        forest = Forest(vectors, trees) if not start else forest
        for q, found in enumerate(forest.candidates(block, least + 1)):
            query = queries.vec_id.iat[start + q]
            found = found[ids[found] != query]
            scores = (vectors[found] * block[q]).sum(axis=1)
            best = np.lexsort((ids[found], -scores))[:k]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[found][best], "score": scores[best]}))
    return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", trees: int = 48, least: int = 1600, shard_rows: int = 4096,
                       block_rows: int = 65536) -> DataFrame:
    """The ``k`` nearest rows of each query: query_id, rank (from 1), vec_id, score (cosine).

    ``queries`` has the same columns as ``vectors``. A query never finds a row
    with its own id. Ties go to the smaller id, and rows with an equal id and
    vector count once. Vectors that are null, zero or empty, or hold a null
    or a component that isn't finite, take no part; vectors of different lengths are never compared. ``least`` rows of every
    shard are ranked for each query; more give a higher recall.
    """
    def usable(df: DataFrame) -> DataFrame:
        values = F.col(vector_col).cast("array<double>")
        sound = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.select(F.col(id_col).cast("long").alias("vec_id"), values.alias("vector")).where(
            F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0)).dropDuplicates()

    rows, asked = usable(vectors), usable(queries)
    shards = max(1, -(-vectors.count() // shard_rows))
    blocks = max(1, -(-queries.count() // block_rows))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    length = F.size("vector").alias("length")
    held = rows.select("*", length, spread(shards).alias("shard"), every(blocks).alias("block"))
    sent = asked.select("*", length, spread(blocks).alias("block"), every(shards).alias("shard"))
    key = ["length", "shard", "block"]

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return nearest(left, right, k, trees, least)

    found = held.groupBy(*key).cogroup(sent.groupBy(*key)).applyInPandas(
        search, "query_id long, vec_id long, score double")
    # A query has k rows from each shard.
    order = F.expr("row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)")
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
