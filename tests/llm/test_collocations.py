"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from dugout.llm.collocations import (
    COMMON,
    Block,
    collocations,
    frequent_phrases,
    likely_phrases,
    numbered,
    packed,
    sizes_of,
    stripes_of,
    word_bitmap,
)


def plain(rows: list[tuple], max_words: int, min_count: int, top: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for lang, text in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, max_words + 1):
                counts[lang or "und"].update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        scored = []
        for p, a in candidates.items():
            inside = lambda q: any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and inside(q) and 100 * b >= 80 * a for q, b in candidates.items()):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]])
                                        for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


@pytest.fixture(scope="module")
def texts():
    dice = random.Random(3)
    common = ["the", "The", "of", "new york city hall", "new york", "a b c d e", "é\xa0x", "ÉCOLE", "x.y", "so,so", "the the the"]
    make = lambda: "".join(dice.choice(common) + dice.choice([" ", " ", "  ", "\t", ", ", "\n", ". "])
                           for _ in range(dice.randint(1, 60)))
    rows = [(dice.choice(["en", "en", "en", "fr", None]), make()) for _ in range(300)]
    return rows + [("en", None), ("en", ""), (None, " \n\t"), ("en", "the of " * 20_000), *[rows[0]] * 3]


@pytest.mark.parametrize("limits", [(4, 30, 2000), (2, 5, 3), (5, 10, 50)])
def test_phrases_match_a_plain_count(spark, texts, limits):
    docs = spark.createDataFrame([(*row, "x") for row in texts], "lang string, text string, phrase string").repartition(5)
    max_words, min_count, top = limits
    found = collocations(docs, max_words=max_words, min_count=min_count, top=top)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == plain(texts, *limits)


def test_no_phrases_without_texts(spark):
    docs = spark.createDataFrame([("en", "one two")], "lang string, text string")
    assert collocations(docs).count() == 0 and collocations(docs.limit(0)).count() == 0


def test_phrases_of_very_common_words_are_counted_whole(spark):
    rows = [("en", f"the of w{i % 40} " * 6_000) for i in range(12)]
    assert sum(text.split().count("the") for _, text in rows) > COMMON
    found = collocations(spark.createDataFrame(rows, "lang string, text string").repartition(4), block_words=50_000)
    assert sorted(map(tuple, found.collect())) == plain(rows, 4, 30, 2000)


def test_phrases_are_not_sent_whole_to_every_task(spark, capsys):
    docs = spark.createDataFrame([("en", "one two three four " * 40)], "lang string, text string")
    collocations(docs).explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    # Only the count of all words, a row for each language, may be.
    assert plan.count("SortMergeJoin") == 3 and plan.count("BroadcastHashJoin") <= 1


def test_common_words_share_their_slices():
    words = pa.compress(b",".join(b"w%d" % i for i in range(1000)), "zstd", asbytes=True)
    block = Block({"lang": "en", "words": words, "numbers": packed(np.tile(np.arange(1, 1001, dtype=np.int32), 3))})
    batches = list(stripes_of(block, 3, np.arange(2998), 0, 16))
    assert sum(map(len, batches)) == 16 and sum(sizes_of(b).sum() for b in batches) == 1000


def test_rare_phrases_of_frequent_words_are_not_likely(spark):
    dice = random.Random(5)
    rare = [f"w{i}" for i in range(100)] * 40
    dice.shuffle(rare)
    blocks = numbered(spark.createDataFrame([("en", " ".join(rare)), *[("en", "new york")] * 40], "lang string, text string"), 500)
    words = frequent_phrases(blocks, 1, 30).where("word <> ''")
    assert words.count() == 102
    likely = likely_phrases(blocks, 2, 30, spark.sparkContext.broadcast(word_bitmap(words)))
    assert np.unpackbits(np.frombuffer(likely, np.uint8)).sum() == 1
