"""Interpolated n-gram scores against a plain model over the same counts."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dugout.llm.interpolated_scores import score_texts


def tokens(text):
    return [*(text or "").lower().split(), "\n"]


@pytest.fixture(scope="module")
def rows():
    dice = random.Random(4)
    follow = {w: dice.choices("abcdefghij", k=3) for w in "abcdefghij"}
    made = []
    for i in range(400):
        words = [dice.choice("abcdefghij")]
        while len(words) < dice.randint(2, 40):
            words.append(dice.choice(follow.get(words[-1], "abc")) if dice.random() < 0.9 else f"rare{dice.randrange(300)}")
        made.append((i, " ".join(words), i % 7 != 2))
    return made + [(900, None, True), (901, "", False), (902, " \n", None), (903, "A b\tnever seen", False),
                   (904, "a b " * 3000, True), *[made[0]] * 2]


@pytest.mark.parametrize("order", [1, 2, 3])
@pytest.mark.parametrize("block", [1 << 21, 300])
def test_unlearned_weights_match_a_plain_model(spark, rows, order, block):
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean").repartition(3)
    found = score_texts(docs, ["doc_id", "text"], F.col("kept"), order=order, rounds=0, block_tokens=block).collect()
    assert len(found) == len(rows)
    counts, contexts = [Counter() for _ in range(order)], [Counter() for _ in range(order)]

    def grams(text, n):
        padded = ["\n"] * (n - 1) + tokens(text)
        return [tuple(padded[i:i + n]) for i in range(len(padded) - n + 1)]

    for _, text, trains in rows:
        if trains:
            for n in range(order):
                counts[n].update(grams(text, n + 1))
                contexts[n].update(g[:-1] for g in grams(text, n + 1))
    total, types = sum(counts[0].values()), len(counts[0])
    for row in found:
        c = [counts[0][g] for g in grams(row.text, 1)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(c), sum(x > 0 for x in c), total)
        assert row.base_score == pytest.approx(sum(math.log10((x + 1) / (total + types + 1)) for x in c))
        score, of_row = 0.0, [grams(row.text, n + 1) for n in range(order)]
        for i in range(len(c)):
            p = 1 / (types + 1)
            for n in range(order):
                g = of_row[n][i]
                if contexts[n][g[:-1]]:
                    p = (p + counts[n][g] / contexts[n][g[:-1]]) / 2
            score += math.log10(p)
        assert row.score == pytest.approx(score)


def test_learned_weights_make_new_texts_more_probable(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean")
    def new_texts(**options):
        found = score_texts(docs, ["doc_id", "kept"], F.col("kept"), **options)
        return found.where("NOT kept").agg(F.sum("score"), F.sum("base_score")).first()

    even, base = new_texts(rounds=0)
    learned, _ = new_texts()
    assert learned > even and learned > base
    assert new_texts(order=1)[0] < learned


def test_a_model_of_nothing(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = {r.doc_id: r for r in score_texts(docs, ["doc_id"], F.lit(False)).collect()}
    assert found[1].n_tokens == 3 and found[1].n_known == found[1].train_tokens == 0 and found[1].score == 0
    assert score_texts(docs.limit(0), ["doc_id"]).count() == 0
