"""Periodic runs against a plain search over every period."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dugout.llm.periodic_runs import RunCatcher, find_runs, periodic_runs


def plain_runs(words: list, min_length: int, min_exponent: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for q in range(1, len(words) // min_exponent + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(min_length, min_exponent * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted((*k, q) for k, q in found.items())


@st.composite
def repeating_words(draw):
    words = draw(st.lists(st.integers(0, draw(st.sampled_from([0, 1, 3, 30]))), max_size=120))
    for _ in range(draw(st.integers(0, 3))):
        if len(words) > 3:
            at, period = draw(st.integers(0, len(words) - 1)), draw(st.integers(1, len(words) // 3))
            for i in range(at + period, min(len(words), at + draw(st.integers(2, 5)) * period)):
                words[i] = words[i - period]
    return words


@settings(max_examples=300, deadline=None)
@given(repeating_words(), st.sampled_from([(24, 3), (2, 2), (6, 2), (10, 4)]), st.sampled_from([1, 7, 50]))
def test_runs_match_a_plain_search_however_words_arrive(words, limits, step):
    expected = plain_runs(words, *limits)
    assert find_runs(words, *limits) == expected
    online = RunCatcher(*limits)
    for i in range(0, len(words), step):
        online.append(np.array(words[i:i + step]))
        assert online.runs() == plain_runs(words[:i + step], *limits)


def test_long_texts_of_one_word_and_of_a_long_period():
    assert find_runs(["a"] * 50_000) == [(0, 50_000, 1)]
    assert find_runs([i % 997 for i in range(30_000)]) == [(0, 30_000, 997)]
    dice = random.Random(2)
    assert find_runs([dice.randrange(2) for _ in range(30_000)]) == []
    with pytest.raises(ValueError):
        RunCatcher(24, 1)


def test_odd_rows_and_clashing_names(spark):
    text = "Start  " + "buy\tnow and\n" * 12 + "end"
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n", None), (4, text, "x"), (4, text, "x"), (None, "one two", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, body string, text string")
    found = periodic_runs(docs, ["doc_id", "text"], "body").collect()
    assert sorted((r.doc_id or 0, r.n_words) for r in found) == [(0, 2), (1, 0), (2, 0), (3, 0), (4, 38), (4, 38)]
    repeated = [r for r in found if r.doc_id == 4]
    assert [tuple(run) for run in repeated[0].runs] == [(1, 36, 3)] and repeated[0] == repeated[1]
    assert repeated[0].collapsed == "Start buy now and end" and repeated[0].strongest.period == 3
    assert all(r.strongest is None and r.runs == [] for r in found if r.doc_id != 4)
    assert periodic_runs(docs.limit(0), ["doc_id"], "body").count() == 0
