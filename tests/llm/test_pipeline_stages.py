"""Each stage of the corpus pipeline on its own, over nulls, repeated rows and an empty table."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)


def prose(seed: int, syllables: str) -> str:
    """Invented text of 60 words from a language's syllables."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(syllables.split(), k=3)) for _ in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    # Made-up languages and a made-up address.
    texts = {i: (prose(i, "ka to mi ne ru"), "aa") for i in range(8)} | {
        i: (prose(i, "schl onk wurz eif grumb"), "bb") for i in range(10, 18)}
    texts |= {20: (texts[3][0], "aa"), 21: (texts[4][0] + " ask some.one@mail.example", "aa"), 22: (None, None), 23: ("", "aa")}
    rows = [(i, t, lang, "web" if i % 3 else "books", len(t or "")) for i, (t, lang) in texts.items()]
    repeated = [r for r in rows if r[0] in (5, 22)]
    return spark.createDataFrame(rows + repeated, "doc_id long, text string, lang string, source string, n_chars long")


def after(spark, docs, stage: str) -> list[tuple]:
    found = STAGES[stage](spark, docs, "")
    assert found.columns == docs.columns
    return [tuple(r) for r in found.collect()]


def test_language_drops_only_texts_without_one(spark, docs):
    found = Counter(r[0] for r in after(spark, docs, "language"))
    assert found == Counter(r.doc_id for r in docs.collect() if r.text)


def test_choosing_by_language_identifies_each_text_once(spark, docs):
    plan = STAGES["language"](spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython [") == 1


def test_one_of_each_class_stays(spark, docs):
    found = Counter(r[0] for r in after(spark, docs, "near_duplicates"))
    assert found == Counter([*range(8), *range(10, 18), 22, 22, 23])


def test_masking_changes_nothing_else(spark, docs):
    found = Counter(after(spark, docs, "personal_data"))
    masked = [(r.text or "").replace("some.one@mail.example", "<email>") if r.text is not None else None for r in docs.collect()]
    assert found == Counter((r.doc_id, t, r.lang, r.source, None if t is None else len(t))
                            for r, t in zip(docs.collect(), masked, strict=True))


def test_mixing_keeps_every_row(spark, docs):
    assert Counter(tuple(r) for r in docs.collect()) <= Counter(after(spark, docs, "mixing"))


def test_packing_holds_every_document(spark, docs):
    pieces = STAGES["packing"](spark, docs, "").collect()
    whole = Counter(r.doc_id for r in docs.collect())
    assert {r.doc_id for r in pieces} == set(whole)
    assert all(sum(p.length for p in pieces if p.doc_id == i) == n * next(p.doc_tokens for p in pieces if p.doc_id == i)
               for i, n in whole.items())


@pytest.mark.parametrize("stage", STAGES)
def test_an_empty_table_stays_empty(spark, docs, stage):
    assert STAGES[stage](spark, docs.limit(0), "").count() == 0
