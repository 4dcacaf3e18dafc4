"""Quality rules, language, near-duplicates, personal data and packing against plain versions on small rows."""

from __future__ import annotations

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dugout.llm import language_id, order_minhash, personal_data, quality_rules, sequence_packing

DOCS = "doc_id long, text string, lang string, kept string"


def words(n: int, seed: int, letters: str = "abcdefgh") -> str:
    dice = random.Random(seed)
    return " ".join("".join(dice.choices(letters, k=dice.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, and a column named like an operator's own."""
    long_text = words(30_000, 1) + " " + "x" * 100_000
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t", None, "a"), (4, long_text, "en", None),
            (5, words(60, 2), "en", "a"), (5, words(60, 2), "en", "a"), (None, "one\x1ctwo Ünï. it's 12", None, "b")]
    return spark.createDataFrame(rows, DOCS)


def test_measures_match_a_plain_count():
    for text in (words(200, 3, "ab") + "\nx y\nx y\n \n#*$%", "", "a b c d e a b c d e", "one\xa0word"):
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        assert quality_rules.measure(text)[:5] == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered))


def test_binomial_bound_is_exact():
    from math import comb

    exact = sum(comb(400, k) * 0.02**k * 0.98**(400 - k) for k in range(4))
    assert quality_rules.at_most(3, 400, 0.02) == pytest.approx(exact)
    assert quality_rules.at_most(8, 400, 0.02) == 1.0


def test_cutoffs_reject_bad_documents_only_with_enough_good_ones(spark):
    texts = [(i, words(30, i), "en") for i in range(3000)] + [(10_000 + i, "# ".join([words(1, i)] * 2) + "# " + words(
        20, i) + " #" * 30, "en") for i in range(60)] + [(20_000, words(20, 5) + " #" * 30, "fr")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i < 10_000)) for i, _, _ in texts] + [(1, 0), (2, None)],
                                   "doc_id long, quality int")
    judged = quality_rules.judge(quality_rules.measured(docs, ["doc_id", "lang"]).cache(), labels).toPandas()
    en = judged[judged.lang == "en"]
    assert en[en.doc_id < 10_000].kept.mean() > 0.98
    assert not en[(en.doc_id >= 10_000) & ~en.base_failed].kept.any()
    assert judged[judged.lang == "fr"].failed_rules.map(len).sum() == 0


def test_quality_of_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    judged = quality_rules.judge(quality_rules.measured(odd_docs, ["doc_id", "lang"]), labels)
    rows = {r.doc_id: r for r in judged.collect()}
    assert judged.count() == 7 and rows[1].n_words == 0 and not rows[1].kept and rows[4].n_words == 30_001


def test_language_on_held_out_texts(spark, odd_docs):
    common = {"en": ["the", "and", "of", "with", "which"], "de": ["der", "und", "nicht", "ein", "schön"]}
    dice = random.Random(7)
    texts = [(i, " ".join(dice.choices(common[lang], k=40)), lang) for i in range(200) for lang in common]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    learned = language_id.learn_dictionaries(docs.where("doc_id < 100"))
    found = language_id.identify(docs.where("doc_id >= 100"), learned, ["doc_id", "lang"]).toPandas()
    assert (found.lang == found.lang_pred).all() and found.accepted.all()
    odd = {r.doc_id: r for r in language_id.identify(odd_docs, learned, ["doc_id", "kept"]).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and odd[4].lang_pred in common
    empty = language_id.identify(docs, language_id.learn_dictionaries(docs.limit(0)), ["doc_id"])
    assert {(r.lang_pred, r.accepted) for r in empty.collect()} == {("und", False)}


def test_leads_of_one_byte_are_not_accepted(spark):
    learned = {"en": b"the and of with which " * 9, "de": b"der und nicht ein aber " * 9}
    packers = [language_id.Packer(data) for data in learned.values()]
    texts = [words(n, n, "abdehinrtu") for n in range(1, 60)] + ["the and of with which"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    accepted = {r.doc_id: r.accepted for r in language_id.identify(docs, learned, ["doc_id"]).collect()}
    leads = [abs(packers[0].size(t.encode()) - packers[1].size(t.encode())) for t in texts]
    assert 1 in leads and not any(accepted[i] for i, lead in enumerate(leads) if lead < 2)
    assert accepted[59]


def test_near_duplicate_classes_match_all_pairs(spark):
    base, texts = words(120, 1).split(), []
    for i in range(60):
        copy, dice = list(base), random.Random(i)
        for _ in range(i % 6):
            copy[dice.randrange(len(copy))] = f"w{i}"
        texts.append(" ".join(copy))
    texts += [words(80, 100 + i) for i in range(20)] + ["tiny text", "tiny text", None, "", " "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hashes = order_minhash.WordHashes()
    kmers = [set(order_minhash.labelled_kmers(t or "", hashes).tolist()) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(kmers):
        for j, b in enumerate(kmers[:i]):
            if a and b and len(a & b) >= 0.8 * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    found = order_minhash.near_duplicates(docs).toPandas().set_index("doc_id")
    assert found.class_id.sort_index().tolist() == root
    assert found.kept.sum() == len(set(root))


def test_links_far_from_every_centre_are_found(spark):
    # Made-up copies: each two replace the same three words of one text by others, so they resemble each other most.
    base, texts = words(150, 1).split(), []
    for i in range(400):
        copy = list(base)
        for place in random.Random(i // 2).sample(range(5, 145, 5), 3):
            copy[place] = f"w{i}"
        texts.append(" ".join(copy))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = order_minhash.near_duplicates(docs).toPandas().set_index("doc_id").class_id
    assert [i for i in range(0, 400, 2) if found[i] != found[i + 1]] == []
    assert found.nunique() > 20


def test_large_buckets_are_compared_across_their_parts(spark):
    texts = [(i, words(60, i // 2) + f" x{i}") for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").select(
        order_minhash.text_key(F.col("text")).alias("key"), "text", "doc_id")
    members = docs.select("key", F.col("key").alias("root"), F.lit(1).alias("bucket"), F.lit(40).alias("size"))
    pairs = order_minhash.close_pairs(members, docs, 0.8, part=8)
    ids = [docs.select(F.col("key").alias(k), F.col("doc_id").alias(f"id_{k}")) for k in "ab"]
    found = pairs.join(ids[0], "a").join(ids[1], "b").select("id_a", "id_b").collect()
    assert sorted(tuple(sorted(r)) for r in found) == [(i, i + 1) for i in range(0, 40, 2)]


def test_near_duplicates_of_odd_rows(spark, odd_docs):
    found = order_minhash.near_duplicates(odd_docs).toPandas()
    assert len(found) == 7 and found[found.doc_id == 5].class_docs.tolist() == [2, 2]
    assert order_minhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_alignment_needs_the_same_order():
    hashes = order_minhash.WordHashes()
    a, b = words(50, 1), words(50, 2)
    one, two = (order_minhash.labelled_kmers(t, hashes) for t in (f"{a} {b}", f"{b} {a}"))
    assert order_minhash.aligned_share(one, one, 0.8) == 1.0
    assert order_minhash.aligned_share(one, two, 0.8) == 0.0


def plain_spans(text: str) -> str:
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
                "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", "card": r"[0-9]([\x20-]?[0-9])+",
                "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}

    def sound(kind: str, value: str) -> bool:
        digits = re.sub("[^0-9]", "", value)
        check = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(digits[::-1]))
        return {"email": True, "ip": kind == "ip" and all(int(p) < 256 for p in value.split(".")),
                "card": 14 <= len(digits) <= 19 and check % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]

    found = [(m.start(), i, m.end(), kind) for i, (kind, p) in enumerate(patterns.items())
             for m in re.finditer(p, text) if sound(kind, m[0])]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def test_fixed_spans_match_plain_patterns(spark):
    # Made-up personal data and strings that only resemble it.
    texts = ["mail a.b@c.example_x@d.example now", "a@b.c@d.e, 10.0.0.255 10.0.0.256 1.2.3.4.5", "é😀 4111 1111 1111 1111.",
             "+1 (555) 010-9999 and +1 5", "007.0.0000001.9", "4111-1111-1111-1112", "x@y.z", "9" * 50_000,
             "a" * 50_000 + "@", "1.1.1.1" * 3, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_spans(docs, ["doc_id"]).select(
        "doc_id", personal_data.listed(F.col("base")).alias("spans")).collect()
    assert {r.doc_id: r.spans for r in found} == {i: plain_spans(t) for i, t in enumerate(texts)}


def test_contexts_reveal_identifiers_that_the_patterns_miss(spark):
    # Made-up phone numbers; the last has too few digits for the fixed pattern.
    texts = [f"reach +1 555 01{i:02} 99{i:02} today" for i in range(12)] + ["reach +1 555 0133 9 today", "in 1999 all was fine"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_spans(docs, ["doc_id", "text"]).withColumn(
        "masked", personal_data.redacted(F.col("text"), F.col("spans"))).toPandas().set_index("doc_id")
    assert found.base[12] == [] and found.masked[12] == "reach <phone> today"
    assert found.masked[0] == "reach <phone> today" and found.masked[13] == texts[13]


def test_contexts_reveal_identifiers_of_another_shape(spark):
    # Made-up phone numbers; two lack the plus sign, one of them the country code, too. The year is no phone number.
    texts = [f"reach +1 555 01{i:02} 99{i:02} today" for i in range(30)] + [
        "reach 1 555 0133 9901 today", "reach (555) 0134-990 today", "reach 1999 today", "paid 1 555 0133 9902 then"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.personal_spans(docs, ["doc_id", "text"]).withColumn(
        "masked", personal_data.redacted(F.col("text"), F.col("spans"))).toPandas().set_index("doc_id").masked
    assert found[30] == "reach <phone> today" and "0134" not in found[31]
    assert found[32] == texts[32] and found[33] == texts[33]


def test_packing_holds_every_token_once(spark, odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    pieces = sequence_packing.pack_documents(odd_docs.where("doc_id IS NULL OR doc_id < 5"), size=256).toPandas()
    for doc_id, text in odd_docs.where("doc_id < 5").select("doc_id", "text").collect():
        ids = np.asarray([*plain.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and own.length.sum() == len(ids)
        assert own.ids_crc32.tolist() == [
            zlib.crc32(ids[s:s + n].tobytes()) for s, n in zip(own.start, own.length, strict=True)]
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        total = own.length.sum()
        assert own.offset.tolist() == [0, *own.length.cumsum()[:-1]] and (total == 256 or total & (total - 1) == 0)
    assert sequence_packing.pack_documents(odd_docs.limit(0)).count() == 0


def test_word_ids_equal_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = sequence_packing.WordIds(path, most=5)
    assert ids.direct
    for text in ("It's GRÖSSE, naïve... Ünder!? x;y 12a ΣΑΣ é <|endoftext|>b 日本", "a\x1cb c", "", words(50, 1)):
        assert ids.ids(text) == ids.encode(text)


def test_parts_that_words_share_are_tokenized_once(monkeypatch):
    ids = sequence_packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    text, merged, merge = "Tree*** tree, TREE%%% tree*** (((*** Öl*** öl%%%", [], ids.merge
    expected = ids.encode(text)
    monkeypatch.setattr(ids, "encode", lambda word: pytest.fail(f"{word} is simple"))
    monkeypatch.setattr(ids, "merge", lambda part: merged.append(part) or merge(part))
    assert ids.ids(text) == expected
    assert len(merged) == len(set(merged)) == 6


def test_many_finds_in_one_text_and_clashing_names(spark):
    # Made-up addresses, enough of them for many blocks.
    text = " ".join(f"write to user{i}@mail.example or 10.0.0.{i % 300}" for i in range(3000))
    docs = spark.createDataFrame([(1, text, 7, "x"), (2, None, 8, "y")], "doc_id int, text string, row int, others string")
    found = {r.doc_id: r for r in personal_data.personal_spans(docs, docs.columns).withColumns({
        "listed": personal_data.listed(F.col("base")), "masked": personal_data.redacted(F.col("text"), F.col("spans"))}).collect()}
    assert found[1].listed == plain_spans(text) and (found[1].row, found[1].others, found[2].row) == (7, "x", 8)
    assert found[1].masked.count("<email>") == 3000 and "@" not in found[1].masked and found[2].masked is None
    assert personal_data.personal_spans(docs.limit(0), ["doc_id"]).count() == 0


def test_overlapping_spans_are_masked_as_one(spark):
    rows = [("abcdefghij", [(1, 0, 4), (3, 1, 6), (4, 2, 5), (6, 3, 8)]), ("é😀x", [(0, 1, 2)]), ("", []), (None, [])]
    docs = spark.createDataFrame(rows, "text string, spans array<struct<start:int,place:int,stop:int>>")
    assert [r[0] for r in docs.select(personal_data.redacted(F.col("text"), F.col("spans"))).collect()] == [
        "a<email><phone>ij", "<ip>x", "", None]
