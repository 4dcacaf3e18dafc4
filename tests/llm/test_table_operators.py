"""Neighbours, mixing, archives, chats and URL rules against plain versions on small rows."""

from __future__ import annotations

import base64
import gzip
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from dugout.llm import chat_format, jobs, prefix_forest, source_mixing, url_rules, warc_chunks


def test_forest_recall_and_scores(spark):
    dice = np.random.default_rng(3)
    vectors = dice.standard_normal((3000, 16)) + 2 * dice.standard_normal((10, 16))[dice.integers(0, 10, 3000)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [float("nan")] * 16), (9003, [None] + [1.0] * 15), (9004, [1.0])]
    table = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>")
    found = prefix_forest.nearest_neighbours(table, table.where("vec_id % 50 = 0"), least=300, shard_rows=1000).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query, own in found.groupby("query_id"):
        scores = unit @ unit[query]
        scores[query] = -2
        hits += len(set(np.argsort(-scores)[:5]) & set(own.vec_id))
        assert own.score.to_numpy() == pytest.approx(scores[own.vec_id])
        assert own["rank"].tolist() == [1, 2, 3, 4, 5]
    assert found.query_id.nunique() == 60 and hits / 300 >= 0.9


def test_forest_ties_go_to_the_smaller_id(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(8)], "vec_id long, embedding array<double>")
    found = prefix_forest.nearest_neighbours(table, table.where("vec_id = 2")).orderBy("rank").toPandas()
    assert found.vec_id.tolist() == [0, 1, 3, 4, 5]


def test_mixing_meets_the_repeat_limit_and_uses_every_document(spark):
    sizes = {"a": 4000, "b": 1000, None: 500}
    rows = [(i, "one two three", s) for s, n in sizes.items() for i in range(n)] + [(1, None, "empty"), (2, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("epoch_note", F.lit(1))
    mixed = source_mixing.mix_sources(docs, ["doc_id", "source"], repeat_limit=2.0, blocks=100)
    drawn = {r.source: (r.n, r.docs) for r in mixed.groupBy("source").agg(
        F.count("*").alias("n"), F.countDistinct("doc_id").alias("docs")).collect()}
    assert {s: d for s, (_, d) in drawn.items()} == {**sizes, "empty": 2}
    assert drawn["a"][0] == 4000 and drawn[None][0] == pytest.approx(1000, rel=0.03)
    assert drawn["b"][0] == pytest.approx(1000 * 4 ** (1 / 3), rel=0.05)
    half = mixed.where("position < 0.5").groupBy("source").count().collect()
    assert {r.source: r["count"] / drawn[r.source][0] for r in half if r.source != "empty"} == pytest.approx(
        {s: 0.5 for s in sizes}, abs=0.05)
    assert source_mixing.mix_sources(docs.limit(0), ["doc_id"]).count() == 0


def test_mixing_keeps_documents_without_a_token(spark):
    rows = [(i, None if i % 2 else "one two", "a") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    drawn = source_mixing.mix_sources(docs, ["doc_id"]).collect()
    assert sorted(r.doc_id for r in drawn) == list(range(40))


def test_entropy_target(spark):
    shares = spark.createDataFrame([(0.9,), (0.05,), (0.05,)], "share double")
    exponent = source_mixing.mixing_exponent(shares, repeat_limit=None, entropy=0.8)
    weights = np.array([0.9, 0.05, 0.05]) ** exponent
    weights /= weights.sum()
    assert -(weights * np.log(weights)).sum() / np.log(3) == pytest.approx(0.8, abs=1e-6)


def test_archives_give_back_oversized_payloads_in_chunks(spark, tmp_path):
    payloads = [b"", b"x\r\n\r\ny" * 700, bytes(range(256)) * 9, b"short"]
    records = spark.createDataFrame(
        [(f"r{i}", f"http://a.example/{i}", p, base64.b32encode(hashlib.sha1(p).digest()).decode(), None)
         for i, p in enumerate(payloads)], "record_id string, target string, payload binary, digest string, refers_to string")
    assert records.where(warc_chunks.base32_sha1(F.col("payload")) != F.col("digest")).isEmpty()
    path = f"file://{tmp_path}/archives"
    warc_chunks.write_archives(records, path, chunk_bytes=1000, file_chunks=2)
    chunks = warc_chunks.read_chunks(spark, path).cache()
    assert chunks.agg(F.max(F.length("data"))).first()[0] == 1000
    whole = {}
    for row in chunks.orderBy("record_id", "chunk").collect():
        whole[row.record_id] = whole.get(row.record_id, b"") + bytes(row.data)
    assert whole == {f"r{i}": p for i, p in enumerate(payloads)}
    read = warc_chunks.read_records(chunks).orderBy("record_id").toPandas()
    assert read.intact.all() and read.payload_bytes.tolist() == list(map(len, payloads))
    broken = warc_chunks.read_records(chunks.where("chunk <> 1")).toPandas().set_index("record_id")
    assert not broken.intact["r1"] and broken.intact["r3"]


def test_standard_archives_are_read(spark, tmp_path):
    # Made up after the standard's examples: HTTP headers, no digest, another case of names, gzipped member by member.
    body, http = b"<html>hi</html>", b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"
    record = lambda kind, i, content, more: (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id: <urn:uuid:{i}>\r\n{more}Content-Length: {len(content)}\r\n\r\n"
    ).encode() + content + b"\r\n\r\n"
    parts = [record("warcinfo", 1, b"software: x", ""), record(
        "response", 2, http + body, "WARC-Target-URI: http://a.example/\r\nContent-Type: application/http; msgtype=response\r\n")]
    (tmp_path / "plain.warc").write_bytes(b"".join(parts))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, parts)))
    found = warc_chunks.read_records(warc_chunks.read_chunks(spark, str(tmp_path))).collect()
    assert sorted((r.record_id, r.payload_bytes, r.intact) for r in found) == [
        ("urn:uuid:1", 11, True)] * 2 + [("urn:uuid:2", len(body), True)] * 2
    assert {r.payload_digest for r in found if r.target} == {base64.b32encode(hashlib.sha1(body).digest()).decode()}


def test_equal_pages_revisit_the_first(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "same"), (1, "v", "same"), (1, "v", "same"), (2, None, None), (4, "w", ""),
                                   (None, "z", "alone"), (-3, "n", "below"), (5, "n", "below")],
                                  "page_id long, url string, html string")
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    by_list, by_shuffle = (sorted(jobs.archived_pages(spark, str(tmp_path), small_rows=n).collect(), key=str) for n in (99, 0))
    assert by_list == by_shuffle
    below = {r.page_id: (r.record_type, r.refers_to) for r in by_list if r.page_id in (-3, 5)}
    assert below == {-3: ("response", None), 5: ("revisit", -3)}
    found = [r for r in by_list if r.page_id not in below]
    rows = sorted((r.page_id or 0, r.record_type, r.refers_to, r.payload_bytes) for r in found)
    assert rows[:1] == [(0, "response", None, 5)] and rows[3:] == [
        (2, "response", None, 0), (3, "revisit", 1, 4), (4, "revisit", 2, 0)]
    assert {r[1] for r in rows[1:3]} == {"response", "revisit"}


def test_layouts_become_the_same_turns(spark):
    # Made-up exchanges in the layouts that the mappings declare.
    texts = ['{"messages":[{"role":"user","content":"hi"},{"role":"assistant","content":"yo"}]}',
             '{"conversations":[{"from":"human","value":"hi"},{"from":"gpt","value":"yo"}]}',
             '{"prompt":"hi","response":"yo"}', '{"instruction":"hi","input":"","output":"yo"}', '{"other":1}']
    records = spark.createDataFrame(list(enumerate(texts)), "id long, json string").select(
        "id", F.parse_json("json").alias("record"))
    turns = chat_format.canonical_turns(records, "record", ["id"])
    found = {}
    for row in turns.orderBy("id", "part").collect():
        found.setdefault(row.id, []).append((row.role, row.text) if row.layout else None)
    assert found == {**{i: [("user", "hi"), ("assistant", "yo")] for i in range(4)}, 4: [None]}


def test_control_strings_survive_the_round_trip(spark):
    # Made-up texts that hold control strings, backslashes and marks of the template itself.
    said = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\n", "\\<|\\\\", "<\\|", "a\\", "", None, "<<SYS>> |> <|", "é😀"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(2, None, None, "x"), (2, 0, "a|", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    records = turns.select("conv_id", "turn", F.to_variant_object(F.struct("role", "text")).alias("record"))
    chats = chat_format.format_chats(chat_format.canonical_turns(records, "record", ["conv_id", "turn"]), "conv_id",
                                     ["turn", "part"])
    read = {r.conv_id: r for r in chat_format.read_chats(chats, "conv_id").collect()}
    assert [(t.role, t.text) for t in read[1].turns] == [(r, t or "") for _, _, r, t in rows[:len(said)]]
    assert read[1].loss_text == "".join(t or "" for t in said[1::2])
    assert [(t.role, t.text) for t in read[2].turns] == [("", "x"), ("a|", "y")]


def test_url_rules_match_a_plain_search(spark):
    hosts = ["a.net", "example.net", "x.Example.net", "free-bets.example.com", "notexample.com", "b.org", "net"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/de/x?y=/fr/", "/fr/#z")] + [None, "", "no", "://"]
    pages = spark.createDataFrame(list(enumerate(urls)) + [(0, urls[0])], "page_id long, url string").withColumn(
        "rule", F.lit("own"))
    sites = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    found = url_rules.judge_urls(pages, jobs.URL_RULES).collect()
    assert len(found) == len(urls) + 1
    for row in found:
        fits = [(len(h + p), h + p, v) for h, p, v in sites
                if (row.host == h or row.host.endswith("." + h)) and row.path.startswith(p)]
        word = "bets" in row.host
        expected = max(fits)[1:] if fits else (None, "block" if word else "allow")
        assert (row.rule, row.verdict) == expected
