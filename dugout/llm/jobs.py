"""Ready-to-run jobs over a folder of tables: documents, labels, embeddings and pages.

Each takes ``(spark, folder)`` and returns one row per document, page, piece or neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import (
    collocations,
    interpolated_scores,
    language_id,
    order_minhash,
    personal_data,
    prefix_forest,
    quality_rules,
    sequence_packing,
    source_mixing,
    url_rules,
    warc_chunks,
)
from dugout.llm.storage import written
from dugout.session import fresh_output_dir

#: Sites judged by name, and words in host names that mark advertising and fraud.
URL_RULES = [
    url_rules.site_rule("net", "/", "block"),
    url_rules.site_rule("example.net", "/en/", "allow"),
    url_rules.site_rule("example.com", "/de/", "block"),
    url_rules.site_rule("org", "/fr/", "allow"),
    *map(url_rules.host_word_rule, ("ads", "adult", "bets", "casino", "pills", "spam")),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each document passes the base rules and the certified cutoffs of its language."""
    docs = table(spark, root, "documents")
    measures = written(quality_rules.measured(docs, ["doc_id", "lang"]), "measures")
    judged = quality_rules.judge(measures, table(spark, root, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "failed_rules")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = table(spark, root, "embeddings")
    return prefix_forest.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Each draw of a document in the tempered mix of sources, with its place in the mix."""
    return source_mixing.mix_sources(table(spark, root, "documents"), ["doc_id", "source"])


def duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    found = order_minhash.near_duplicates(table(spark, root, "documents"))
    return found.select("doc_id", "class_id", "class_docs", "kept")


def archived_pages(spark: SparkSession, root: str, archive_bytes: int = 16 << 20, small_rows: int = 200_000) -> DataFrame:
    """Writes all pages as WARC archives and returns what reading them back gives for each page.

    The page with the smallest id among equal payloads is written in full;
    rows that repeat its id and payload revisit it too, so it is written once. Null html is an empty payload.
    Payloads are only shuffled if more than ``small_rows`` of them repeat; else the list of those goes to the payloads.
    Archives have about ``archive_bytes`` each.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    pages = table(spark, root, "pages").select(
        "page_id", F.col("url").alias("target"), payload.alias("payload"), warc_chunks.base32_sha1(payload).alias("digest"),
        F.concat_ws("+", F.hex(F.xxhash64("_metadata.file_path")), "_metadata.row_index").alias("nth"))
    # Rows may share page and payload, so each is known by its place in the table, too.
    first = written(pages.groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "nth")).alias("first"),
        F.count("*").alias("copies"), F.first(F.octet_length("payload")).alias("bytes")), "payloads")
    repeated = first.where("copies > 1").drop("copies", "bytes")
    name = lambda page, n: F.concat_ws("/", F.lit("urn:page"), F.coalesce(page.cast("string"), F.lit("none")),
                                       F.col("digest"), n.cast("string"))
    # Bounded: the list of repeated payloads is sent to every task only if it is short.
    listed = F.broadcast(repeated) if repeated.count() <= small_rows else repeated
    records = pages.join(listed, "digest", "left").select(
        name(F.col("page_id"), F.col("nth")).alias("record_id"), "target", "payload", "digest",
        F.when(F.col("nth") != F.col("first.nth"), name(F.col("first.page_id"), F.col("first.nth"))).alias("refers_to"))
    path = fresh_output_dir(spark, "archives")
    mean = first.agg(F.sum("bytes") / F.sum("copies")).first()[0] or 0
    warc_chunks.write_archives(records, path, file_chunks=int(archive_bytes / (mean + 400)) + 1)
    read = written(warc_chunks.read_records(warc_chunks.read_chunks(spark, path)), "archive-records")
    page_of = lambda c: F.split_part(c, F.lit("/"), F.lit(2)).try_cast("long")
    revisits = read.where("record_type = 'revisit'")
    full = read.where("record_type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("payload_bytes").alias("full_bytes"),
        F.col("payload_digest").alias("full_digest"))
    found = revisits.join(full, "refers_to", "left").withColumns(
        {"payload_bytes": F.col("full_bytes"), "payload_digest": F.col("full_digest")}).select(*read.columns)
    return read.where("record_type <> 'revisit'").unionByName(found).select(
        page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page_of(F.col("refers_to")).alias("refers_to"), "intact")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = table(spark, root, "documents").withColumn("held_out", held_out)
    dictionaries = language_id.learn_dictionaries(docs.where("NOT held_out"))
    return language_id.identify(docs, dictionaries, ["doc_id", "held_out"])


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = personal_data.personal_spans(table(spark, root, "documents"), ["doc_id"])
    count = lambda i: F.size(F.filter("base", lambda s: s["place"] == i)).cast("long")
    return found.select(
        "doc_id", *[count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.PATTERNS)],
        F.sha2(personal_data.listed(F.col("base")), 256).alias("base_sha256"),
        personal_data.listed(F.col("spans")).alias("spans"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return url_rules.judge_urls(table(spark, root, "pages"), URL_RULES)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document in training sequences of 2048 tokens."""
    return sequence_packing.pack_documents(table(spark, root, "documents"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words go together most."""
    return collocations.collocations(table(spark, root, "documents"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """The log probability of every document under an n-gram model that learns from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = table(spark, root, "documents").withColumn("held_out", held_out)
    return interpolated_scores.score_texts(docs, ["doc_id", "held_out"], ~F.col("held_out"))
