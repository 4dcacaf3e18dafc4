"""From raw documents to packed training sequences.

Languages are identified, near-duplicates go, personal data is masked, the
sources are mixed and the result is packed. Each stage works on the whole
table that the one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import language_id, order_minhash, personal_data, sequence_packing, source_mixing
from dugout.llm.storage import written

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose language is clear, with that language; null, letterless and undecided texts go."""
    found = language_id.identify(docs, language_id.learn_dictionaries(docs), COLUMNS)
    return found.where("accepted").withColumn("lang", F.col("lang_pred")).select(*COLUMNS)


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each class of near-duplicates: the one with the smallest id. Texts without a word stay."""
    keyed = docs.select(*COLUMNS, order_minhash.text_key(F.col("text")).alias("key"))
    kept = order_minhash.near_duplicates(docs).where("kept AND key IS NOT NULL").select(
        F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key")).distinct()
    found = keyed.join(kept, F.col("key").eqNullSafe(F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("kept_id")),
                       "left_semi").dropDuplicates(["key", "doc_id"])
    return found.unionByName(keyed.where("key IS NULL")).select(*COLUMNS)


def mask_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, their personal data replaced by its kind; null texts stay null."""
    found = personal_data.personal_spans(docs, COLUMNS)
    masked = personal_data.redacted(F.col("text"), F.col("spans"))
    return found.withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def mix_by_source(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, those of small sources up to twice, laid out so that each stretch has the mix's weights."""
    mixed = source_mixing.mix_sources(docs, COLUMNS)
    stretch = F.floor(F.col("position") * 4096)
    return mixed.repartition(stretch).sortWithinPartitions("position").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The pieces of all documents in training sequences."""
    return sequence_packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_class),
    ("personal_data", mask_personal_data),
    ("mixing", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the ``documents`` table in the folder ``root``, each result stored before the next reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
