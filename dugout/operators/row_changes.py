"""Rows that were inserted, deleted or changed from one release to the next.

Three looks, each at less than the one before: partitions are compared by the
checksums of their files, the rows of those that differ by key and digest, and
only rows whose digests differ column by column.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.rows import row_identity
from dugout.functions.tags import tag_date, tag_suffix
from dugout.operators.ledger import verified_objects
from dugout.operators.releases import SUPPORTED_SCHEMAS, file_status
from dugout.operators.snapshots import without_root
from dugout.sources.specs import ddl_from_columns

CHANGES = "tag string, table_name string, `partition` string, key_text string, change string, changed_columns array<string>"


def usable_releases(files: DataFrame) -> DataFrame:
    """tag and previous_tag of each release that isn't withdrawn and has a supported schema, by tag date, then suffix."""
    usable = files.groupBy("tag").agg(F.bool_or("withdrawn").alias("gone"), F.bool_and(
        F.col("schema_version").isin(*SUPPORTED_SCHEMAS)).alias("supported")).where("supported AND NOT gone")
    # One row per release.
    order = Window.partitionBy(F.lit(0)).orderBy(tag_date(F.col("tag")), tag_suffix(F.col("tag")), "tag")
    return usable.select("tag", F.lag("tag").over(order).alias("previous_tag"))


def differing_files(files: DataFrame) -> DataFrame:
    """Files of both releases for each partition whose checksums differ from the previous release: with tag and ``newer``."""
    pairs = usable_releases(files).where("previous_tag IS NOT NULL")
    sides = pairs.select("tag", F.explode(F.array(
        F.struct(F.col("tag").alias("of"), F.lit(True).alias("newer")),
        F.struct(F.col("previous_tag").alias("of"), F.lit(False).alias("newer")))).alias("side")).select("tag", "side.*")
    part = ["tag", "table_name", "partition"]
    both = files.withColumnRenamed("tag", "of").join(sides, "of").withColumn("sha256", F.lower("sha256"))
    sums = lambda newer: F.array_sort(F.collect_set(F.when(F.col("newer") == newer, F.col("sha256"))))
    changed = both.groupBy(*part).agg(sums(True).alias("new"), sums(False).alias("old")).where("new <> old").select(
        *[F.col(c).alias(f"_{c}") for c in part])
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in part])
    return both.join(changed, same, "left_semi")


def row_changes(spark: SparkSession, files: DataFrame, root: str, ledger: str, keys: dict[str, list[str]]) -> DataFrame:
    """Changes from each usable release to the next, by table and partition, for the tables in ``keys`` (their key columns).

    ``files`` names the files of each release, which lie under ``root``; what
    ``ledger`` knows of them isn't hashed again. A differing partition with a
    missing, damaged or retyped file gives one row, ``unreadable``, and hides no
    other. Else each key that only one release has is ``inserted`` or
    ``deleted``, and one whose distinct rows differ is ``changed``, with the
    columns whose distinct values do. ``key_text`` joins the key with ``|``.
    """
    differing = differing_files(files.where(F.col("table_name").isin(list(keys)))).persist()
    status = file_status(differing, verified_objects(spark, root, ledger, differing.select("path")))
    part = ["tag", "table_name", "partition"]
    judged = status.withColumn("readable", F.bool_and(F.col("reason").isNull()).over(Window.partitionBy(*part))).persist()
    results = [judged.where("NOT readable").select(
        *part, F.lit(None).cast("string").alias("key_text"), F.lit("unreadable").alias("change"),
        F.lit(None).cast("array<string>").alias("changed_columns")).distinct()]
    for table, key in keys.items():
        # Bounded like any scan: the files to be read, which Spark's driver lists anyway.
        rows = judged.where(F.col("readable") & (F.col("table_name") == table)).select(
            "path", "tag", "partition", "newer", "columns").collect()
        if rows:
            results.append(_changed_rows(spark, rows, root, key).select(
                "tag", F.lit(table).alias("table_name"), "partition", "key_text", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, results)


def _changed_rows(spark: SparkSession, files: list, root: str, key: list[str]) -> DataFrame:
    columns = {c["name"]: c["type"] for f in files for c in f["columns"]}
    paths = sorted({f["path"] for f in files})
    data = spark.read.schema(ddl_from_columns(list(columns.items()))).parquet(*[f"{root}/{p}" for p in paths])
    # File paths come with escapes such as %20; a plus sign stands for itself.
    location = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    placed = data.select(F.struct(*data.columns).alias("row"), row_identity(data).alias("digest"),
                         without_root(location, root).alias("_path"))
    # As many rows as the scan has files, twice.
    sides = spark.createDataFrame([(f["path"], f["tag"], f["partition"], f["newer"]) for f in files],
                                  "_path string, tag string, `partition` string, newer boolean")
    text = F.array_join(F.array(*[F.coalesce(F.col(f"row.{c}").cast("string"), F.lit("")) for c in key]), "|")
    # Null and empty key values look alike as text, so keys are told apart by their digest.
    keyed = placed.join(F.broadcast(sides), "_path").select(
        "tag", "partition", "newer", text.alias("key_text"), "digest", "row",
        F.xxhash64(*[F.struct(F.col(f"row.{c}").isNull(), F.col(f"row.{c}")) for c in key]).alias("key"))
    group = ["tag", "partition", "key_text", "key"]
    digests = lambda newer: F.array_sort(F.collect_set(F.when(F.col("newer") == newer, F.col("digest"))))
    compared = keyed.groupBy(*group).agg(digests(True).alias("new"), digests(False).alias("old")).where("new <> old").select(
        *group, F.when(F.size("old") == 0, "inserted").when(F.size("new") == 0, "deleted").otherwise("changed").alias("change"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in group])
    changed = compared.where("change = 'changed'").select(*[F.col(c).alias(f"_{c}") for c in group])
    values = lambda c, newer: F.array_sort(F.collect_set(F.when(F.col("newer") == newer, F.struct(F.col(f"row.{c}")))))
    by_column = keyed.join(changed, same, "left_semi").groupBy(*group).agg(F.array_compact(F.array(*[
        F.when(values(c, True) != values(c, False), F.lit(c)) for c in sorted(columns)])).alias("changed_columns"))
    whole = by_column.withColumn("change", F.lit("changed")).unionByName(
        compared.where("change <> 'changed'").withColumn("changed_columns", F.lit(None).cast("array<string>")))
    return whole.select("tag", "partition", "key_text", "change", "changed_columns")
