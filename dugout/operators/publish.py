"""Publishing releases and re-publishing seasons.

A release is a folder of Parquet files plus catalog rows (one per file) in
the ``release_files`` shape. Partitioned tables are written one folder per
season; whole-file tables as a single file. Every file's checksum and size
are recorded, along with a content fingerprint per partition that depends on
neither row order nor file layout. Unchanged partitions are not rewritten:
the new release points at the earlier file. The catalog entry is written
last, after every data file exists, and the release's own row after that, so
a reader that resolves a release through :func:`published_catalog` sees either
the old or the new release, never a mix.
Nothing is ever deleted here; unreferenced files are left to the retention
plan.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.rows import row_identity
from dugout.operators.releases import SUPPORTED_SCHEMAS
from dugout.operators.snapshots import storage_listing
from dugout.session import open_partitions
from dugout.sources.catalog import RELEASE_FILES_DDL, RELEASES_DDL, Catalog
from dugout.sources.readers import TableLocation, TableStore
from dugout.sources.specs import GAME_LEVEL, TableSpec, declared_columns

PARTITION_DIR = "partition"
#: No file of a season has more rows than this.
ROWS_PER_FILE = 5_000_000


def fingerprint(df: DataFrame) -> Column:
    """Order- and layout-independent content fingerprint of the rows being aggregated.

    Row count and the exact sum of 64-bit row digests (as ``decimal(38,0)``,
    which cannot overflow, and which unlike XOR does not cancel duplicates),
    rendered as text.
    """
    digest = row_identity(df).cast("decimal(38,0)")
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), F.sum(digest).cast("string"))


def partition_stats(spec: TableSpec, df: DataFrame) -> DataFrame:
    """Rows, year range and fingerprint per written partition of one table."""
    season = F.col(spec.season_column)
    part = season.cast("string") if spec.partitioned else F.lit(None).cast("string")
    keyed = df.withColumn("_part", part)
    return keyed.groupBy("_part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(season).cast("int").alias("min_year"),
        F.max(season).cast("int").alias("max_year"),
        fingerprint(df).alias("fingerprint"),
    ).select(F.lit(spec.name).alias("table_name"), F.col("_part").alias("partition"), "rows", "min_year", "max_year",
             "fingerprint")


def _file_listing(spark: SparkSession, folder: str) -> DataFrame:
    """Every Parquet file under ``folder`` with size, rows and SHA-256, hashed on the executors."""
    name = lambda path: F.regexp_extract(path, "[^/]+/[^/]+$", 0)
    counted = spark.read.parquet(folder).groupBy(F.col("_metadata.file_path").alias("_path")).agg(F.count(F.lit(1)).alias("_rows"))
    rows = counted.select(name(F.col("_path")).alias("_name"), "_rows")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", "true")
        .load(folder)
    )
    hashed = files.select(F.col("path"), F.col("length").alias("bytes"), F.sha2(F.col("content"), 256).alias("sha256"))
    return hashed.withColumn("_name", name(F.col("path"))).join(rows, "_name", "left").select(
        "path", "bytes", "sha256", F.coalesce("_rows", F.lit(0)).alias("rows"))


def _write_seasons(df: DataFrame, spec: TableSpec, target: str) -> None:
    """Write ``df`` to a new folder, one subfolder per season; each task writes the rows it reads."""
    with open_partitions(df.sparkSession):
        (df.withColumn(PARTITION_DIR, F.col(spec.season_column).cast("string"))
         .write.mode("errorifexists").option("maxRecordsPerFile", ROWS_PER_FILE)
         .partitionBy(PARTITION_DIR).parquet(target))


def publish(
    spark: SparkSession,
    tables: dict[str, DataFrame],
    out: str,
    tag: str,
    *,
    source: str = "gamelevel",
    previous: DataFrame | None = None,
    specs: dict[str, TableSpec] = GAME_LEVEL,
    version: str | None = None,
) -> DataFrame:
    """Write ``tables`` as release ``tag`` under ``out`` and return its catalog rows.

    ``previous`` holds catalog rows (``release_files`` shape) of the earlier
    release to reuse unchanged partitions from. The catalog of the new release
    is written to ``out/_catalog/<tag>`` after all data files, and returned.
    ``version`` is the version of the data upstream (default: the tag).
    """
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    written_parts = []
    for name, df in tables.items():
        spec = specs[name]
        df = df.select(*spec.columns)
        stats = partition_stats(spec, df)
        if previous is not None:
            prev = previous.where(F.col("table_name") == name).select(
                F.col("partition").alias("_pp"), F.col("fingerprint").alias("_pf"), F.col("path").alias("_ppath"),
                F.col("sha256").alias("_psha"), F.col("bytes").alias("_pbytes"), F.col("rows").alias("_prows"),
            )
            stats = stats.join(prev, stats["partition"].eqNullSafe(prev["_pp"]) & (stats["fingerprint"] == prev["_pf"]),
                               "left")
        else:
            stats = stats.select("*", *[F.lit(None).cast(t).alias(c) for c, t in (
                ("_pp", "string"), ("_pf", "string"), ("_ppath", "string"), ("_psha", "string"), ("_pbytes", "bigint"), ("_prows", "bigint"))])
        # Per-partition statistics: one row per season, kept for the catalog rows below.
        stats = stats.persist()
        changed = {r["partition"]: r["rows"] for r in stats.where(F.col("_ppath").isNull()).select("partition", "rows").collect()}
        target = f"{out}/{tag}/{name}"
        if spec.partitioned:
            todo = df.where(F.col(spec.season_column).cast("string").isin([p for p in changed if p is not None]))
            if changed:
                _write_seasons(todo, spec, target)
        elif changed:
            # A whole-file table is one file by definition, so one task writes it.
            df.coalesce(1).write.mode("errorifexists").parquet(target)
        listing = _file_listing(spark, target) if changed else None
        new_rows = None
        if listing is not None:
            part_of = (F.regexp_extract(F.col("path"), rf"/{PARTITION_DIR}=([^/]+)/", 1) if spec.partitioned
                       else F.lit(None).cast("string"))
            listing = listing.withColumn("_lp", F.nullif(part_of, F.lit("")))
            new_rows = stats.where(F.col("_ppath").isNull()).drop("rows").join(
                listing, stats["partition"].eqNullSafe(listing["_lp"]), "inner"
            ).select("table_name", "partition", "path", "sha256", "bytes", "rows", "min_year", "max_year",
                     "fingerprint", F.lit(False).alias("reused"))
        reused_rows = stats.where(F.col("_ppath").isNotNull()).select(
            "table_name", "partition", F.col("_ppath").alias("path"), F.col("_psha").alias("sha256"),
            F.col("_pbytes").alias("bytes"), F.col("_prows").alias("rows"), "min_year", "max_year", "fingerprint", F.lit(True).alias("reused"))
        rows = reused_rows if new_rows is None else new_rows.unionByName(reused_rows)
        columns = F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in declared_columns(spec)])
        written_parts.append(rows.select(
            F.lit(source).alias("source"), F.lit(tag).alias("tag"), "table_name", "partition", "path", "sha256",
            "fingerprint", "rows", "bytes", "min_year", "max_year",
            F.lit(spec.season_column).alias("season_column"),
            F.array(*[F.lit(k) for k in spec.primary_key]).alias("primary_key"),
            columns.alias("columns"), F.lit(now).cast("timestamp").alias("written_at"), "reused",
        ))
    catalog = reduce(lambda a, b: a.unionByName(b), written_parts)
    return _register(catalog, out, source, tag, version or tag, now)


def _register(catalog: DataFrame, out: str, source: str, tag: str, version: str, now: dt.datetime) -> DataFrame:
    """Write the catalog rows of a release, whose data files all exist, and then the release's own row."""
    spark = catalog.sparkSession
    # One row per file, in one file, so that no reader sees a part of them.
    catalog.coalesce(1).write.mode("errorifexists").parquet(f"{out}/_catalog/{tag}")
    release = spark.createDataFrame([(source, tag, version, SUPPORTED_SCHEMAS[0], now, False, None, None)], RELEASES_DDL)
    release.coalesce(1).write.mode("errorifexists").parquet(f"{out}/_releases/{tag}")
    return spark.read.parquet(f"{out}/_catalog/{tag}")


def published_catalog(spark: SparkSession, out: str) -> Catalog:
    """The catalog of every release published under ``out``, with a listing of what storage holds."""
    releases = spark.read.schema(RELEASES_DDL).parquet(f"{out}/_releases/*")
    # Bounded: release tags. Releases still being written have no row yet.
    tags = [r[0] for r in releases.select("tag").distinct().collect()]
    files = spark.read.schema(catalog_schema_ddl()).parquet(*[f"{out}/_catalog/{tag}" for tag in tags])
    return Catalog(releases, files, storage_listing(spark, out))


def publish_summary(catalog: DataFrame) -> DataFrame:
    """One row per written table and partition: rows, year range, and whether an earlier file was reused."""
    return catalog.groupBy("table_name", "partition").agg(
        F.sum("rows").alias("rows"), F.first("min_year").alias("min_year"), F.first("max_year").alias("max_year"),
        F.bool_and("reused").alias("reused"),
    )


def catalog_store(spark: SparkSession, catalog: DataFrame) -> TableStore:
    """A table store for one release from its catalog rows (bounded: one row per file)."""
    locations: dict[str, TableLocation] = {}
    for r in catalog.select("table_name", "partition", "path").collect():
        loc = locations.setdefault(r["table_name"], TableLocation([], {} if r["partition"] is not None else None))
        if r["partition"] is None:
            loc.paths.append(r["path"])
        else:
            loc.partitions.setdefault(r["partition"], []).append(r["path"])
    return TableStore(spark, locations)


def replace_season(
    spark: SparkSession,
    previous: DataFrame,
    table: str,
    season: int,
    incoming: DataFrame,
    out: str,
    tag: str,
    *,
    source: str = "gamelevel",
    specs: dict[str, TableSpec] = GAME_LEVEL,
    version: str | None = None,
) -> DataFrame:
    """A new release equal to ``previous`` with one season of ``table`` replaced as a whole.

    The incoming rows are written as a new partition folder; every other
    partition and table keeps its earlier file. The new catalog is written
    after the data, so readers switch releases atomically, and the previous
    partition file stays in place for the releases that still refer to it.
    Applying the same batch twice gives the same table.
    """
    spec = specs[table]
    rows = incoming.select(*spec.columns).where(F.col(spec.season_column) == season)
    target = f"{out}/{tag}/{table}"
    _write_seasons(rows, spec, target)
    # The incoming rows are read once; what was written describes them.
    stats = partition_stats(spec, spark.read.schema(spec.schema).parquet(target).select(*spec.columns))
    listing = _file_listing(spark, target).withColumn(
        "_lp", F.regexp_extract(F.col("path"), rf"/{PARTITION_DIR}=([^/]+)/", 1))
    now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    new_rows = stats.drop("rows").join(listing, stats["partition"] == listing["_lp"], "inner").select(
        F.lit(source).alias("source"), F.lit(tag).alias("tag"), "table_name", "partition", "path", "sha256",
        "fingerprint", "rows", "bytes", "min_year", "max_year", F.lit(spec.season_column).alias("season_column"),
        F.array(*[F.lit(k) for k in spec.primary_key]).alias("primary_key"),
        F.array(*[F.struct(F.lit(n).alias("name"), F.lit(t).alias("type")) for n, t in declared_columns(spec)]).alias(
            "columns"),
        F.lit(now).cast("timestamp").alias("written_at"), F.lit(False).alias("reused"),
    )
    replaced = (F.col("table_name") == table) & F.col("partition").eqNullSafe(F.lit(str(season)))
    kept = (previous.where(~replaced).withColumn("source", F.lit(source)).withColumn("tag", F.lit(tag))
            .withColumn("reused", F.lit(True)))
    catalog = new_rows.unionByName(kept.select(*new_rows.columns))
    return _register(catalog, out, source, tag, version or tag, now)


def catalog_schema_ddl() -> str:
    """DDL of the catalog rows this module writes (``release_files`` plus ``reused``)."""
    return RELEASE_FILES_DDL + ", reused boolean"


__all__ = ["catalog_store", "fingerprint", "partition_stats", "publish", "publish_summary", "published_catalog",
           "replace_season"]
