"""Players' batting totals that follow a store's releases without a recount.

The files that serve a season are added up once per player, and the sums are
stored under the files' checksums. A release is a list of such sums, so a new
one reads only the seasons whose files no earlier one had. Sums are written
before the list that names them: a job that is lost leaves nothing that counts,
and jobs that run at once may share a store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.errors import DataNotAvailableError
from dugout.operators.ledger import stored_runs
from dugout.operators.snapshots import ReleaseReader, without_root
from dugout.session import fresh_run_name
from dugout.sources.specs import ddl_from_columns

COUNTERS = {"pa": "b_pa", "ab": "b_ab", "h": "b_h", "hr": "b_hr", "rbi": "b_rbi"}
SUMS = f"files string, id string, gids array<string>, {', '.join(f'{name} bigint' for name in COUNTERS)}, run string"
PARTS = "tag string, files string, summed_by string, run string"


def add_release(reader: ReleaseReader, store: str, tag: str) -> list[str]:
    """Add release ``tag`` to the totals in the folder ``store``; returns the seasons that had to be read.

    Best-estimate lines of regular-season games count, repeated rows as often as
    they are stored. Damaged seasons come from earlier releases; one that no
    release can serve raises an error and adds nothing.
    """
    spark = reader.spark
    # Bounded, here and below: one row per file of one release.
    served = reader.served(tag, "batting").collect()
    if lost := sorted(r["partition"] or "batting" for r in served if r["served_tag"] is None):
        raise DataNotAvailableError(f"batting in {tag}: no release has a good copy of {', '.join(lost)}")
    files = {(r["tag"], r["path"]): r for r in reader.catalog.files.where(
        (F.col("table_name") == "batting") & F.col("tag").isin([r["served_tag"] for r in served])).select(
        "tag", "path", "sha256", "columns").collect()}
    contents = [",".join(sorted(files[r["served_tag"], p]["sha256"].lower() for p in r["paths"])) for r in served]
    known = {r["files"]: r["run"] for r in stored_runs(spark, f"{store}/parts", PARTS).where(
        F.col("files").isin(contents)).groupBy("files").agg(F.min("summed_by").alias("run")).collect()}
    run = fresh_run_name()
    new = {content: r for content, r in zip(contents, served, strict=True) if content not in known}
    if new:
        columns = {c["name"]: c["type"] for r in new.values() for p in r["paths"] for c in files[r["served_tag"], p]["columns"]}
        paths = [(path, content) for content, r in new.items() for path in r["paths"]]
        _sums(reader, columns, paths).withColumn("run", F.lit(run)).write.mode("errorifexists").parquet(f"{store}/sums/{run}")
    parts = spark.createDataFrame([(tag, content, known.get(content, run), run) for content in contents], PARTS)
    parts.coalesce(1).write.mode("errorifexists").parquet(f"{store}/parts/{run}")
    return sorted(r["partition"] or "batting" for r in new.values())


def _sums(reader: ReleaseReader, columns: dict[str, str], paths: list[tuple[str, str]]) -> DataFrame:
    """Sums per player of the files in ``paths``, each with the name of the contents that it belongs to."""
    needed = ["gid", "id", "gametype", "stattype", *COUNTERS.values()]
    rows = reader.spark.read.schema(ddl_from_columns([(c, columns[c]) for c in needed])).parquet(
        *sorted({reader.location(path) for path, _ in paths}))
    # File paths come with escapes such as %20; a plus sign stands for itself.
    location = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    # As many rows as the scan has files.
    names = reader.spark.createDataFrame(paths, "_path string, files string").withColumn(
        "_path", without_root(F.col("_path"), reader.root))
    counted = rows.where("gametype = 'regular' AND stattype = 'value'").withColumn("_path", without_root(location, reader.root))
    # A player's games in one season are few, and a game may lie in two seasons' files.
    return counted.join(F.broadcast(names), "_path").groupBy("files", "id").agg(
        F.collect_set("gid").alias("gids"),
        *[F.coalesce(F.sum(column), F.lit(0)).cast("bigint").alias(name) for name, column in COUNTERS.items()])


def totals_by_release(spark: SparkSession, store: str, releases: DataFrame) -> DataFrame:
    """Each player's totals in each of ``releases`` (tag, previous_tag) that the store holds, and what the release changed.

    Changes of h, hr and rbi are against the previous release, in which an
    absent player has 0; null without one.
    """
    parts = stored_runs(spark, f"{store}/parts", PARTS)
    # A release that two jobs added at once counts once.
    once = parts.join(parts.groupBy("tag").agg(F.min("run").alias("run")), ["tag", "run"]).select(
        F.col("tag").alias("of"), "files", F.col("summed_by").alias("run"))
    sides = releases.select("tag", F.col("previous_tag").isNull().alias("first"), F.explode(F.array(
        F.struct(F.col("tag").alias("of"), F.lit(True).alias("newer")),
        F.struct(F.col("previous_tag").alias("of"), F.lit(False).alias("newer")))).alias("side")).select("tag", "first", "side.*")
    sums = stored_runs(spark, f"{store}/sums", SUMS).join(once.join(sides, "of"), ["files", "run"])
    own = lambda name: F.sum(F.when(F.col("newer"), F.col(name)).otherwise(0))
    change = lambda name: F.when(~F.first("first"), F.sum(F.when(F.col("newer"), F.col(name)).otherwise(-F.col(name))))
    return sums.groupBy("tag", "id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_list(F.when(F.col("newer"), F.col("gids")))))).cast("bigint").alias("games"),
        *[own(name).alias(name) for name in COUNTERS],
        *[change(name).alias(f"{name}_change") for name in ("h", "hr", "rbi")],
        F.bool_or("newer").alias("present")).where("present").drop("present")
