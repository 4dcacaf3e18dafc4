"""When each source was last checked for new releases, answered for any moment from a log of checks.

The log is only ever added to, each run in a folder of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.functions.tags import newest_order
from dugout.operators.ledger import stored_runs
from dugout.session import fresh_run_name

#: After this many days without a check a source is stale.
CHECK_DAYS = 7
DAY = 86_400


def log_checks(checks: DataFrame, log: str) -> None:
    """Add ``checks`` (source, checked_at) to the log in the folder ``log``."""
    checks.select("source", "checked_at").write.mode("errorifexists").parquet(f"{log}/{fresh_run_name()}")


def logged_checks(spark: SparkSession, log: str) -> DataFrame:
    return stored_runs(spark, log, "source string, checked_at timestamp")


def release_days(releases: DataFrame) -> DataFrame:
    """Each source with every UTC day from its first release to its last: source, day (days since 1970), first_built."""
    day = lambda at: F.floor(F.unix_seconds(at) / DAY)
    return releases.groupBy("source").agg(F.min("built_at").alias("first_built"), F.max("built_at").alias("last_built")).select(
        "source", "first_built", F.explode(F.sequence(day(F.col("first_built")), day(F.col("last_built")))).alias("day"))


def source_status(checks: DataFrame, releases: DataFrame, moments: DataFrame, check_days: int = CHECK_DAYS) -> DataFrame:
    """What was known of a source at each of ``moments`` (source, at), which come back with these columns:

    last_checked and next_check (null before the first check), stale (no check
    yet, or the next one is due), latest (the newest release that the last check
    could see) and unseen (releases since). A check sees releases built at the
    same time, a moment both. Withdrawn releases count for neither.
    """
    # Rows with an equal tag are copies.
    live = releases.where("NOT withdrawn").dropDuplicates(["tag"])
    nothing = F.lit(None).cast("struct<b:timestamp,s:bigint,t:string>")
    events = live.select("source", F.col("built_at").alias("at"), F.lit(0).alias("kind"), newest_order().alias("release")).unionByName(
        checks.select("source", F.col("checked_at").alias("at"), F.lit(1).alias("kind"), nothing.alias("release"))).unionByName(
        moments.select("source", "at", F.lit(2).alias("kind"), nothing.alias("release")))
    so_far = Window.partitionBy("source").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.select("*", F.count("release").over(so_far).alias("built"), F.max("release").over(so_far).alias("newest"))
    last = F.last(F.when(F.col("kind") == 1, F.struct("at", "built", F.col("newest.t").alias("latest"))), ignorenulls=True)
    next_check = F.timestamp_seconds(F.unix_seconds("checked.at") + check_days * DAY)
    return counted.withColumn("checked", last.over(so_far)).where("kind = 2").select(
        "source", "at", F.col("checked.at").alias("last_checked"), next_check.alias("next_check"),
        F.coalesce(next_check <= F.col("at"), F.lit(True)).alias("stale"), F.col("checked.latest").alias("latest"),
        (F.col("built") - F.coalesce("checked.built", F.lit(0))).alias("unseen"))


def status_by_day(checks: DataFrame, releases: DataFrame) -> DataFrame:
    """The status of every source at noon, UTC, of every day from its first release to its last."""
    noon = F.timestamp_seconds(F.col("day") * DAY + DAY // 2)
    found = source_status(checks, releases, release_days(releases).select("source", noon.alias("at")))
    return found.select("source", F.date_from_unix_date(F.floor(F.unix_seconds("at") / DAY).cast("int")).alias("day"),
                        "last_checked", "next_check", "stale", "latest", "unseen")
