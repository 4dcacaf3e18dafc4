"""Publishing job: write the game-level tables as a new release."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import publish as ops
from dugout.operators.snapshots import ReleaseReader
from dugout.session import fresh_output_dir
from dugout.sources import Catalog, folder_store, scan_table

PUBLISHED_TABLES = ("plays", "batting", "pitching", "fielding", "team_stats", "game_info", "all_players")


def publish_release(spark: SparkSession, root: str, tag: str | None = None, previous: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Publish the game-level tables of a folder as release ``tag``.

    Partitioned tables are written one folder per season, ``game_info`` and
    ``all_players`` as one file each. With ``previous`` (a tag in the folder's
    catalog), partitions whose content fingerprint is unchanged point at the
    earlier file instead of being rewritten. ``output`` defaults to a fresh
    folder under the session's shared checkpoint folder. Returns one row per
    written table and partition.
    """
    out = output or fresh_output_dir(spark, "release")
    tag = tag or f"gamelevel-{dt.date.today().isoformat()}"
    store = folder_store(spark, root)
    tables = {name: scan_table(store, name) for name in PUBLISHED_TABLES}
    prev = None
    if previous is not None:
        prev = Catalog.folder(spark, root).files.where(F.col("tag") == previous)
    catalog = ops.publish(spark, tables, out, tag, previous=prev)
    return ops.publish_summary(catalog)


PUBLISH_RELEASE_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, CAST(season AS VARCHAR) AS partition, count(*) AS rows, "
     f"CAST(min(season) AS INTEGER) AS min_year, CAST(max(season) AS INTEGER) AS max_year, false AS reused "
     f"FROM {t} GROUP BY season" for t in ("plays", "batting", "pitching", "fielding", "team_stats")]
    + [f"SELECT '{t}', CAST(NULL AS VARCHAR), count(*), CAST(min(season) AS INTEGER), CAST(max(season) AS INTEGER), "
       f"false FROM {t}" for t in ("game_info", "all_players")]
)


def snapshot_table_read(spark: SparkSession, root: str, table: str = "plays", output: str | None = None) -> DataFrame:
    """Publish a folder's game tables as a release, then read ``table`` back by date pin.

    The read goes the way any pinned read goes: the catalog of the release,
    a listing of what storage holds (sizes, checksums, footer schemas), the
    per-partition choice of the file that serves, and a scan of exactly those
    files with the declared schema. The rows returned equal the table's rows.
    """
    out = output or fresh_output_dir(spark, "snapshot")
    day = dt.date.today().isoformat()
    tag = f"gamelevel-{day}"
    store = folder_store(spark, root)
    ops.publish(spark, {n: scan_table(store, n) for n in ("plays", "game_info")}, out, tag)
    reader = ReleaseReader(spark, ops.published_catalog(spark, out), out)
    return scan_table(reader.store(reader.resolve("gamelevel", day)), table)


SNAPSHOT_TABLE_READ_SQL = "SELECT * FROM plays"
