"""Jobs about the people in the plays."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.errors import DataNotAvailableError
from dugout.operators import appearances, sketches
from dugout.session import fresh_output_dir
from dugout.sources import folder_store, scan_table


def player_play_history(spark: SparkSession, root: str, ids: str | Iterable[str] | None = None) -> DataFrame:
    """Every play the given people took part in, in any role (default: the batter with the most plays)."""
    plays = scan_table(folder_store(spark, root), "plays")
    if ids is None:
        busiest = plays.groupBy("batter").count().orderBy(F.desc("count"), "batter").first()
        if busiest is None:
            raise DataNotAvailableError("there are no plays")
        ids = busiest["batter"]
    path = fresh_output_dir(spark, "appearances")
    appearances.store_appearances(plays, path)
    return appearances.play_history(spark, path, ids)


PLAYER_PLAY_HISTORY_SQL = f"""
WITH named AS (
  {" UNION ALL ".join(f"SELECT {column} AS id, '{role}' AS role, gid, pn, season, date, inning, event FROM plays"
                      for role, columns in appearances.ROLES.items() for column in columns)}
), busiest AS (
  SELECT batter AS id FROM plays GROUP BY batter ORDER BY count(*) DESC, batter LIMIT 1
)
SELECT id, gid, pn, season, date, inning, event, list_sort(list(DISTINCT role)) AS roles
FROM named JOIN busiest USING (id) GROUP BY ALL
"""


def distinct_players_any_range(spark: SparkSession, root: str) -> DataFrame:
    """About how many batters, pitchers and games any range of seasons has, from one stored summary per season."""
    plays = scan_table(folder_store(spark, root), "plays")
    store = fresh_output_dir(spark, "season-sketches")
    counted = {"batters": "batter", "pitchers": "pitcher", "games": "gid"}
    sketches.store_season_sketches(plays, store, counted)
    return sketches.distinct_in_ranges(spark, store, list(counted))


DISTINCT_PLAYERS_ANY_RANGE_SQL = """
WITH s AS (SELECT DISTINCT season FROM plays)
SELECT a.season AS first_season, b.season AS last_season, count(DISTINCT p.season) AS seasons,
  count(DISTINCT p.batter) AS batters, count(DISTINCT p.pitcher) AS pitchers, count(DISTINCT p.gid) AS games
FROM s a JOIN s b ON a.season <= b.season JOIN plays p ON p.season BETWEEN a.season AND b.season
GROUP BY a.season, b.season
"""
