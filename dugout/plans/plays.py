"""Play-level jobs: game lines, matchups, splits, counts and run expectancy.

Each ``*_SQL`` constant states in DuckDB SQL what the job beside it returns
with its default parameters.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import plays as ops
from dugout.sources import game_level


def _plays(spark: SparkSession, root: str, regular: bool) -> DataFrame:
    gl = game_level(spark, root)
    return gl.plays(all_seasons=True) if regular else gl.plays(all_seasons=True, game_type=None)


def team_game_batting_line(spark: SparkSession, root: str) -> DataFrame:
    """Batting line of every team in every game, rebuilt from all plays."""
    return ops.team_game_lines(_plays(spark, root, regular=False))


TEAM_GAME_BATTING_LINE_SQL = """
SELECT gid, batteam, count(*) AS plays, CAST(coalesce(sum(pa),0) AS BIGINT) AS pa,
  CAST(coalesce(sum(ab),0) AS BIGINT) AS ab,
  CAST(coalesce(sum(coalesce(single,0)+coalesce(double,0)+coalesce(triple,0)+coalesce(hr,0)),0) AS BIGINT) AS h,
  CAST(coalesce(sum(hr),0) AS BIGINT) AS hr, CAST(coalesce(sum(walk),0) AS BIGINT) AS bb,
  CAST(coalesce(sum(k),0) AS BIGINT) AS k, CAST(coalesce(sum(runs),0) AS BIGINT) AS runs
FROM plays GROUP BY gid, batteam
"""


def pitcher_game_line(spark: SparkSession, root: str) -> DataFrame:
    """Each pitcher's line in each game from all plays."""
    return ops.pitcher_game_lines(_plays(spark, root, regular=False))


PITCHER_GAME_LINE_SQL = """
SELECT gid, pitcher, pitteam,
  CAST(coalesce(sum(coalesce(outs_post,0) - coalesce(outs_pre,0)),0) AS BIGINT) AS outs,
  CAST(coalesce(sum(pa),0) AS BIGINT) AS bf,
  CAST(coalesce(sum(coalesce(single,0)+coalesce(double,0)+coalesce(triple,0)+coalesce(hr,0)),0) AS BIGINT) AS h,
  CAST(coalesce(sum(walk),0) AS BIGINT) AS bb, CAST(coalesce(sum(k),0) AS BIGINT) AS k,
  CAST(coalesce(sum(hr),0) AS BIGINT) AS hr, CAST(coalesce(sum(runs),0) AS BIGINT) AS runs
FROM plays GROUP BY gid, pitcher, pitteam
"""

_PA_SQL = """count(*) AS pa,
  CAST(coalesce(sum(coalesce(single,0)+coalesce(double,0)+coalesce(triple,0)+coalesce(hr,0)),0) AS BIGINT) AS h,
  CAST(coalesce(sum(hr),0) AS BIGINT) AS hr, CAST(coalesce(sum(k),0) AS BIGINT) AS k,
  CAST(coalesce(sum(walk),0) AS BIGINT) AS bb"""


def batter_pitcher_matchups(spark: SparkSession, root: str) -> DataFrame:
    """Every batter against every pitcher faced, from regular-season plate appearances."""
    return ops.matchups(_plays(spark, root, regular=True))


BATTER_PITCHER_MATCHUPS_SQL = f"""
SELECT batter, pitcher, {_PA_SQL}, count(DISTINCT season) AS seasons
FROM plays WHERE gametype = 'regular' AND pa = 1 GROUP BY batter, pitcher
"""


def platoon_splits(spark: SparkSession, root: str) -> DataFrame:
    """Batter results by season and pitcher's throwing hand, regular season."""
    return ops.platoon_splits(_plays(spark, root, regular=True))


PLATOON_SPLITS_SQL = f"""
SELECT batter, season, pithand, {_PA_SQL}
FROM plays WHERE gametype = 'regular' AND pa = 1 GROUP BY batter, season, pithand
"""


def count_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Outcome rates of plate appearances by final ball-strike count, all game types."""
    return ops.count_outcomes(_plays(spark, root, regular=False))


COUNT_OUTCOMES_SQL = """
WITH a AS (
  SELECT balls, strikes, count(*) AS pa,
    CAST(coalesce(sum(coalesce(single,0)+coalesce(double,0)+coalesce(triple,0)+coalesce(hr,0)),0) AS BIGINT) AS hits,
    CAST(coalesce(sum(k),0) AS BIGINT) AS k, CAST(coalesce(sum(walk),0) AS BIGINT) AS bb
  FROM plays WHERE pa = 1 AND balls IS NOT NULL AND strikes IS NOT NULL GROUP BY balls, strikes
)
SELECT *, hits / pa AS hit_rate, k / pa AS k_rate, bb / pa AS bb_rate FROM a
"""


def pitch_counts(spark: SparkSession, root: str) -> DataFrame:
    """Pitches thrown per pitcher and season, with pitches per tracked plate appearance."""
    return ops.pitch_counts(_plays(spark, root, regular=True))


PITCH_COUNTS_SQL = """
WITH a AS (
  SELECT pitcher, season, CAST(sum(nump) AS BIGINT) AS pitches, CAST(coalesce(sum(pa),0) AS BIGINT) AS pa,
    CAST(coalesce(sum(CASE WHEN nump IS NOT NULL THEN pa END),0) AS BIGINT) AS tracked_pa
  FROM plays WHERE gametype = 'regular' GROUP BY pitcher, season
)
SELECT *, CASE WHEN tracked_pa <> 0 THEN pitches / tracked_pa END AS per_pa FROM a
"""


def plays_home_run_leaderboard(spark: SparkSession, root: str, seasons: Any = None, k: int = 10) -> DataFrame:
    """Top k batters by regular-season home runs over chosen seasons of plays (default all)."""
    gl = game_level(spark, root)
    rows = gl.plays(seasons, all_seasons=seasons is None)
    return ops.home_run_leaderboard(rows, k)


PLAYS_HOME_RUN_LEADERBOARD_SQL = """
WITH a AS (
  SELECT batter, CAST(coalesce(sum(hr),0) AS BIGINT) AS hr, CAST(coalesce(sum(pa),0) AS BIGINT) AS pa
  FROM plays WHERE gametype = 'regular' GROUP BY batter
)
SELECT CAST(row_number() OVER (ORDER BY hr DESC, batter) AS INTEGER) AS rank, batter, hr, pa
FROM a ORDER BY hr DESC, batter LIMIT 10
"""


def run_expectancy_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Average runs to the end of the half-inning from each base-out state, regular season."""
    return ops.run_expectancy(_plays(spark, root, regular=True))


RUN_EXPECTANCY_MATRIX_SQL = """
WITH d AS (SELECT DISTINCT * FROM plays WHERE gametype = 'regular'),
s AS (
  SELECT outs_pre AS outs,
    (CASE WHEN br1_pre IS NOT NULL THEN '1' ELSE '_' END) || (CASE WHEN br2_pre IS NOT NULL THEN '2' ELSE '_' END)
      || (CASE WHEN br3_pre IS NOT NULL THEN '3' ELSE '_' END) AS bases,
    sum(coalesce(runs, 0)) OVER (PARTITION BY gid, inning, top_bot ORDER BY pn
      RANGE BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS to_end
  FROM d
)
SELECT outs, bases, count(*) AS plays, avg(to_end) AS avg_runs FROM s WHERE outs IS NOT NULL GROUP BY outs, bases
"""
