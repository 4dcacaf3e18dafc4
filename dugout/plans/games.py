"""Game-level jobs over ``game_info``: standings, series, parks, umpires,
attendance, game lengths, game types and team ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import games as ops
from dugout.operators.ratings import elo_ratings
from dugout.sources import game_level


def _games(spark: SparkSession, root: str, regular: bool) -> DataFrame:
    gl = game_level(spark, root)
    return gl.game_info() if regular else gl.game_info(game_type=None)


def team_season_standings(spark: SparkSession, root: str) -> DataFrame:
    """Won-lost records and runs per team and season from regular-season games."""
    return ops.standings(_games(spark, root, regular=True))


TEAM_SEASON_STANDINGS_SQL = """
WITH s AS (
  SELECT visteam AS team, season, vruns AS rf, hruns AS ra FROM game_info WHERE gametype = 'regular'
  UNION ALL
  SELECT hometeam, season, hruns, vruns FROM game_info WHERE gametype = 'regular'
), a AS (
  SELECT team, season, count(*) AS games, count(CASE WHEN rf > ra THEN 1 END) AS wins,
    count(CASE WHEN rf < ra THEN 1 END) AS losses, count(CASE WHEN rf = ra THEN 1 END) AS ties,
    CAST(coalesce(sum(rf),0) AS BIGINT) AS runs_scored, CAST(coalesce(sum(ra),0) AS BIGINT) AS runs_allowed
  FROM s GROUP BY team, season
)
SELECT *, CASE WHEN wins + losses <> 0 THEN wins / (wins + losses) END AS win_pct FROM a
"""


def team_head_to_head(spark: SparkSession, root: str) -> DataFrame:
    """Season series between every pair of teams that met in regular-season games."""
    return ops.head_to_head(_games(spark, root, regular=True))


TEAM_HEAD_TO_HEAD_SQL = """
WITH g AS (
  SELECT least(visteam, hometeam) AS team_a, greatest(visteam, hometeam) AS team_b, season,
    CASE WHEN hometeam < visteam THEN hruns ELSE vruns END AS ar,
    CASE WHEN hometeam < visteam THEN vruns ELSE hruns END AS br
  FROM game_info WHERE gametype = 'regular'
)
SELECT team_a, team_b, season, count(*) AS games, count(CASE WHEN ar > br THEN 1 END) AS a_wins,
  count(CASE WHEN ar < br THEN 1 END) AS b_wins, count(CASE WHEN ar = br THEN 1 END) AS ties,
  CAST(coalesce(sum(ar),0) AS BIGINT) AS a_runs, CAST(coalesce(sum(br),0) AS BIGINT) AS b_runs
FROM g GROUP BY team_a, team_b, season
"""


def park_run_factors(spark: SparkSession, root: str) -> DataFrame:
    """Runs per game at each park and season relative to the league rate."""
    return ops.park_factors(_games(spark, root, regular=True))


PARK_RUN_FACTORS_SQL = """
WITH g AS (
  SELECT site, season, CAST(vruns AS BIGINT) + CAST(hruns AS BIGINT) AS r FROM game_info
  WHERE gametype = 'regular' AND vruns IS NOT NULL AND hruns IS NOT NULL
), p AS (SELECT site, season, count(*) AS games, CAST(sum(r) AS BIGINT) AS runs FROM g GROUP BY site, season),
l AS (SELECT season, sum(runs) / sum(games) AS lrpg FROM p GROUP BY season)
SELECT p.site, p.season, p.games, p.runs, p.runs / p.games AS runs_per_game, l.lrpg AS league_runs_per_game,
  CASE WHEN l.lrpg <> 0 THEN (p.runs / p.games) / l.lrpg END AS factor
FROM p JOIN l USING (season)
"""


def umpire_workload(spark: SparkSession, root: str) -> DataFrame:
    """Games per umpire and season, split between the plate and the bases, all games."""
    return ops.umpire_workload(_games(spark, root, regular=False))


UMPIRE_WORKLOAD_SQL = """
WITH u AS (
  SELECT gid, season, umphome AS umpire, true AS plate FROM game_info
  UNION ALL SELECT gid, season, ump1b, false FROM game_info
  UNION ALL SELECT gid, season, ump2b, false FROM game_info
  UNION ALL SELECT gid, season, ump3b, false FROM game_info
  UNION ALL SELECT gid, season, umplf, false FROM game_info
  UNION ALL SELECT gid, season, umprf, false FROM game_info
)
SELECT umpire, season, count(DISTINCT gid) AS games, count(DISTINCT CASE WHEN plate THEN gid END) AS plate,
  count(DISTINCT CASE WHEN NOT plate THEN gid END) AS bases
FROM u WHERE umpire IS NOT NULL GROUP BY umpire, season
"""


def attendance_by_team_season(spark: SparkSession, root: str) -> DataFrame:
    """Home attendance per team and season from the free-text figures, all games."""
    return ops.attendance(_games(spark, root, regular=False))


ATTENDANCE_BY_TEAM_SEASON_SQL = r"""
WITH g AS (
  SELECT hometeam, season,
    CASE WHEN regexp_full_match(replace(trim(attendance), ',', ''), '[0-9]+')
      THEN CAST(replace(trim(attendance), ',', '') AS BIGINT) END AS a
  FROM game_info
), s AS (
  SELECT hometeam, season, count(*) AS games, count(a) AS known, CAST(coalesce(sum(a),0) AS BIGINT) AS total
  FROM g GROUP BY hometeam, season
)
SELECT *, CASE WHEN known <> 0 THEN total / known END AS average FROM s
"""


def game_length_by_season(spark: SparkSession, root: str) -> DataFrame:
    """Game duration summary per season and game type from recorded minutes."""
    return ops.game_lengths(_games(spark, root, regular=False))


GAME_LENGTH_BY_SEASON_SQL = """
SELECT season, gametype, count(*) AS games, count(timeofgame) AS timed, avg(timeofgame) AS avg_minutes,
  CAST(min(timeofgame) AS INTEGER) AS min_minutes, CAST(max(timeofgame) AS INTEGER) AS max_minutes,
  count(CASE WHEN innings > 9 THEN 1 END) AS extra_innings
FROM game_info GROUP BY season, gametype
"""


def game_types_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Games of each game type per season, unknown types counted apart."""
    return ops.game_types(_games(spark, root, regular=False))


GAME_TYPES_PER_SEASON_SQL = """
SELECT season, gametype, count(DISTINCT gid) AS games FROM game_info GROUP BY season, gametype
"""


def team_elo_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Team ratings updated game by game in date order over all regular-season games."""
    return elo_ratings(_games(spark, root, regular=True))
