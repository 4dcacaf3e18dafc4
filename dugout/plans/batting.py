"""Batting jobs: totals, leaderboards, rate lines, streaks, races and views.

Each ``*_SQL`` constant states, in DuckDB SQL over the tables registered as
views under their own names, what the job beside it returns with its default
parameters; the tests compare the two.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.filters import DEFAULT
from dugout.operators import batting as ops
from dugout.sources import GAME_LEVEL, game_level, season_level


def _first_value(df: DataFrame) -> Any:
    row = df.first()
    return None if row is None else row[0]


def busiest_batter(spark: SparkSession, root: str) -> str | None:
    """The game-level id with most regular-season best-estimate rows (ties: smallest id)."""
    b = game_level(spark, root).batting(all_seasons=True)
    return _first_value(b.groupBy("id").count().orderBy(F.desc("count"), F.asc("id")).select("id"))


def player_season_total(spark: SparkSession, root: str, player_id: Any = None, seasons: Any = None,
                        game_type: Any = DEFAULT, stattype: Any = DEFAULT) -> DataFrame:
    """Totals of the main batting counters for one player over chosen seasons.

    Defaults: the busiest batter, every season the table has, regular-season
    best-estimate rows.
    """
    gl = game_level(spark, root)
    if player_id is None:
        player_id = busiest_batter(spark, root)
    if seasons is None:
        seasons = gl.store.seasons_present("batting", "season", GAME_LEVEL["batting"].schema)
    rows = gl.batting(seasons, player_id=player_id, game_type=game_type, stattype=stattype)
    return ops.counter_totals(rows)


PLAYER_SEASON_TOTAL_SQL = """
WITH pick AS (
  SELECT id FROM batting WHERE gametype = 'regular' AND stattype = 'value'
  GROUP BY id ORDER BY count(*) DESC, id LIMIT 1
), rows AS (
  SELECT b.* FROM batting b JOIN pick USING (id) WHERE gametype = 'regular' AND stattype = 'value'
)
SELECT * FROM (
  SELECT 'b_pa' AS counter, CAST(coalesce(sum(b_pa), 0) AS BIGINT) AS total FROM rows UNION ALL
  SELECT 'b_ab', CAST(coalesce(sum(b_ab), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_r', CAST(coalesce(sum(b_r), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_h', CAST(coalesce(sum(b_h), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_d', CAST(coalesce(sum(b_d), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_t', CAST(coalesce(sum(b_t), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_hr', CAST(coalesce(sum(b_hr), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_rbi', CAST(coalesce(sum(b_rbi), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_w', CAST(coalesce(sum(b_w), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_k', CAST(coalesce(sum(b_k), 0) AS BIGINT) FROM rows UNION ALL
  SELECT 'b_sb', CAST(coalesce(sum(b_sb), 0) AS BIGINT) FROM rows
)
"""


def player_batting_totals(spark: SparkSession, root: str, seasons: Any = None) -> DataFrame:
    """One total per player over chosen seasons (default all) under the default filters."""
    gl = game_level(spark, root)
    rows = gl.batting(seasons, all_seasons=seasons is None)
    return ops.player_totals(rows)


PLAYER_BATTING_TOTALS_SQL = """
SELECT id, count(DISTINCT gid) AS games,
  CAST(coalesce(sum(b_pa),0) AS BIGINT) AS pa, CAST(coalesce(sum(b_ab),0) AS BIGINT) AS ab,
  CAST(coalesce(sum(b_h),0) AS BIGINT) AS h, CAST(coalesce(sum(b_hr),0) AS BIGINT) AS hr,
  CAST(coalesce(sum(b_rbi),0) AS BIGINT) AS rbi, CAST(coalesce(sum(b_w),0) AS BIGINT) AS bb,
  CAST(coalesce(sum(b_k),0) AS BIGINT) AS k, CAST(coalesce(sum(b_sb),0) AS BIGINT) AS sb
FROM batting WHERE gametype = 'regular' AND stattype = 'value' GROUP BY id
"""


def season_league_totals(spark: SparkSession, root: str) -> DataFrame:
    """League batting totals per season under the default filters."""
    return ops.season_league_totals(game_level(spark, root).batting(all_seasons=True))


SEASON_LEAGUE_TOTALS_SQL = """
SELECT season, count(DISTINCT gid) AS games, count(DISTINCT id) AS players,
  CAST(coalesce(sum(b_pa),0) AS BIGINT) AS pa, CAST(coalesce(sum(b_h),0) AS BIGINT) AS h,
  CAST(coalesce(sum(b_hr),0) AS BIGINT) AS hr, CAST(coalesce(sum(b_w),0) AS BIGINT) AS bb,
  CAST(coalesce(sum(b_k),0) AS BIGINT) AS k
FROM batting WHERE gametype = 'regular' AND stattype = 'value' GROUP BY season
"""


def career_batting_totals(spark: SparkSession, root: str) -> DataFrame:
    """Career totals per player from season-level batting, all seasons and stints."""
    return ops.career_totals(season_level(spark, root).batting())


CAREER_BATTING_TOTALS_SQL = """
SELECT player_id, count(DISTINCT year_id) AS seasons, count(*) AS stints,
  min(year_id) AS first_year, max(year_id) AS last_year,
  CAST(coalesce(sum(g),0) AS BIGINT) AS g, CAST(coalesce(sum(ab),0) AS BIGINT) AS ab,
  CAST(coalesce(sum(h),0) AS BIGINT) AS h, CAST(coalesce(sum(hr),0) AS BIGINT) AS hr,
  CAST(coalesce(sum(rbi),0) AS BIGINT) AS rbi, CAST(coalesce(sum(sb),0) AS BIGINT) AS sb,
  CAST(coalesce(sum(bb),0) AS BIGINT) AS bb, CAST(coalesce(sum(so),0) AS BIGINT) AS so
FROM season_batting GROUP BY player_id
"""


def home_run_leaders_with_names(spark: SparkSession, root: str, first: int | None = None,
                                last: int | None = None, k: int = 10) -> DataFrame:
    """The k players with most regular-season home runs over a season range, with names.

    ``first`` and ``last`` are inclusive; left out, the range is open on that side.
    """
    rows = game_level(spark, root).batting(all_seasons=True)
    if first is not None:
        rows = rows.where(F.col("season") >= first)
    if last is not None:
        rows = rows.where(F.col("season") <= last)
    people = season_level(spark, root).people()
    return ops.home_run_leaders(rows, people, k)


HOME_RUN_LEADERS_SQL = """
WITH per_player AS (
  SELECT p.player_id, any_value(p.name_first) AS name_first, any_value(p.name_last) AS name_last,
         CAST(sum(b.b_hr) AS BIGINT) AS hr
  FROM batting b JOIN people p ON b.id = p.retro_id
  WHERE b.gametype = 'regular' AND b.stattype = 'value'
  GROUP BY p.player_id
)
SELECT CAST(row_number() OVER (ORDER BY hr DESC, player_id) AS INTEGER) AS rank,
       player_id, name_first, name_last, hr
FROM per_player ORDER BY hr DESC, player_id LIMIT 10
"""


def crosswalk_join(spark: SparkSession, root: str) -> DataFrame:
    """Every batting row (all stat and game types) with season-source id and names."""
    rows = game_level(spark, root).batting(all_seasons=True, game_type=None, stattype=None)
    return ops.crosswalk(rows, season_level(spark, root).people())


CROSSWALK_JOIN_SQL = """
SELECT b.*, p.player_id, p.name_first, p.name_last
FROM batting b JOIN people p ON b.id = p.retro_id
"""


def batting_rate_lines(spark: SparkSession, root: str) -> DataFrame:
    """Season batting lines per player with average, on-base and slugging rates."""
    return ops.rate_lines(game_level(spark, root).batting(all_seasons=True))


BATTING_RATE_LINES_SQL = """
WITH s AS (
  SELECT id, season, CAST(coalesce(sum(b_pa),0) AS BIGINT) pa, CAST(coalesce(sum(b_ab),0) AS BIGINT) ab,
    CAST(coalesce(sum(b_h),0) AS BIGINT) h, CAST(coalesce(sum(b_d),0) AS BIGINT) d,
    CAST(coalesce(sum(b_t),0) AS BIGINT) t, CAST(coalesce(sum(b_hr),0) AS BIGINT) hr,
    CAST(coalesce(sum(b_w),0) AS BIGINT) bb, CAST(coalesce(sum(b_hbp),0) AS BIGINT) hbp,
    CAST(coalesce(sum(b_sf),0) AS BIGINT) sf
  FROM batting WHERE gametype = 'regular' AND stattype = 'value' GROUP BY id, season
)
SELECT *, CASE WHEN ab <> 0 THEN h / ab END AS avg,
  CASE WHEN ab + bb + hbp + sf <> 0 THEN (h + bb + hbp) / (ab + bb + hbp + sf) END AS obp,
  CASE WHEN ab <> 0 THEN (h + d + 2 * t + 3 * hr) / ab END AS slg
FROM s
"""


def hitting_streaks(spark: SparkSession, root: str) -> DataFrame:
    """Longest streak of consecutive games with a hit per player and season."""
    return ops.hitting_streaks(game_level(spark, root).batting(all_seasons=True))


HITTING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT * FROM batting WHERE gametype = 'regular' AND stattype = 'value'),
g AS (
  SELECT id, season, gid, min(date) AS date, min(number) AS number, coalesce(sum(b_h), 0) AS hits
  FROM d GROUP BY id, season, gid
), m AS (
  SELECT *, sum(CASE WHEN hits > 0 THEN 0 ELSE 1 END)
      OVER (PARTITION BY id, season ORDER BY date, number, gid ROWS UNBOUNDED PRECEDING) AS miss
  FROM g
), r AS (
  SELECT id, season, miss, count(*) AS len, min(date) AS s, max(date) AS e FROM m WHERE hits > 0
  GROUP BY id, season, miss
), best AS (
  SELECT id, season, len, s, e,
    row_number() OVER (PARTITION BY id, season ORDER BY len DESC, s) AS rn FROM r
)
SELECT c.id, c.season, c.games, CAST(coalesce(b.len, 0) AS BIGINT) AS longest, b.s AS start_date, b.e AS end_date
FROM (SELECT id, season, count(*) AS games FROM g GROUP BY id, season) c
LEFT JOIN best b ON b.id = c.id AND b.season = c.season AND b.rn = 1
"""


def home_run_race(spark: SparkSession, root: str) -> DataFrame:
    """Running home-run totals through each season per player and date, with the day's rank."""
    return ops.home_run_race(game_level(spark, root).batting(all_seasons=True))


HOME_RUN_RACE_SQL = """
WITH daily AS (
  SELECT id, season, date, CAST(coalesce(sum(b_hr),0) AS BIGINT) AS hr
  FROM batting WHERE gametype = 'regular' AND stattype = 'value' GROUP BY id, season, date
), cum AS (
  SELECT *, sum(hr) OVER (PARTITION BY id, season ORDER BY date ROWS UNBOUNDED PRECEDING) AS cum_hr FROM daily
), days AS (SELECT DISTINCT season, date AS as_of FROM daily),
latest AS (
  SELECT d.season, d.as_of, c.id, arg_max(c.cum_hr, c.date) AS v
  FROM days d JOIN cum c ON c.season = d.season AND c.date <= d.as_of
  GROUP BY d.season, d.as_of, c.id
), ranked AS (
  SELECT season, as_of, id, CAST(dense_rank() OVER (PARTITION BY season, as_of ORDER BY v DESC) AS INTEGER) AS rank
  FROM latest
)
SELECT c.id, c.season, c.date, c.hr, CAST(c.cum_hr AS BIGINT) AS cum_hr, r.rank
FROM cum c JOIN ranked r ON r.season = c.season AND r.as_of = c.date AND r.id = c.id
"""


def official_batting_view(spark: SparkSession, root: str) -> DataFrame:
    """One batting line per player, game and team: official corrections over best estimates."""
    rows = game_level(spark, root).batting(all_seasons=True, game_type=None, stattype=None)
    return ops.official_view(rows)


OFFICIAL_BATTING_VIEW_SQL = """
SELECT gid, id, team, arg_min_null(stattype, CASE WHEN stattype = 'official' THEN 0 ELSE 1 END) AS source,
""" + ",\n".join(
    f"  arg_min_null({c}, CASE WHEN stattype = 'official' THEN 0 ELSE 1 END) AS {c}"
    for c in (*ops.BATTING_COUNTERS, "date", "gametype", "season")
) + """
FROM batting WHERE stattype IN ('value', 'official') GROUP BY gid, id, team
"""


def team_season_batting(spark: SparkSession, root: str) -> DataFrame:
    """Batting totals per team and season from regular-season best-estimate box rows."""
    return ops.team_season_totals(game_level(spark, root).batting(all_seasons=True))


TEAM_SEASON_BATTING_SQL = """
SELECT team, season, count(DISTINCT gid) AS games, count(DISTINCT id) AS players, """ + ", ".join(
    f"CAST(coalesce(sum({c}),0) AS BIGINT) AS {n}" for c, n in (
        ("b_pa", "pa"), ("b_ab", "ab"), ("b_r", "r"), ("b_h", "h"), ("b_d", "d"), ("b_t", "t"), ("b_hr", "hr"),
        ("b_rbi", "rbi"), ("b_w", "bb"), ("b_k", "k"), ("b_sb", "sb"))) + """
FROM batting WHERE gametype = 'regular' AND stattype = 'value' GROUP BY team, season
"""


def player_game_log(spark: SparkSession, root: str, player_id: Any = None, seasons: Any = None) -> DataFrame:
    """One player's game-by-game batting lines with running season totals (default: the busiest batter)."""
    if player_id is None:
        player_id = busiest_batter(spark, root)
    rows = game_level(spark, root).batting(seasons, all_seasons=seasons is None, player_id=player_id)
    return ops.game_log(rows)


PLAYER_GAME_LOG_SQL = """
WITH pick AS (
  SELECT id FROM batting WHERE gametype = 'regular' AND stattype = 'value'
  GROUP BY id ORDER BY count(*) DESC, id LIMIT 1
), g AS (
  SELECT id, season, gid, min(date) AS date, min(number) AS number, """ + ", ".join(
    f"CAST(coalesce(sum({c}),0) AS BIGINT) AS {n}" for c, n in ops.GAME_LOG_COUNTERS) + """
  FROM batting WHERE gametype = 'regular' AND stattype = 'value' AND id = (SELECT id FROM pick)
  GROUP BY id, season, gid
)
SELECT id, season, gid, date, """ + ", ".join(n for _, n in ops.GAME_LOG_COUNTERS) + """,
  row_number() OVER (PARTITION BY id, season ORDER BY date, number, gid) AS game, """ + ", ".join(
    f"CAST(sum({n}) OVER (PARTITION BY id, season ORDER BY date, number, gid ROWS UNBOUNDED PRECEDING) AS BIGINT)"
    f" AS season_{n}" for _, n in ops.GAME_LOG_COUNTERS) + """
FROM g
"""
