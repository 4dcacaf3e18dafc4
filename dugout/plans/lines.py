"""Season-line, roster and lineup jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import lines as ops
from dugout.sources import game_level, season_level


def pitching_season_lines(spark: SparkSession, root: str) -> DataFrame:
    """Season pitching lines with innings, earned run average and WHIP (regular, best estimate)."""
    return ops.pitching_lines(game_level(spark, root).pitching(all_seasons=True))


PITCHING_SEASON_LINES_SQL = """
WITH a AS (
  SELECT id, season, count(DISTINCT gid) AS games, """ + ", ".join(
    f"CAST(coalesce(sum({c}),0) AS BIGINT) AS {n}" for c, n in (
        ("p_gs", "starts"), ("p_ipouts", "outs"), ("p_h", "h"), ("p_er", "er"), ("p_w", "bb"), ("p_k", "k"),
        ("p_hr", "hr"), ("wp", "wins"), ("lp", "losses"), ("save", "saves"))) + """
  FROM pitching WHERE gametype = 'regular' AND stattype = 'value' GROUP BY id, season
)
SELECT *, CASE WHEN outs <> 0 THEN 27 * er / outs END AS era, CASE WHEN outs <> 0 THEN 3 * (bb + h) / outs END AS whip
FROM a
"""


def fielding_season_lines(spark: SparkSession, root: str) -> DataFrame:
    """Season fielding lines per player and position with chances and fielding percentage."""
    return ops.fielding_lines(game_level(spark, root).fielding(all_seasons=True))


FIELDING_SEASON_LINES_SQL = """
WITH a AS (
  SELECT id, season, d_pos, count(DISTINCT gid) AS games, """ + ", ".join(
    f"CAST(coalesce(sum({c}),0) AS BIGINT) AS {n}" for c, n in (
        ("d_gs", "starts"), ("d_ifouts", "outs"), ("d_po", "po"), ("d_a", "a"), ("d_e", "e"), ("d_dp", "dp"))) + """
  FROM fielding WHERE gametype = 'regular' AND stattype = 'value' GROUP BY id, season, d_pos
)
SELECT *, po + a + e AS chances, CASE WHEN po + a + e <> 0 THEN (po + a) / (po + a + e) END AS pct FROM a
"""


def team_rosters(spark: SparkSession, root: str) -> DataFrame:
    """Roster of each team and season with games played and names from the person table."""
    return ops.rosters(game_level(spark, root).all_players(), season_level(spark, root).people())


TEAM_ROSTERS_SQL = r"""
WITH p AS (
  SELECT retro_id, min({'player_id': player_id, 'name_first': name_first, 'name_last': name_last}) AS p
  FROM people WHERE retro_id IS NOT NULL GROUP BY retro_id
)
SELECT a.team, a.season, a.id, a.g, a.g_p, p.p.player_id AS player_id,
  CASE WHEN p.p IS NULL OR (p.p.name_first IS NULL AND p.p.name_last IS NULL) THEN NULL
    ELSE concat_ws(' ', regexp_replace(p.p.name_first, '^\s+|\s+$', '', 'g'),
                        regexp_replace(p.p.name_last, '^\s+|\s+$', '', 'g')) END AS name
FROM all_players a LEFT JOIN p ON a.id = p.retro_id
"""


def starting_lineup_usage(spark: SparkSession, root: str) -> DataFrame:
    """Distinct starting batting orders per team and season, and the most used one."""
    return ops.lineup_usage(game_level(spark, root).team_stats(all_seasons=True))


STARTING_LINEUP_USAGE_SQL = """
WITH g AS (
  SELECT DISTINCT team, season, gid, [start_l1, start_l2, start_l3, start_l4, start_l5, start_l6, start_l7, start_l8,
    start_l9] AS lineup
  FROM team_stats WHERE gametype = 'regular' AND stattype = 'value'
), l AS (SELECT team, season, lineup, count(DISTINCT gid) AS g FROM g GROUP BY ALL),
r AS (
  SELECT *, row_number() OVER (PARTITION BY team, season ORDER BY g DESC,
    list_transform(lineup, lambda x: CASE WHEN x IS NULL THEN '' ELSE '1' || x END)) AS rn,
    count(*) OVER (PARTITION BY team, season) AS lineups
  FROM l
)
SELECT c.team, c.season, c.games, r.lineups, r.lineup AS top_lineup, r.g AS top_games
FROM (SELECT team, season, count(DISTINCT gid) AS games FROM g GROUP BY ALL) c
JOIN r ON r.team = c.team AND r.season = c.season AND r.rn = 1
"""


def player_season_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Each player's seasons played as compressed runs such as '1998-2003, 2005'."""
    return ops.season_ranges(game_level(spark, root).all_players())


PLAYER_SEASON_RANGES_SQL = """
WITH d AS (SELECT DISTINCT id, CAST(season AS BIGINT) AS s FROM all_players WHERE season IS NOT NULL),
i AS (SELECT id, s, s - row_number() OVER (PARTITION BY id ORDER BY s) AS isl FROM d),
r AS (
  SELECT id, min(s) lo, max(s) hi FROM i GROUP BY id, isl
), t AS (
  SELECT id, lo, hi, CASE WHEN hi - lo >= 2 THEN lo || '-' || hi WHEN hi = lo + 1 THEN lo || ', ' || hi
    ELSE CAST(lo AS VARCHAR) END AS txt FROM r
), c AS (
  SELECT id, string_agg(txt, ', ' ORDER BY lo) AS coverage, CAST(min(lo) AS SMALLINT) AS first_season,
    CAST(max(hi) AS SMALLINT) AS last_season, CAST(sum(hi - lo + 1) AS BIGINT) AS n_seasons FROM t GROUP BY id
)
SELECT c.*, n.n_teams FROM c JOIN (SELECT id, count(DISTINCT team) AS n_teams FROM all_players GROUP BY id) n USING (id)
"""
