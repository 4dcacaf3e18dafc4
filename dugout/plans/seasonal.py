"""Season-level jobs: scans by short name, franchise histories, payroll per win and career cards.

Each ``*_SQL`` constant states in DuckDB SQL what its job returns.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators import seasonal as ops
from dugout.sources import SEASON_LEVEL, season_level

LISTED = ("people", "batting", "salaries", "teams")


def season_level_scan(spark: SparkSession, root: str, names: Iterable[str] = LISTED) -> DataFrame:
    """The season, player, team and league of every row of the named season-level tables, read unfiltered.

    Columns that a table lacks are null. ``season_level(spark, root).read(name, ...)`` gives one table
    with all its columns and the filters it has.
    """
    reader = season_level(spark, root)
    parts = []
    for name in names:
        df, season = reader.read(name), SEASON_LEVEL[name].season_column
        parts.append(df.select(
            F.lit(name).alias("table_name"), (F.col(season) if season else F.lit(None)).cast("int").alias("season"),
            *[(F.col(c) if c in df.columns else F.lit(None)).cast("string").alias(c)
              for c in ("player_id", "team_id", "lg_id")]))
    return reduce(DataFrame.unionByName, parts)


SEASON_LEVEL_SCAN_SQL = """
SELECT 'people' AS table_name, CAST(NULL AS INTEGER) AS season, player_id, CAST(NULL AS VARCHAR) AS team_id,
  CAST(NULL AS VARCHAR) AS lg_id FROM people
UNION ALL SELECT 'batting', year_id, player_id, team_id, lg_id FROM season_batting
UNION ALL SELECT 'salaries', year_id, player_id, team_id, lg_id FROM season_salaries
UNION ALL SELECT 'teams', year_id, NULL, team_id, lg_id FROM season_teams
"""


def franchise_history(spark: SparkSession, root: str) -> DataFrame:
    """All-time record, titles and parks of every franchise, under its latest name."""
    return ops.franchise_records(season_level(spark, root).teams())


FRANCHISE_HISTORY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY franch_id ORDER BY year_id DESC, team_id DESC) AS rn
  FROM season_teams WHERE franch_id IS NOT NULL
), s AS (
  SELECT franch_id, max(CASE WHEN rn = 1 THEN trim(name) END) AS name, min(year_id) AS first_year,
    max(year_id) AS last_year, count(DISTINCT year_id) AS seasons, CAST(coalesce(sum(w), 0) AS BIGINT) AS w,
    CAST(coalesce(sum(l), 0) AS BIGINT) AS l, count(*) FILTER (lg_win = 'Y') AS pennants,
    count(*) FILTER (ws_win = 'Y') AS titles, count(DISTINCT park) AS parks
  FROM r GROUP BY franch_id
)
SELECT franch_id, name, first_year, last_year, seasons, w, l, CASE WHEN w + l <> 0 THEN w / (w + l) END AS win_pct,
  pennants, titles, parks FROM s
"""


def payroll_per_win(spark: SparkSession, root: str) -> DataFrame:
    """What each team paid for its wins, and how its payroll compares with its season's mean."""
    reader = season_level(spark, root)
    return ops.team_payrolls(reader.teams(), reader.salaries())


PAYROLL_PER_WIN_SQL = """
WITH t AS (
  SELECT year_id, team_id, w, l,
    (SELECT CAST(sum(salary) AS BIGINT) FROM season_salaries s WHERE s.year_id = t.year_id AND s.team_id = t.team_id)
      AS payroll,
    (SELECT count(salary) FROM season_salaries s WHERE s.year_id = t.year_id AND s.team_id = t.team_id) AS players
  FROM season_teams t
), m AS (SELECT *, avg(payroll) OVER (PARTITION BY year_id) AS mean FROM t)
SELECT year_id, team_id, payroll, coalesce(players, 0) AS players, w, CASE WHEN w + l <> 0 THEN w / (w + l) END AS win_pct,
  CASE WHEN w <> 0 THEN payroll / w END AS cost_per_win, CASE WHEN mean <> 0 THEN payroll / mean END AS payroll_ratio
FROM m
"""


def player_career_card(spark: SparkSession, root: str) -> DataFrame:
    """One career summary per person, also for those without any record."""
    reader = season_level(spark, root)
    return ops.career_cards(reader.people(), reader.batting(), reader.salaries(), reader.teams())


PLAYER_CAREER_CARD_SQL = """
WITH ts AS (
  SELECT player_id, year_id, team_id FROM season_batting UNION SELECT player_id, year_id, team_id FROM season_salaries
), t AS (
  SELECT player_id, min(year_id) AS first_year, max(year_id) AS last_year, count(DISTINCT team_id) AS teams,
    count(*) FILTER ((year_id, team_id) IN (SELECT (year_id, team_id) FROM season_teams WHERE ws_win = 'Y')) AS titles
  FROM ts GROUP BY player_id
), b AS (SELECT player_id, sum(g) AS games, sum(hr) AS hr FROM season_batting GROUP BY player_id),
s AS (SELECT player_id, sum(salary) AS pay FROM season_salaries GROUP BY player_id)
SELECT p.player_id, nullif(concat_ws(' ', nullif(trim(name_first), ''), nullif(trim(name_last), '')), '') AS name,
  first_year, last_year, coalesce(teams, 0) AS teams, coalesce(titles, 0) AS titles,
  CAST(coalesce(games, 0) AS BIGINT) AS games, CAST(coalesce(hr, 0) AS BIGINT) AS hr,
  CAST(coalesce(pay, 0) AS BIGINT) AS pay
FROM people p LEFT JOIN t USING (player_id) LEFT JOIN b USING (player_id) LEFT JOIN s USING (player_id)
"""
