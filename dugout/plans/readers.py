"""Reader jobs: each table reader run over every season with its default filters,
the by-name scan, and row counts per table and season."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources import folder_store, game_level, scan_table, season_level

PLAYS_READER_COLUMNS = ["gid", "event", "inning", "top_bot", "site", "batteam", "pitteam", "batter", "pitcher", "count",
                        "pitches", "pa", "ab", "hr", "runs", "rbi", "pn", "date", "gametype", "pbp", "season"]

TEAM_STATS_READER_COLUMNS = ["gid", "team", "inn1", "inn9", "inn10", "lob", "mgr", "stattype", "b_pa", "b_r", "b_h",
                             "b_hr", "p_r", "d_e", "start_l1", "start_f10", "date", "number", "site", "vishome", "opp",
                             "win", "loss", "tie", "gametype", "box", "pbp", "season"]


def _cols(columns: list[str]) -> str:
    return ", ".join(f'"{c}"' for c in columns)


def plays_reader(spark: SparkSession, root: str) -> DataFrame:
    """Plays of every season, regular season by default, projected to the reporting columns."""
    return game_level(spark, root).plays(all_seasons=True, columns=PLAYS_READER_COLUMNS)


PLAYS_READER_SQL = f"SELECT {_cols(PLAYS_READER_COLUMNS)} FROM plays WHERE gametype = 'regular'"


def game_info_reader(spark: SparkSession, root: str) -> DataFrame:
    """One row per regular-season game, all columns."""
    return game_level(spark, root).game_info()


GAME_INFO_READER_SQL = "SELECT * FROM game_info WHERE gametype = 'regular'"


def team_stats_reader(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season best-estimate team-game lines, projected to the reporting columns."""
    return game_level(spark, root).team_stats(all_seasons=True, columns=TEAM_STATS_READER_COLUMNS)


TEAM_STATS_READER_SQL = (f"SELECT {_cols(TEAM_STATS_READER_COLUMNS)} FROM team_stats "
                         "WHERE gametype = 'regular' AND stattype = 'value'")


def batting_reader(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season best-estimate batting lines of every season."""
    return game_level(spark, root).batting(all_seasons=True)


BATTING_READER_SQL = "SELECT * FROM batting WHERE gametype = 'regular' AND stattype = 'value'"


def pitching_reader(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season best-estimate pitching lines of every season."""
    return game_level(spark, root).pitching(all_seasons=True)


PITCHING_READER_SQL = "SELECT * FROM pitching WHERE gametype = 'regular' AND stattype = 'value'"


def fielding_reader(spark: SparkSession, root: str) -> DataFrame:
    """Regular-season best-estimate fielding lines of every season and position."""
    return game_level(spark, root).fielding(all_seasons=True)


FIELDING_READER_SQL = "SELECT * FROM fielding WHERE gametype = 'regular' AND stattype = 'value'"


def all_players_reader(spark: SparkSession, root: str) -> DataFrame:
    """Every player-team-season row."""
    return game_level(spark, root).all_players()


ALL_PLAYERS_READER_SQL = "SELECT * FROM all_players"


def season_table_reader(spark: SparkSession, root: str) -> DataFrame:
    """Season-level batting through its declarative specification, every season, no filters."""
    return season_level(spark, root).batting()


SEASON_TABLE_READER_SQL = "SELECT * FROM season_batting"


def people_reader(spark: SparkSession, root: str) -> DataFrame:
    """The person dimension, all rows and columns."""
    return season_level(spark, root).people()


PEOPLE_READER_SQL = "SELECT * FROM people"


def scan_table_by_name(spark: SparkSession, root: str, name: str = "batting") -> DataFrame:
    """Every row of a table named at run time, with its declared schema and no default filters."""
    return scan_table(folder_store(spark, root), name)


SCAN_TABLE_BY_NAME_SQL = "SELECT * FROM batting"

ROW_COUNT_TABLES = ("plays", "batting", "pitching", "fielding", "team_stats", "game_info", "all_players")


def rows_per_season(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct games per table and season across the game-level tables, unfiltered."""
    store = folder_store(spark, root)
    parts = []
    for name in ROW_COUNT_TABLES:
        df = scan_table(store, name)
        games = F.count_distinct("gid") if "gid" in df.columns else F.lit(None).cast("bigint")
        parts.append(df.groupBy("season").agg(F.count(F.lit(1)).alias("rows"), games.alias("distinct_games"))
                     .select(F.lit(name).alias("table_name"), "season", "rows", "distinct_games"))
    return reduce(lambda a, b: a.unionByName(b), parts)


ROWS_PER_SEASON_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, season, count(*) AS rows, "
    + ("count(DISTINCT gid)" if t != "all_players" else "CAST(NULL AS BIGINT)")
    + f" AS distinct_games FROM {t} GROUP BY season"
    for t in ROW_COUNT_TABLES
)
